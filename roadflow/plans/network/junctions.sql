-- The register with each end point as text, which is null if a coordinate is null or NaN.
roads AS (
    SELECT * EXCLUDE (a, b),
           CASE WHEN a NOT LIKE '%nan%' THEN a END AS origin,
           CASE WHEN b NOT LIKE '%nan%' THEN b END AS target
    FROM (
        SELECT *, (start_latitude + 0.0) || ' ' || (start_longitude + 0.0) AS a,
               (end_latitude + 0.0) || ' ' || (end_longitude + 0.0) AS b
        FROM road_segments
    )
)
