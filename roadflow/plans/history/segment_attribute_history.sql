WITH described AS (
    SELECT segment_id, last_update, street, direction, from_street, to_street, segment_length,
           (street, direction, from_street, to_street, segment_length) AS tracked
    FROM segment_readings
    WHERE segment_id <> 0 AND street || direction || from_street || to_street IS NOT NULL
      AND segment_length::VARCHAR NOT LIKE '%nan%'
    QUALIFY $first_per_measurement
),
marked AS (
    SELECT *, tracked IS DISTINCT FROM
              lag(tracked) OVER (PARTITION BY segment_id ORDER BY last_update) AS changed
    FROM described
),
numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY segment_id ORDER BY last_update) AS version_no
    FROM marked
)
SELECT segment_id, version_no::INT AS version_no, min(last_update) AS valid_from,
       lead(min(last_update)) OVER (PARTITION BY segment_id ORDER BY version_no) AS valid_to,
       street, direction, from_street, to_street, segment_length, count(*) AS readings
FROM numbered
GROUP BY segment_id, version_no, street, direction, from_street, to_street, segment_length
