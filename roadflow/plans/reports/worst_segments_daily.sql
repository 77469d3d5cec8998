WITH $observations,
daily AS (
    SELECT last_update::DATE AS update_date, segment_id, count(*) AS observations,
           count(*) FILTER (speed <= 9) / count(*) AS heavy_share
    FROM observed GROUP BY 1, 2
)
SELECT update_date,
       row_number() OVER (
           PARTITION BY update_date ORDER BY heavy_share DESC, observations DESC, segment_id
       )::INT AS place,
       segment_id, street, direction, observations, heavy_share
FROM daily LEFT JOIN road_segments USING (segment_id)
WHERE observations >= 6 AND heavy_share > 0
QUALIFY place <= 20
