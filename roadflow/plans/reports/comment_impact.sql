WITH $observations,
noticed AS (
    SELECT *, avg(speed) FILTER (notice IS NULL) OVER (PARTITION BY segment_id) AS baseline
    FROM (SELECT *, nullif(lower(trim(comments, ' ')), '') AS notice FROM observed)
)
SELECT notice, count(*) AS observations, count(DISTINCT segment_id) AS segments,
       avg(speed) AS mean_speed, avg(baseline) AS usual_speed
FROM noticed
WHERE notice IS NOT NULL AND baseline IS NOT NULL
GROUP BY notice
