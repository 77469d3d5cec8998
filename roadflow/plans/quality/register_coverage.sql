WITH reported AS (
    SELECT segment_id, count(*) AS readings,
           count(DISTINCT last_update::DATE) FILTER (speed >= 0) AS measured_days,
           max(publish_time) AS last_publish_time
    FROM (SELECT DISTINCT * FROM segment_readings) GROUP BY segment_id
),
registered AS (SELECT segment_id, true AS is_registered FROM road_segments)
SELECT segment_id, coalesce(readings, 0) AS readings, coalesce(measured_days, 0) AS measured_days,
       last_publish_time,
       CASE WHEN is_registered IS NULL THEN 'unregistered' WHEN readings IS NULL THEN 'silent'
            WHEN measured_days = 0 THEN 'unmeasured' ELSE 'active' END AS coverage
FROM reported FULL JOIN registered USING (segment_id)
WHERE segment_id <> 0
