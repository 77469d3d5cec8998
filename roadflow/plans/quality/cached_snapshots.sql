WITH aged AS (
    SELECT DISTINCT *, (epoch_us(publish_time) - epoch_us(last_update)) / 1e6 AS age_seconds
    FROM segment_readings WHERE segment_id <> 0 AND speed >= 0
)
SELECT message_id, publish_time, count(*) AS measured, count(*) FILTER (age_seconds > 1800) AS outdated,
       avg(age_seconds) AS mean_age_seconds
FROM aged
GROUP BY 1, 2
HAVING outdated > measured / 2
