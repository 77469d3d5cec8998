WITH sized AS (
    SELECT *, unnest([1, 5, 15, 60, 1440]) AS window_minutes
    FROM (SELECT DISTINCT * FROM segment_readings WHERE $is_usable)
)
SELECT $publish_date AS publish_date, window_minutes, count(*) AS readings,
       count(DISTINCT (floor(epoch(publish_time) / 60 / window_minutes), segment_id, last_update))
           AS rows_written,
       rows_written - count(DISTINCT (segment_id, last_update)) AS repeats_written
FROM sized
GROUP BY 1, 2
