WITH advancing AS (
    SELECT * FROM segment_readings WHERE segment_id <> 0 AND speed >= 0
    QUALIFY (last_update <= max(last_update) OVER (
        PARTITION BY segment_id ORDER BY publish_time, message_id, line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE
)
SELECT segment_id, last_update, CASE WHEN speed <= 9 THEN 'raised' ELSE 'cleared' END AS alert,
       speed, publish_time
FROM advancing
WHERE speed <= 9 OR speed > 20
QUALIFY (speed <= 9) <> lag(speed <= 9, 1, false) OVER (PARTITION BY segment_id ORDER BY last_update)
