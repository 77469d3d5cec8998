SELECT segment_id, publish_time AS last_heard, publish_time + INTERVAL 900 SECOND AS alert_time
FROM (SELECT DISTINCT segment_id, publish_time FROM segment_readings WHERE segment_id <> 0 AND speed >= 0)
QUALIFY alert_time < coalesce(
    lead(publish_time) OVER (PARTITION BY segment_id ORDER BY publish_time),
    (SELECT max(publish_time) FROM segment_readings)
)
