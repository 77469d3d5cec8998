SELECT *
FROM (SELECT DISTINCT segment_id, last_update, publish_time FROM segment_readings WHERE $is_usable)
QUALIFY (
    publish_time - INTERVAL 3600 SECOND
    <= lag(publish_time) OVER (PARTITION BY segment_id, last_update ORDER BY publish_time)
) IS NOT TRUE
