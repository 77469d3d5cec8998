WITH marked AS (
    SELECT *, speed > min(speed) OVER (PARTITION BY segment_id, last_update, $publish_minute) AS clash
    FROM (SELECT DISTINCT * FROM segment_readings WHERE $is_usable)
)
SELECT segment_id, last_update, count(*) AS readings, list_sort(list(DISTINCT speed)) AS speeds,
       first(speed ORDER BY publish_time, message_id, line_no) AS first_speed,
       bool_or(clash) AS within_window
FROM marked
GROUP BY segment_id, last_update
HAVING count(DISTINCT speed) > 1
