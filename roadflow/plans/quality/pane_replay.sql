WITH $parsed_messages,
$timed_deliveries,
panes AS (
    SELECT message_id, window_start, 0 AS pane FROM timed WHERE overdue IS NULL OR overdue < 0
    UNION ALL
    SELECT message_id, window_start, dense_rank() OVER (PARTITION BY window_start ORDER BY arrival_time)
    FROM timed WHERE overdue >= 0 AND overdue < 300000000
)
SELECT window_start, pane::INT AS pane, segment_id, last_update,
       first(speed ORDER BY publish_time, message_id, line_no) AS speed
FROM panes JOIN readings USING (message_id)
WHERE $is_usable
GROUP BY 1, 2, 3, 4
