row_number() OVER (
    PARTITION BY segment_id, last_update ORDER BY publish_time, message_id, line_no
) = 1
