SELECT DISTINCT message_id, line_no::BIGINT AS line_no, segment_id, speed::BIGINT AS speed, street,
       $publish_minute AS window_start, $publish_minute + INTERVAL 60 SECOND AS window_end,
       strftime(last_update, '%Y-%m-%d %H:%M:%S') AS last_update_text, comments,
       list_filter([from_street, to_street], lambda name: name IS NOT NULL) AS cross_streets
FROM segment_readings
WHERE street IS NOT NULL
