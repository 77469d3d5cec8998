texts AS (SELECT DISTINCT message_id, publish_time, payload AS body FROM feed_messages),
$parsed_texts
