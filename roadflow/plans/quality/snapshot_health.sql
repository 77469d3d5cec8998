WITH $parsed_messages,
counted AS (
    SELECT *,
           (SELECT count(*) FROM readings WHERE readings.message_id = texts.message_id) AS readings,
           (SELECT count(reason) FROM parsed WHERE parsed.message_id = texts.message_id) AS malformed,
           first_value(message_id) OVER (PARTITION BY body ORDER BY publish_time, message_id) AS original
    FROM texts
)
SELECT message_id, publish_time, readings, malformed,
       CASE WHEN coalesce(body, '') = '' THEN 'empty'
            WHEN NOT regexp_matches(body, '[\r\n]\z') THEN 'cut_off'
            WHEN readings = 0 THEN 'no_readings'
            WHEN NOT regexp_matches(body, '\A[\r\n]*"_comments"') THEN 'no_header'
            ELSE 'ok' END AS health,
       CASE WHEN body <> '' AND original <> message_id THEN original END AS copy_of
FROM counted
