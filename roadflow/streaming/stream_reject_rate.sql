WITH $parsed_messages,
counted AS (
    SELECT message_id, count(*) - count(reason) AS sound, count(reason) AS broken
    FROM parsed GROUP BY message_id
)
SELECT to_timestamp(floor(epoch(publish_time) / 300) * 300) AS window_start, count(*) AS messages,
       count(*) FILTER (coalesce(body, '') = '') AS empty_messages,
       coalesce(sum(sound), 0)::BIGINT AS readings, coalesce(sum(broken), 0)::BIGINT AS malformed,
       readings = 0 OR 20 * malformed > readings + malformed AS alarm
FROM texts LEFT JOIN counted USING (message_id)
GROUP BY 1
