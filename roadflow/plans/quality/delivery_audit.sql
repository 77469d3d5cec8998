WITH stored AS (SELECT DISTINCT message_id, publish_time FROM feed_messages),
arrived AS (
    SELECT message_id, min(arrival_time) AS arrival_time, count(DISTINCT arrival_time) AS pulls
    FROM message_deliveries GROUP BY message_id
)
SELECT make_timestamp(epoch_us(coalesce(publish_time, arrival_time)))::DATE AS audit_date,
       count(publish_time) AS stored,
       count(*) FILTER (pulls IS NULL) AS never_delivered,
       count(*) FILTER (publish_time IS NULL) AS never_stored,
       count(*) FILTER (pulls > 1) AS redelivered,
       avg(epoch_us(arrival_time) - epoch_us(publish_time)) / 1e6 AS mean_delay_seconds,
       max(epoch_us(arrival_time) - epoch_us(publish_time)) / 1e6 AS max_delay_seconds
FROM stored FULL JOIN arrived USING (message_id)
GROUP BY 1
