timed AS (
    SELECT *, $publish_minute AS window_start,
           epoch_us(max(publish_time) OVER (
               ORDER BY epoch_us(arrival_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           )) - epoch_us($publish_minute) - 60000000 AS overdue
    FROM (
        SELECT DISTINCT message_id, arrival_time, publish_time
        FROM message_deliveries JOIN feed_messages USING (message_id)
    )
)
