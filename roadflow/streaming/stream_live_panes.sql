WITH $parsed_messages,
delivered AS (
    SELECT DISTINCT message_id, publish_time, coalesce(arrival_time, publish_time) AS arrival_time
    FROM feed_messages LEFT JOIN message_deliveries USING (message_id)
),
timed AS (
    SELECT *, epoch_us(max(publish_time) OVER (
               ORDER BY epoch_us(arrival_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           )) - epoch_us($publish_minute) - 60000000 AS overdue
    FROM delivered
),
panes AS (
    SELECT DISTINCT message_id, $publish_minute AS window_start,
           CASE WHEN overdue >= 0 THEN arrival_time END AS late_arrival
    FROM timed WHERE overdue IS NULL OR overdue < 300000000
),
kept AS (
    SELECT * FROM panes JOIN readings USING (message_id)
    WHERE $is_usable
    QUALIFY row_number() OVER (
        PARTITION BY window_start, late_arrival, segment_id, last_update
        ORDER BY publish_time, message_id, line_no
    ) = 1
)
SELECT window_start, late_arrival, $traffic_columns FROM kept
