WITH $parsed_messages,
sliced AS (
    SELECT DISTINCT message_id, publish_time, make_timestamp(epoch_us(arrival_time))::DATE AS slice
    FROM message_deliveries JOIN feed_messages USING (message_id)
),
$delivery_slices
SELECT window_start, segment_id, last_update, min(slice) AS arrival_date
FROM in_time JOIN readings USING (message_id)
WHERE $is_usable
GROUP BY 1, 2, 3
