WITH $parsed_messages,
delivered AS (
    SELECT DISTINCT message_id, make_timestamp(epoch_us(arrival_time))::DATE AS run_date
    FROM message_deliveries WHERE message_id IN (SELECT message_id FROM feed_messages)
),
loaded AS (SELECT message_id, min(run_date) AS first_date FROM delivered GROUP BY message_id),
appended AS (
    SELECT min(first_date) AS run_date
    FROM readings JOIN loaded USING (message_id)
    WHERE $is_usable
    GROUP BY $publish_minute, segment_id, last_update
),
runs AS (
    SELECT run_date,
           count(*) FILTER (run_date = first_date) AS new_messages,
           count(*) FILTER (run_date > first_date) AS skipped_messages,
           (SELECT count(*) FROM appended WHERE appended.run_date = delivered.run_date) AS rows_appended
    FROM delivered JOIN loaded USING (message_id)
    GROUP BY run_date
)
SELECT *, (sum(rows_appended) OVER (ORDER BY run_date))::BIGINT AS table_rows FROM runs
