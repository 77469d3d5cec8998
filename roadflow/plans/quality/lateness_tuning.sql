WITH $timed_deliveries,
outcomes AS (
    SELECT *, CASE WHEN overdue >= lateness_minutes::BIGINT * 60000000 THEN 'dropped'
                   WHEN overdue >= 0 THEN 'late' ELSE 'on_time' END AS outcome
    FROM (SELECT *, unnest([0, 1, 5, 15, 60]) AS lateness_minutes FROM timed)
)
SELECT $publish_date AS publish_date, lateness_minutes,
       count(*) FILTER (outcome = 'on_time') AS on_time,
       count(*) FILTER (outcome = 'late') AS late,
       count(*) FILTER (outcome = 'dropped') AS dropped,
       count(DISTINCT message_id) - count(DISTINCT message_id) FILTER (outcome <> 'dropped') AS lost_messages
FROM outcomes
GROUP BY 1, 2
