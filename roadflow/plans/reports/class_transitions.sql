WITH $observations,
steps AS (
    SELECT hour(last_update)::INT AS hour_of_day, $traffic_class AS from_traffic,
           lead($traffic_class) OVER series AS to_traffic
    FROM observed WINDOW series AS (PARTITION BY segment_id ORDER BY last_update)
    QUALIFY lead(last_update) OVER series <= last_update + INTERVAL 20 MINUTE
)
SELECT hour_of_day, from_traffic, to_traffic, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_of_day, from_traffic) AS probability
FROM steps
GROUP BY 1, 2, 3
