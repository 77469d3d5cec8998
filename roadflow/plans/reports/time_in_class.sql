WITH $observations,
held AS (
    SELECT segment_id, speed, last_update AS since, least(
        lead(last_update) OVER (PARTITION BY segment_id ORDER BY last_update),
        last_update + INTERVAL 20 MINUTE
    ) AS until
    FROM observed
),
parts AS (
    SELECT *, epoch_us(least(until, (traffic_date + 1)::TIMESTAMP))
              - epoch_us(greatest(since, traffic_date::TIMESTAMP)) AS part
    FROM (SELECT *, since::DATE + unnest([0, 1]) AS traffic_date FROM held)
)
SELECT segment_id, traffic_date,
       coalesce(sum(part) FILTER (speed <= 9), 0) / 1e6 AS heavy_seconds,
       coalesce(sum(part) FILTER (speed BETWEEN 10 AND 20), 0) / 1e6 AS medium_seconds,
       coalesce(sum(part) FILTER (speed > 20), 0) / 1e6 AS free_seconds
FROM parts
WHERE part > 0
GROUP BY 1, 2
