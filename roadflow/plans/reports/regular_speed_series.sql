WITH $observations,
ticks AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, last_update)
              + to_minutes(unnest([0, 5, 10, 15, 20])) AS grid_time
    FROM observed
)
SELECT segment_id, grid_time, last_update AS observed_at, speed, $traffic_class AS traffic
FROM ticks
WHERE grid_time >= last_update AND grid_time < last_update + INTERVAL 20 MINUTE
QUALIFY row_number() OVER (PARTITION BY segment_id, grid_time ORDER BY last_update DESC) = 1
