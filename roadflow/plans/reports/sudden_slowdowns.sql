WITH $observations
SELECT segment_id, last_update, speed, count(*) OVER recent AS recent_count,
       avg(speed) OVER recent AS recent_mean
FROM observed
WINDOW recent AS (
    PARTITION BY segment_id ORDER BY epoch_us(last_update)
    RANGE BETWEEN 1800000000 PRECEDING AND 1 PRECEDING
)
QUALIFY recent_count >= 3 AND speed < recent_mean / 2
