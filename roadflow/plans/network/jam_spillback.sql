WITH $observations,
$junctions,
onsets AS (
    SELECT segment_id, last_update AS onset
    FROM observed WINDOW series AS (PARTITION BY segment_id ORDER BY last_update)
    QUALIFY speed <= 9 AND lag(speed) OVER series > 9
        AND last_update <= lag(last_update) OVER series + INTERVAL 20 MINUTE
),
lags AS (
    SELECT down.segment_id AS downstream_id, up.segment_id AS upstream_id,
           (epoch_us(min(effect.onset)) - epoch_us(cause.onset)) / 1e6 AS lag_seconds
    FROM onsets AS cause
    JOIN roads AS down ON down.segment_id = cause.segment_id
    JOIN roads AS up ON up.target = down.origin AND up.segment_id <> down.segment_id
    LEFT JOIN onsets AS effect
           ON effect.segment_id = up.segment_id
          AND effect.onset > cause.onset AND effect.onset <= cause.onset + INTERVAL 15 MINUTE
    GROUP BY 1, 2, cause.onset
)
SELECT downstream_id, upstream_id, count(*) AS onsets, count(lag_seconds) AS followed,
       avg(lag_seconds) AS mean_lag_seconds
FROM lags
GROUP BY 1, 2
