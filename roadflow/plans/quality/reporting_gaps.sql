WITH spans AS (
    SELECT segment_id, lag(last_update) OVER (PARTITION BY segment_id ORDER BY last_update) AS gap_start,
           last_update AS gap_end
    FROM segment_readings WHERE segment_id <> 0 AND speed >= 0
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM spans
WHERE gap_end > gap_start + INTERVAL 30 MINUTE
