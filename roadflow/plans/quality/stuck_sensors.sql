WITH $observations,
marked AS (
    SELECT *, (speed = lag(speed) OVER series
               AND last_update <= lag(last_update) OVER series + INTERVAL 20 MINUTE) IS NOT TRUE AS opens
    FROM observed WINDOW series AS (PARTITION BY segment_id ORDER BY last_update)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY segment_id ORDER BY last_update) AS run FROM marked
)
SELECT segment_id, min(last_update) AS run_start, max(last_update) AS run_end, speed,
       count(*) AS observations
FROM numbered
GROUP BY segment_id, run, speed
HAVING count(*) >= 6
