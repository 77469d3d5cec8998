WITH $observations,
marked AS (
    SELECT *, lead(last_update) OVER series AS next_update,
           (lag(speed) OVER series <= 9
            AND last_update <= lag(last_update) OVER series + INTERVAL 20 MINUTE) IS NOT TRUE AS opens
    FROM observed WINDOW series AS (PARTITION BY segment_id ORDER BY last_update)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY segment_id ORDER BY last_update) AS episode
    FROM marked WHERE speed <= 9
)
SELECT segment_id, min(last_update) AS episode_start, max(last_update) AS last_heavy,
       CASE WHEN last(next_update ORDER BY last_update) <= max(last_update) + INTERVAL 20 MINUTE
            THEN max(next_update) END AS cleared_at,
       count(*) AS observations, min(speed) AS min_speed, avg(speed) AS mean_speed
FROM numbered
GROUP BY segment_id, episode
