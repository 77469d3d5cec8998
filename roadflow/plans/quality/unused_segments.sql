WITH marked AS (
    SELECT *, $is_stale AS stale, max(last_update) OVER (PARTITION BY segment_id) AS newest
    FROM (SELECT DISTINCT * FROM segment_readings WHERE segment_id <> 0)
)
SELECT segment_id, count(*) FILTER (stale) AS stale_readings,
       count(*) FILTER (NOT stale) AS current_readings, max(last_update) AS newest_update,
       bool_and(stale) FILTER (last_update = newest) AS unused
FROM marked
GROUP BY segment_id
HAVING bool_or(stale)
