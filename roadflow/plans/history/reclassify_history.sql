WITH kept AS (SELECT * FROM segment_readings WHERE $is_usable QUALIFY $first_per_measurement)
SELECT last_update::DATE AS update_date, $traffic_class AS old_traffic,
       CASE WHEN speed BETWEEN 0 AND 12 THEN 'heavy' WHEN speed BETWEEN 13 AND 25 THEN 'medium'
            ELSE 'free' END AS new_traffic,
       count(*) AS readings, count(DISTINCT segment_id) AS segments
FROM kept
GROUP BY 1, 2, 3
