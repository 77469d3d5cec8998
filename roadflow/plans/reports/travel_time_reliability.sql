WITH $observations,
speeds AS (SELECT segment_id, greatest(speed, 1)::DOUBLE AS speed FROM observed),
marks AS (
    SELECT segment_id, quantile_cont(speed, 0.85) AS free_flow_speed,
           quantile_cont(speed, 0.05) AS slow_speed
    FROM speeds GROUP BY segment_id HAVING count(*) >= 20
)
SELECT segment_id, count(*) AS observations, free_flow_speed, slow_speed,
       avg(free_flow_speed / speed) AS travel_time_index,
       free_flow_speed / slow_speed AS planning_time_index
FROM speeds JOIN marks USING (segment_id)
GROUP BY segment_id, free_flow_speed, slow_speed
