WITH $observations
SELECT segment_id, isodow(last_update)::INT AS day_of_week, hour(last_update)::INT AS hour_of_day,
       count(*) AS observations, avg(speed) AS mean_speed,
       quantile_cont(speed::DOUBLE, 0.5) AS median_speed, stddev_samp(speed) AS speed_stddev
FROM observed
GROUP BY 1, 2, 3
