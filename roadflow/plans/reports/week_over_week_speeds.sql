WITH $observations,
hourly AS (
    SELECT segment_id, date_trunc('hour', last_update) AS hour_start, avg(speed) AS speed
    FROM observed GROUP BY 1, 2
)
SELECT this.segment_id, date_trunc('week', this.hour_start)::DATE AS week_start,
       count(*) AS matched_hours, avg(this.speed) AS mean_speed, avg(past.speed) AS previous_speed,
       avg(this.speed) / nullif(avg(past.speed), 0) AS speed_ratio
FROM hourly AS this
JOIN hourly AS past
  ON past.segment_id = this.segment_id AND past.hour_start = this.hour_start - INTERVAL 7 DAY
GROUP BY 1, 2
