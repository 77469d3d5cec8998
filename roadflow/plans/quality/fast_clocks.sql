WITH firsts AS (
    SELECT *, (epoch_us(last_update) - epoch_us(publish_time)) / 1e6 AS lead_seconds
    FROM segment_readings WHERE segment_id <> 0 QUALIFY $first_per_measurement
)
SELECT segment_id, $publish_date AS publish_date, count(*) AS measurements,
       count(*) FILTER (lead_seconds > 60) AS ahead, max(lead_seconds) AS max_lead_seconds
FROM firsts
GROUP BY 1, 2
HAVING ahead > 0
