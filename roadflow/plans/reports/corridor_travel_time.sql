WITH $observations,
members AS (
    SELECT segment_id, street, direction, segment_length::DOUBLE AS miles,
           sum(segment_length::DOUBLE) OVER (PARTITION BY street, direction) AS corridor_miles
    FROM road_segments WHERE street IS NOT NULL AND direction IS NOT NULL AND $has_length
),
speeds AS (
    SELECT segment_id, time_bucket(INTERVAL 15 MINUTE, last_update) AS slot_start,
           greatest(avg(speed), 1) AS speed
    FROM observed GROUP BY 1, 2
)
SELECT street, direction, slot_start, count(*) AS segments, sum(miles) AS covered_miles,
       max(corridor_miles) AS corridor_miles, sum(60 * miles / speed) AS travel_minutes
FROM speeds JOIN members USING (segment_id)
GROUP BY 1, 2, 3
