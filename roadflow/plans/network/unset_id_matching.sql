WITH unset AS MATERIALIZED (SELECT DISTINCT * FROM segment_readings WHERE segment_id = 0),
placed AS MATERIALIZED (SELECT * FROM unset WHERE $is_on_globe),
entries AS MATERIALIZED (SELECT * FROM road_segments WHERE segment_id <> 0 AND $is_on_globe),
offsets AS (
    SELECT r.message_id, r.line_no, e.segment_id, 2 * 3958.8 * asin(least(1, sqrt(greatest(
        pow(sin(radians(e.start_latitude - r.start_latitude) / 2), 2)
        + cos(radians(r.start_latitude)) * cos(radians(e.start_latitude))
          * pow(sin(radians(e.start_longitude - r.start_longitude) / 2), 2),
        pow(sin(radians(e.end_latitude - r.end_latitude) / 2), 2)
        + cos(radians(r.end_latitude)) * cos(radians(e.end_latitude))
          * pow(sin(radians(e.end_longitude - r.end_longitude) / 2), 2)
    )))) AS miles
    FROM placed r, entries e
),
matches AS (
    SELECT message_id, line_no, count(*) AS candidates,
           first(segment_id ORDER BY miles, segment_id) AS matched_segment_id, min(miles) AS offset_miles
    FROM offsets WHERE miles <= 0.05 GROUP BY 1, 2
)
SELECT message_id, line_no, last_update, speed, coalesce(candidates, 0) AS candidates,
       matched_segment_id, offset_miles
FROM unset LEFT JOIN matches USING (message_id, line_no)
