WITH candidates AS (
    SELECT * EXCLUDE (comments, message_id, publish_time, line_no)
    FROM segment_readings WHERE $is_usable
    QUALIFY row_number() OVER (
        PARTITION BY segment_id ORDER BY last_update DESC, publish_time, message_id, line_no
    ) = 1
),
changed AS (
    SELECT c.*, CASE WHEN r.segment_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
    FROM candidates AS c LEFT JOIN road_segments AS r ON r.segment_id = c.segment_id
    WHERE r.last_update IS NULL OR r.last_update < c.last_update
)
SELECT * FROM changed
UNION ALL BY NAME
SELECT *, 'kept' AS outcome FROM road_segments ANTI JOIN changed USING (segment_id)
