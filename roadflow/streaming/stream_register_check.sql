SELECT DISTINCT message_id, line_no, seen.segment_id,
       CASE WHEN known.segment_id IS NULL THEN 'unknown_segment'
            WHEN seen.street IS DISTINCT FROM known.street THEN 'street_differs'
            WHEN seen.direction IS DISTINCT FROM known.direction THEN 'direction_differs' END AS problem,
       seen.street, seen.direction,
       known.street AS registered_street, known.direction AS registered_direction
FROM segment_readings AS seen
LEFT JOIN road_segments AS known ON known.segment_id = seen.segment_id
WHERE seen.segment_id <> 0 AND problem IS NOT NULL
