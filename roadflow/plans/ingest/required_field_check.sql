WITH checked AS (
    SELECT DISTINCT message_id, line_no, segment_id, list_filter([
        CASE WHEN direction IS NULL THEN 'direction' END,
        CASE WHEN from_street IS NULL THEN 'from_street' END,
        CASE WHEN start_latitude IS NULL THEN 'start_latitude' END,
        CASE WHEN end_latitude IS NULL THEN 'end_latitude' END,
        CASE WHEN end_longitude IS NULL THEN 'end_longitude' END,
        CASE WHEN street_heading IS NULL THEN 'street_heading' END,
        CASE WHEN to_street IS NULL THEN 'to_street' END,
        CASE WHEN start_longitude IS NULL THEN 'start_longitude' END,
        CASE WHEN street IS NULL THEN 'street' END
    ], lambda name: name IS NOT NULL) AS missing_fields
    FROM segment_readings
)
SELECT * FROM checked WHERE len(missing_fields) > 0
