$parsed_archive,
stored AS (SELECT * FROM segment_readings WHERE $is_usable QUALIFY $first_per_measurement),
archived AS (
    SELECT * FROM readings WHERE $is_usable
    QUALIFY row_number() OVER (PARTITION BY segment_id, last_update ORDER BY line_text) = 1
)
