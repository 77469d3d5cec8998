WITH $parsed_archive,
kept AS (
    SELECT * FROM readings WHERE $is_usable
    QUALIFY row_number() OVER (PARTITION BY segment_id, last_update ORDER BY line_text) = 1
)
SELECT $traffic_columns FROM kept
