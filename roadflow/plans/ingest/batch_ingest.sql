WITH $parsed_messages,
kept AS (SELECT * FROM readings WHERE $is_usable QUALIFY $first_per_window)
SELECT $traffic_columns FROM kept
