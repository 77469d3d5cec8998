WITH $parsed_messages
SELECT segment_id || ': ' || comments AS line_text
FROM readings WHERE $is_usable QUALIFY $first_per_window
