WITH $parsed_messages
SELECT * EXCLUDE (line_text) FROM readings
