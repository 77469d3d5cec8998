WITH $parsed_messages
SELECT message_id, publish_time, line_no, line_text, reason FROM parsed WHERE reason IS NOT NULL
