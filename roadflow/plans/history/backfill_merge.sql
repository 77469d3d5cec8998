WITH $stored_and_archived
SELECT * EXCLUDE (message_id, publish_time, line_no), 'stored' AS origin FROM stored
UNION ALL BY NAME
SELECT * EXCLUDE (file_name, line_no, line_text), 'archive' AS origin
FROM archived ANTI JOIN stored USING (segment_id, last_update)
