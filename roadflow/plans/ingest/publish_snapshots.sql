SELECT file_name AS message_id, modified_time AS publish_time,
       CASE WHEN body = '' OR ends_with(body, chr(10)) THEN body ELSE body || chr(10) END AS payload
FROM (SELECT *, regexp_replace(file_text, '\r\n?', chr(10), 'g') AS body FROM snapshot_files)
