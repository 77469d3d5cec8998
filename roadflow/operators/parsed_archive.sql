texts AS (SELECT file_name, line_text AS body FROM archive_lines),
$parsed_texts
