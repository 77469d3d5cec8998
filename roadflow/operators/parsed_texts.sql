$split_lines,
fielded AS (SELECT * FROM lines WHERE NOT starts_with(line_text, '"_comments"')),
$typed_fields
