texts AS (SELECT file_name, file_text AS body FROM snapshot_files),
$split_lines,
headers AS (
    SELECT file_name, line_no AS header_no,
           list_transform(f, lambda name: replace(lower(name), chr(65279), '')) AS names
    FROM lines
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1
)
