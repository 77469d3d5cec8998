WITH $file_headers,
fielded AS (
    SELECT file_name, line_no,
           list_transform($header_names, lambda name: coalesce(f[list_position(names, name)], '')) AS f
    FROM lines JOIN headers USING (file_name)
    WHERE line_no > header_no AND len(f) = len(names) AND list_has_all(names, ($header_names)[2:])
),
$typed_fields
SELECT * FROM readings
