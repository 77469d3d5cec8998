WITH numbered AS (
    SELECT file_name, len(pieces) AS piece_count,
           generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece
    FROM (SELECT file_name, string_split(file_text, chr(10)) AS pieces FROM snapshot_files)
),
trimmed AS (
    SELECT file_name, (place - 1)::INT AS line_no,
           regexp_replace(piece, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS line
    FROM numbered
    WHERE piece <> '' OR place < piece_count
),
lines AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(line, ',+') THEN []
                ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM trimmed
)
SELECT body.file_name, body.line_no,
       coalesce(array_to_string(
           list_transform(head.f, lambda name, i: name || ':' || body.f[i] || ', '), ''
       ), '') AS labelled_record
FROM lines AS body
JOIN lines AS head ON head.file_name = body.file_name AND head.line_no = 0
WHERE body.line_no > 0 AND len(body.f) >= len(head.f)
