WITH rejects AS (
    WITH $parsed_archive
    SELECT line_text, count(*) AS copies FROM parsed WHERE reason IS NOT NULL GROUP BY line_text
),
fielded AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text, '"((?:[^"]|"")*)"', 1), lambda field: replace(field, '""', '"')
    ) AS f
    FROM rejects
    WHERE regexp_full_match(line_text, '"([^"]|"")*"(,"([^"]|"")*"){13}')
),
$typed_fields
SELECT * FROM readings
