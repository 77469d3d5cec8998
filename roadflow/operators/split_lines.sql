-- Given texts(..., body): its lines with their number and their cleaned fields f.
lines AS (
    SELECT *, list_transform(
        string_split(rtrim(line_text, ','), ','),
        lambda piece: replace(regexp_replace(piece, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g'), '"', '')
    ) AS f
    FROM (
        SELECT * EXCLUDE (body, pieces),
               (generate_subscripts(pieces, 1) - 1)::INT AS line_no, unnest(pieces) AS line_text
        FROM (SELECT *, regexp_split_to_array(body, '\r\n|\r|\n') AS pieces FROM texts)
    )
    WHERE line_text <> ''
)
