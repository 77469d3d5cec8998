-- Given fielded(..., f): parsed has the typed columns and the reason, readings the sound rows.
parsed AS (
    SELECT * EXCLUDE (f),
           f[1] AS comments, f[2] AS direction, f[3] AS from_street,
           try_cast(f[4] AS TIMESTAMP) AS last_update,
           try_cast(regexp_replace(f[5], '[\x00-\x20]', '', 'g') AS FLOAT) AS segment_length,
           try_cast(regexp_replace(f[6], '[\x00-\x20]', '', 'g') AS DOUBLE) AS start_latitude,
           try_cast(regexp_replace(f[7], '[\x00-\x20]', '', 'g') AS DOUBLE) AS end_latitude,
           try_cast(regexp_replace(f[8], '[\x00-\x20]', '', 'g') AS DOUBLE) AS end_longitude,
           f[9] AS street_heading, f[10] AS to_street,
           try_cast(f[11] AS INT) AS speed, try_cast(f[12] AS INT)::BIGINT AS segment_id,
           try_cast(regexp_replace(f[13], '[\x00-\x20]', '', 'g') AS DOUBLE) AS start_longitude,
           f[14] AS street,
           CASE
               WHEN len(f) < 14 THEN 'too_few_fields'
               WHEN NOT regexp_full_match(f[4], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d')
                    OR f[4] LIKE '0000%' OR try_cast(f[4] AS TIMESTAMP) IS NULL THEN 'bad_timestamp'
               WHEN len(list_filter([f[11], f[12]], lambda x:
                        regexp_full_match(x, '[+-]?\d+') AND try_cast(x AS INT) IS NOT NULL)) < 2
                    OR len(list_filter([f[5], f[6], f[7], f[8], f[13]], lambda x: regexp_full_match(x,
                        '[\x00-\x20]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)[\x00-\x20]*'
                    ))) < 5 THEN 'bad_number'
           END AS reason
    FROM fielded
),
readings AS (SELECT * EXCLUDE (reason) FROM parsed WHERE reason IS NULL)
