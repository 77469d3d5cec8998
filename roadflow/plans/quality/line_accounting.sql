WITH $parsed_messages,
fates AS (
    SELECT publish_time, 'message' AS fate FROM texts
    UNION ALL
    SELECT publish_time, 'header' FROM lines WHERE starts_with(line_text, '"_comments"')
    UNION ALL
    SELECT publish_time, 'malformed' FROM parsed WHERE reason IS NOT NULL
    UNION ALL
    SELECT publish_time, CASE WHEN $is_stale THEN 'stale' ELSE 'unset' END
    FROM readings WHERE NOT $is_usable
    UNION ALL
    SELECT publish_time, CASE WHEN $first_per_window THEN 'written' ELSE 'duplicate' END
    FROM readings WHERE $is_usable
)
SELECT $publish_date AS publish_date,
       count(*) FILTER (fate = 'message') AS messages,
       count(*) FILTER (fate <> 'message') AS line_count,
       count(*) FILTER (fate = 'header') AS headers,
       count(*) FILTER (fate = 'malformed') AS malformed,
       count(*) FILTER (fate = 'stale') AS stale,
       count(*) FILTER (fate = 'unset') AS unset_values,
       count(*) FILTER (fate = 'duplicate') AS duplicates,
       count(*) FILTER (fate = 'written') AS written
FROM fates
GROUP BY 1
