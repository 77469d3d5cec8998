WITH $file_headers,
layouts AS (
    SELECT coalesce(names, ['']) AS names, count(*) AS file_count,
           min(modified_time) AS first_seen, max(modified_time) AS last_seen
    FROM snapshot_files LEFT JOIN headers USING (file_name)
    GROUP BY 1
)
SELECT array_to_string(names, ',') AS layout, file_count, first_seen, last_seen,
       list_filter($header_names, lambda name: NOT list_contains(names, name)) AS missing_names,
       names[1:14] = $header_names AS "positional"
FROM layouts
