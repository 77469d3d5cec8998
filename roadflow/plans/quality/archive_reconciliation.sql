WITH $parsed_archive,
archived AS (
    SELECT segment_id, last_update, list_sort(list(DISTINCT speed)) AS archived_speeds
    FROM readings GROUP BY 1, 2
),
stored AS (
    SELECT segment_id, last_update, list_sort(list(DISTINCT speed)) AS stored_speeds
    FROM segment_readings GROUP BY 1, 2
)
SELECT segment_id, last_update::DATE AS update_date,
       count(*) FILTER (stored_speeds IS NULL) AS only_archive,
       count(*) FILTER (archived_speeds IS NULL) AS only_stored,
       count(*) FILTER (archived_speeds = stored_speeds) AS agreeing,
       count(*) FILTER (archived_speeds <> stored_speeds) AS differing
FROM archived FULL JOIN stored USING (segment_id, last_update)
GROUP BY 1, 2
