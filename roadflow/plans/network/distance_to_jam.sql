WITH RECURSIVE $junctions,
used AS (SELECT * FROM roads WHERE $has_length),
best (segment_id, origin, miles) USING KEY (segment_id) AS (
    SELECT segment_id, origin, 0::DOUBLE FROM used WHERE speed BETWEEN 0 AND 9
    UNION ALL
    SELECT used.segment_id, used.origin, min(used.segment_length::DOUBLE + best.miles)
    FROM best JOIN used ON used.target = best.origin
    LEFT JOIN recurring.best AS known ON known.segment_id = used.segment_id
    WHERE known.miles IS NULL OR used.segment_length::DOUBLE + best.miles < known.miles
    GROUP BY 1, 2
)
SELECT segment_id, miles AS miles_to_jam FROM used LEFT JOIN best USING (segment_id)
