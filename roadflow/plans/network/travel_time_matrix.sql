WITH RECURSIVE $junctions,
used AS (
    SELECT *, 3600 * segment_length::DOUBLE / speed AS cost FROM roads WHERE speed > 0 AND $has_length
),
best (first_id, last_id, target, cost) USING KEY (first_id, last_id) AS (
    SELECT segment_id, segment_id, target, cost FROM used
    UNION ALL
    SELECT best.first_id, used.segment_id, used.target, min(best.cost + used.cost)
    FROM best JOIN used ON used.origin = best.target
    LEFT JOIN recurring.best AS known
           ON known.first_id = best.first_id AND known.last_id = used.segment_id
    WHERE best.cost + used.cost < coalesce(known.cost, 300.5)
    GROUP BY 1, 2, 3
)
SELECT first_id AS from_segment_id, last_id AS to_segment_id, cost AS travel_seconds
FROM best
WHERE first_id <> last_id
