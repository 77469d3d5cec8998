WITH RECURSIVE $touching,
reached AS (
    SELECT segment_id, segment_id AS seed FROM roads
    WHERE segment_id NOT IN (SELECT segment_id FROM touching WHERE other_id < segment_id)
    UNION
    SELECT other_id, seed FROM reached JOIN touching USING (segment_id) WHERE other_id > seed
)
SELECT segment_id, min(seed) AS network_id, count(*) OVER (PARTITION BY min(seed)) AS network_size
FROM reached
GROUP BY segment_id
