WITH RECURSIVE $observations,
$touching,
jammed AS (
    SELECT DISTINCT time_bucket(INTERVAL 15 MINUTE, last_update) AS slot_start, segment_id
    FROM observed SEMI JOIN roads USING (segment_id) WHERE speed <= 9
),
reached AS (
    SELECT slot_start, segment_id, segment_id AS seed FROM jammed
    UNION
    SELECT jammed.slot_start, jammed.segment_id, seed
    FROM reached JOIN touching USING (segment_id)
    JOIN jammed ON jammed.slot_start = reached.slot_start AND jammed.segment_id = other_id
    WHERE other_id > seed
)
SELECT slot_start, segment_id, min(seed) AS cluster_id,
       count(*) OVER (PARTITION BY slot_start, min(seed)) AS cluster_size
FROM reached
GROUP BY slot_start, segment_id
