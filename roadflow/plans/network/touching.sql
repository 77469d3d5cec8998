$junctions,
points AS (SELECT segment_id, unnest([origin, target]) AS point FROM roads),
touching AS (
    SELECT DISTINCT a.segment_id, b.segment_id AS other_id FROM points AS a JOIN points AS b USING (point)
)
