WITH placed AS MATERIALIZED (SELECT * FROM road_segments WHERE $is_on_globe)
SELECT segment_id, 'bad_point' AS fault FROM road_segments WHERE NOT $is_on_globe
UNION ALL
SELECT segment_id, 'bad_length' FROM road_segments WHERE NOT $has_length
UNION ALL
SELECT segment_id, 'zero_extent' FROM placed
WHERE start_latitude = end_latitude AND start_longitude = end_longitude
UNION ALL
SELECT segment_id, 'length_mismatch' FROM placed
WHERE $has_length AND abs(segment_length - 2 * 3958.8 * asin(least(1, sqrt(
    pow(sin(radians(end_latitude - start_latitude) / 2), 2)
    + cos(radians(start_latitude)) * cos(radians(end_latitude))
      * pow(sin(radians(end_longitude - start_longitude) / 2), 2)
)))) > segment_length / 4
UNION ALL
SELECT segment_id, 'wrong_direction' FROM placed
WHERE (direction = 'NB' AND end_latitude <= start_latitude)
   OR (direction = 'SB' AND end_latitude >= start_latitude)
   OR (direction = 'EB' AND end_longitude <= start_longitude)
   OR (direction = 'WB' AND end_longitude >= start_longitude)
