WITH kept AS (SELECT * FROM segment_readings WHERE $is_usable QUALIFY $first_per_window)
SELECT $traffic_columns
FROM kept
WHERE direction || from_street || street_heading || to_street || street IS NOT NULL
  AND start_latitude IS NOT NULL AND start_longitude IS NOT NULL
  AND end_latitude IS NOT NULL AND end_longitude IS NOT NULL
