WITH $stored_and_archived
SELECT segment_id, last_update, last_update::DATE AS update_date, speed, street, direction
FROM stored WHERE last_update::DATE <> DATE '2024-03-08'
UNION ALL
SELECT segment_id, last_update, last_update::DATE, speed, street, direction
FROM archived WHERE last_update::DATE = DATE '2024-03-08'
