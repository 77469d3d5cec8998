(speed = -1 AND last_update < TIMESTAMP '2024-03-15')
