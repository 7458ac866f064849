SELECT * FROM songplays
WHERE start_time >= TIMESTAMP '2025-10-01 00:00:00' AND start_time < TIMESTAMP '2025-10-08 00:00:00'
