SELECT 'start_time' AS key_name, strftime(start_time, '%Y-%m-%d %H:%M:%S.%g') AS missing_value, count(*) AS fact_rows
FROM songplays WHERE start_time IS NOT NULL AND start_time NOT IN (SELECT start_time FROM time_dim) GROUP BY start_time
UNION ALL SELECT 'user_id', user_id, count(*) FROM songplays
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = songplays.user_id) GROUP BY user_id
UNION ALL SELECT 'song_id', song_id, count(*) FROM songplays
WHERE song_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM songs s WHERE s.song_id = songplays.song_id) GROUP BY song_id
UNION ALL SELECT 'artist_id', artist_id, count(*) FROM songplays
WHERE artist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM artists a WHERE a.artist_id = songplays.artist_id) GROUP BY artist_id
