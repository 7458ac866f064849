SELECT 'users' AS table_name, user_id AS key_value FROM users
UNION ALL SELECT 'songs', song_id FROM songs
UNION ALL SELECT 'artists', artist_id FROM artists
UNION ALL SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S.%g') FROM time_dim
