SELECT 'songplays' AS table_name, 'songplay_id' AS column_name, count(*) FILTER (WHERE songplay_id IS NULL) AS null_count FROM songplays
UNION ALL SELECT 'songplays', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM songplays
UNION ALL SELECT 'songplays', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM songplays
UNION ALL SELECT 'users', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM users
UNION ALL SELECT 'users', 'first_name', count(*) FILTER (WHERE first_name IS NULL) FROM users
UNION ALL SELECT 'users', 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM users
UNION ALL SELECT 'songs', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM songs
UNION ALL SELECT 'songs', 'title', count(*) FILTER (WHERE title IS NULL) FROM songs
UNION ALL SELECT 'songs', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM songs
UNION ALL SELECT 'artists', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM artists
UNION ALL SELECT 'artists', 'name', count(*) FILTER (WHERE name IS NULL) FROM artists
UNION ALL SELECT 'time', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM time_dim
UNION ALL SELECT 'time', 'hour', count(*) FILTER (WHERE hour IS NULL) FROM time_dim
UNION ALL SELECT 'time', 'day', count(*) FILTER (WHERE day IS NULL) FROM time_dim
UNION ALL SELECT 'time', 'week', count(*) FILTER (WHERE week IS NULL) FROM time_dim
UNION ALL SELECT 'time', 'month', count(*) FILTER (WHERE month IS NULL) FROM time_dim
UNION ALL SELECT 'time', 'year', count(*) FILTER (WHERE year IS NULL) FROM time_dim
UNION ALL SELECT 'time', 'weekday', count(*) FILTER (WHERE weekday IS NULL) FROM time_dim
