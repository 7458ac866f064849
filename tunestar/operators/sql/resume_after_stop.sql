SELECT 'staging_events' AS table_name, count(*) AS row_count FROM staging_events
UNION ALL SELECT 'staging_songs', count(*) FROM staging_songs
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'songs', count(*) FROM songs
UNION ALL SELECT 'artists', count(*) FROM artists
UNION ALL SELECT 'time', count(*) FROM time_dim
UNION ALL SELECT 'songplays', count(*) FROM songplays
