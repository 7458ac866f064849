SELECT t AS table_name, true AS exists, CAST(0 AS BIGINT) AS row_count
FROM (VALUES ('staging_events'), ('staging_songs'), ('users'), ('songs'), ('artists'), ('time'), ('songplays')) v(t)
