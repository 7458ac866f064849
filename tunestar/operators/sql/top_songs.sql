, counts AS (
  SELECT song_id, count(*) AS plays FROM songplays WHERE song_id IS NOT NULL GROUP BY song_id
  ORDER BY plays DESC, song_id LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INTEGER) AS rank, c.song_id,
       (SELECT min(title) FROM songs s WHERE s.song_id = c.song_id) AS title, plays
FROM counts c
