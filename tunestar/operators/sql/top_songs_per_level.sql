, counts AS (SELECT level, song_id, count(*) AS plays FROM songplays GROUP BY level, song_id),
ranked AS (
  SELECT level, CAST(row_number() OVER (PARTITION BY level ORDER BY plays DESC, song_id NULLS FIRST) AS INTEGER) AS rank,
         song_id, plays
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 5
