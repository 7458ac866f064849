, counts AS (
  SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
  FROM songplays WHERE artist_id IS NOT NULL GROUP BY artist_id
  ORDER BY plays DESC, artist_id LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist_id) AS INTEGER) AS rank, c.artist_id,
       (SELECT min(name) FROM artists a WHERE a.artist_id = c.artist_id) AS name, plays, listeners
FROM counts c
