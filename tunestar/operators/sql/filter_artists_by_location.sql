, headline AS (
  SELECT artist_id FROM song_records GROUP BY artist_id
  ORDER BY count(DISTINCT song_id) DESC, artist_id LIMIT 1
)
SELECT * FROM artists
WHERE location = (SELECT min(location) FROM artists WHERE artist_id IN (SELECT artist_id FROM headline))
