, versions AS (
  SELECT song_id, count(*) AS versions FROM (
    SELECT DISTINCT num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name,
           song_id, title, duration, year
    FROM song_records) GROUP BY song_id
)
SELECT r.song_id, count(*) AS records, count(DISTINCT source_file) AS files, max(v.versions) AS versions
FROM song_records r JOIN versions v ON r.song_id = v.song_id
GROUP BY r.song_id HAVING count(*) >= 2
