, versions AS (
  SELECT artist_id, count(*) AS versions FROM (
    SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_records)
  GROUP BY artist_id
)
SELECT r.artist_id, max(v.versions) AS versions, count(DISTINCT artist_name) AS names,
       count(DISTINCT artist_location) AS locations,
       count(DISTINCT CASE WHEN artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL
                           THEN row(artist_latitude, artist_longitude) END) AS coordinate_pairs
FROM song_records r JOIN versions v ON r.artist_id = v.artist_id
GROUP BY r.artist_id HAVING max(v.versions) >= 2
