, plays AS (
  SELECT * FROM staging_events
  WHERE page = 'NextSong' AND ts IS NOT NULL AND song IS NOT NULL AND userId IS NOT NULL
),
flagged AS (
  SELECT p.*,
         EXISTS (SELECT 1 FROM songs s WHERE s.title = p.song AND s.duration = p.length) AS song_ok,
         EXISTS (SELECT 1 FROM artists a WHERE a.name = p.artist) AS artist_ok
  FROM plays p
)
SELECT song, artist, count(*) AS plays, count(DISTINCT userId) AS listeners
FROM flagged WHERE NOT (song_ok AND artist_ok) GROUP BY song, artist
