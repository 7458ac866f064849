, p AS (
  SELECT DISTINCT * FROM listen_events
  WHERE rtrim(page, ' ') = 'NextSong' AND ts IS NOT NULL AND artist IS NOT NULL
),
d AS (SELECT rtrim(artist, ' ') AS artist, CAST(epoch_ms(ts) AS DATE) AS day, count(*) AS plays FROM p GROUP BY 1, 2)
SELECT a.artist, a.day, a.plays,
       (SELECT sum(b.plays) FROM d b WHERE b.artist = a.artist AND b.day BETWEEN a.day - 6 AND a.day) AS plays_7d
FROM d a
