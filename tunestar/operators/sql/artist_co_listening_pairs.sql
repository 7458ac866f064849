, la AS (
  SELECT DISTINCT userId, rtrim(artist, ' ') AS artist FROM listen_events
  WHERE rtrim(page, ' ') = 'NextSong' AND artist IS NOT NULL AND userId <> ''
),
n AS (SELECT artist, count(*) AS n FROM la GROUP BY artist),
pairs AS (
  SELECT x.artist AS artist_a, y.artist AS artist_b, count(*) AS shared
  FROM la x JOIN la y ON x.userId = y.userId AND x.artist < y.artist
  GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT p.artist_a, p.artist_b, p.shared, p.shared / (na.n + nb.n - p.shared) AS jaccard
FROM pairs p JOIN n na ON na.artist = p.artist_a JOIN n nb ON nb.artist = p.artist_b
