, p AS (
  SELECT DISTINCT * FROM listen_events
  WHERE rtrim(page, ' ') = 'NextSong' AND ts IS NOT NULL AND artist IS NOT NULL AND location IS NOT NULL
),
c AS (SELECT rtrim(location, ' ') AS location, rtrim(artist, ' ') AS artist, count(*) AS n FROM p GROUP BY 1, 2),
r AS (
  SELECT location, artist, n, row_number() OVER (PARTITION BY location ORDER BY n DESC, artist) AS rk,
         sum(n) OVER (PARTITION BY location) AS location_plays
  FROM c
)
SELECT location, artist, n AS plays, CAST(location_plays AS BIGINT) AS location_plays FROM r WHERE rk = 1
