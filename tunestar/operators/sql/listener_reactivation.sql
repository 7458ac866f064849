, p AS (
  SELECT userId, ts, song, artist FROM listen_events
  WHERE userId <> '' AND ts IS NOT NULL AND rtrim(page, ' ') = 'NextSong'
),
i AS (SELECT DISTINCT userId, ts FROM p),
g AS (SELECT userId, ts, lag(ts) OVER (PARTITION BY userId ORDER BY ts) AS prev FROM i),
-- a silence is 30 days or more between play instants (2592000000 ms)
rt AS (SELECT userId, ts, prev FROM g WHERE prev IS NOT NULL AND ts - prev >= 2592000000),
f AS (
  SELECT userId, ts, song, artist,
         row_number() OVER (PARTITION BY userId, ts ORDER BY song NULLS FIRST, artist NULLS FIRST) AS k
  FROM p
)
SELECT rt.userId AS user_id, epoch_ms(rt.ts) AS returned_at,
       CAST(floor((rt.ts - rt.prev) / 86400000.0) AS INTEGER) AS silent_days,
       f.song AS first_song, f.artist AS first_artist
FROM rt JOIN f ON f.userId = rt.userId AND f.ts = rt.ts AND f.k = 1
