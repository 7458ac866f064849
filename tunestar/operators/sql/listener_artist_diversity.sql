, p AS (
  SELECT DISTINCT * FROM listen_events
  WHERE rtrim(page, ' ') = 'NextSong' AND ts IS NOT NULL AND artist IS NOT NULL AND userId <> ''
),
q AS (SELECT userId, rtrim(artist, ' ') AS a, rtrim(song, ' ') AS s FROM p),
pa AS (SELECT userId, a, count(*) AS n FROM q GROUP BY 1, 2),
top AS (SELECT userId, a, n, row_number() OVER (PARTITION BY userId ORDER BY n DESC, a) AS rk FROM pa),
tot AS (
  SELECT userId, count(*) AS plays, count(DISTINCT a) AS artists, count(DISTINCT row(s, a)) AS songs
  FROM q GROUP BY 1
)
SELECT tot.userId AS user_id, plays, artists, songs, top.a AS top_artist, top.n / plays AS top_share
FROM tot JOIN top ON top.userId = tot.userId AND top.rk = 1
