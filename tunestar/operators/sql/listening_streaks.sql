, d AS (
  SELECT DISTINCT userId, CAST(epoch_ms(ts) AS DATE) AS d FROM listen_events
  WHERE rtrim(page, ' ') = 'NextSong' AND ts IS NOT NULL AND userId <> ''
),
g AS (SELECT userId, d, d - CAST(row_number() OVER (PARTITION BY userId ORDER BY d) AS INTEGER) AS grp FROM d),
runs AS (SELECT userId, grp, count(*) AS len, min(d) AS start FROM g GROUP BY userId, grp),
best AS (SELECT userId, len, start, row_number() OVER (PARTITION BY userId ORDER BY len DESC, start) AS rk FROM runs),
days AS (SELECT userId, count(*) AS play_days FROM d GROUP BY userId)
SELECT b.userId AS user_id, CAST(b.len AS INTEGER) AS longest_streak, b.start AS streak_start, days.play_days
FROM best b JOIN days USING (userId) WHERE b.rk = 1
