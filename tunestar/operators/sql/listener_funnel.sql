, r AS (SELECT DISTINCT * FROM listen_events WHERE userId <> '' AND ts IS NOT NULL),
s AS (
  SELECT min(ts) AS t0,
         min(ts) FILTER (WHERE rtrim(page, ' ') = 'Home') AS first_home,
         min(ts) FILTER (WHERE rtrim(page, ' ') = 'NextSong') AS first_play,
         max(ts) FILTER (WHERE rtrim(page, ' ') = 'NextSong') AS last_play,
         max(ts) FILTER (WHERE rtrim(page, ' ') = 'Upgrade') AS last_upgrade
  FROM r GROUP BY userId, sessionId
)
SELECT CAST(epoch_ms(t0) AS DATE) AS day, count(*) AS sessions,
       count(*) FILTER (WHERE last_play > first_home) AS home_then_play,
       count(*) FILTER (WHERE last_upgrade > first_play) AS play_then_upgrade
FROM s GROUP BY 1
