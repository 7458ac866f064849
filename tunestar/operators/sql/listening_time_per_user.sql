, p AS (
  SELECT DISTINCT * FROM listen_events
  WHERE rtrim(page, ' ') = 'NextSong' AND ts IS NOT NULL AND userId <> ''
)
SELECT userId AS user_id, count(*) AS plays, sum(length) AS listened_seconds,
       epoch_ms(min(ts)) AS first_play, epoch_ms(max(ts)) AS last_play
FROM p GROUP BY userId
