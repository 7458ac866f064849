, r AS (SELECT DISTINCT * FROM listen_events WHERE userId <> '' AND ts IS NOT NULL)
SELECT userId AS user_id, CAST(sessionId AS BIGINT) AS session_id,
       epoch_ms(min(ts)) AS started, epoch_ms(max(ts)) AS ended, count(*) AS actions,
       count(*) FILTER (WHERE rtrim(page, ' ') = 'NextSong') AS plays,
       coalesce(sum(length) FILTER (WHERE rtrim(page, ' ') = 'NextSong'), 0) AS listened_seconds
FROM r GROUP BY userId, sessionId
