, r AS (SELECT DISTINCT * FROM listen_events WHERE ts IS NOT NULL)
SELECT CAST(epoch_ms(ts) AS DATE) AS day,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS active_listeners,
       count(DISTINCT CASE WHEN userId <> '' AND rtrim(page, ' ') = 'NextSong' THEN userId END) AS playing_listeners,
       count(*) FILTER (WHERE rtrim(page, ' ') = 'NextSong') AS plays
FROM r GROUP BY 1
