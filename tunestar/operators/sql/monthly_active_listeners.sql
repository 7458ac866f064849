, p AS (SELECT DISTINCT * FROM listen_events WHERE ts IS NOT NULL AND rtrim(page, ' ') = 'NextSong' AND userId <> '')
SELECT CAST(date_trunc('month', CAST(epoch_ms(ts) AS DATE)) AS DATE) AS month,
       count(DISTINCT userId) AS listeners, count(*) AS plays
FROM p GROUP BY 1
