, p AS (SELECT DISTINCT * FROM listen_events WHERE ts IS NOT NULL AND rtrim(page, ' ') = 'NextSong')
SELECT CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, count(*) AS plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM p GROUP BY 1
