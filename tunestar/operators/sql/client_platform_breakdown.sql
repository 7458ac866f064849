, p AS (SELECT DISTINCT * FROM listen_events WHERE ts IS NOT NULL AND rtrim(page, ' ') = 'NextSong')
SELECT CASE WHEN strpos(userAgent, '(') > 0
            THEN trim(split_part(split_part(substr(userAgent, strpos(userAgent, '(') + 1), ')', 1), ';', 1), ' ')
       END AS platform,
       count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM p GROUP BY 1
