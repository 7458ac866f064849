, p AS (SELECT DISTINCT * FROM listen_events WHERE ts IS NOT NULL AND rtrim(page, ' ') = 'NextSong')
SELECT CAST(epoch_ms(ts) AS DATE) AS day,
       count(*) FILTER (WHERE level = 'free') AS free_plays,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays,
       count(*) FILTER (WHERE level IS NULL OR level NOT IN ('free', 'paid')) AS other_plays,
       CASE WHEN count(*) FILTER (WHERE level IN ('free', 'paid')) > 0
            THEN (count(*) FILTER (WHERE level = 'paid')) / (count(*) FILTER (WHERE level IN ('free', 'paid'))) END
         AS paid_share
FROM p GROUP BY 1
