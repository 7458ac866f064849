, plays AS (
  SELECT DISTINCT * FROM staging_events
  WHERE page = 'NextSong' AND ts IS NOT NULL AND song IS NOT NULL AND userId IS NOT NULL
),
flagged AS (
  SELECT CAST(epoch_ms(p.ts) AS DATE) AS day,
         EXISTS (SELECT 1 FROM songs s WHERE s.title = p.song AND s.duration = p.length)
         AND EXISTS (SELECT 1 FROM artists a WHERE a.name = p.artist) AS ok
  FROM plays p
)
SELECT day, count(*) AS plays, count(*) FILTER (WHERE ok) AS matched,
       (count(*) FILTER (WHERE ok)) / count(*) AS match_rate
FROM flagged GROUP BY day
