, follows AS (
  SELECT userId AS user_id, rtrim(artist, ' ') AS artist, min(ts) AS ts
  FROM artist_follows WHERE userId <> '' AND ts IS NOT NULL GROUP BY 1, 2
),
plays AS (
  SELECT userId AS user_id, rtrim(artist, ' ') AS artist, ts FROM (SELECT DISTINCT * FROM listen_events)
  WHERE rtrim(page, ' ') = 'NextSong' AND ts IS NOT NULL AND artist IS NOT NULL AND userId IS NOT NULL
)
SELECT f.user_id, f.artist, epoch_ms(f.ts) AS followed_at, CAST(w AS INTEGER) AS week, count(p.ts) AS plays
FROM follows f CROSS JOIN range(-4, 4) r(w)
LEFT JOIN plays p ON p.user_id = f.user_id AND p.artist = f.artist
  AND p.ts >= f.ts + w * 604800000 AND p.ts < f.ts + (w + 1) * 604800000
GROUP BY ALL
