, r AS (
  SELECT userId, ts, level FROM listen_events
  WHERE userId <> '' AND ts IS NOT NULL AND level IN ('free', 'paid')
),
o AS (SELECT userId, ts, level, lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS prev FROM r),
cv AS (SELECT userId, min(ts) AS free_at FROM o WHERE level = 'free' AND prev = 'paid' GROUP BY userId),
pf AS (SELECT userId, min(ts) AS paid_from FROM r WHERE level = 'paid' GROUP BY userId),
b AS (
  SELECT userId,
         count(*) FILTER (WHERE rtrim(page, ' ') = 'NextSong' AND level = 'paid') AS plays,
         count(*) FILTER (WHERE rtrim(page, ' ') = 'Ad Break') AS ads
  FROM (
    SELECT DISTINCT e.* FROM listen_events e JOIN cv ON e.userId = cv.userId
    WHERE (e.level = 'paid' OR rtrim(e.page, ' ') = 'Ad Break') AND e.ts < cv.free_at
  ) GROUP BY userId
)
SELECT cv.userId AS user_id, epoch_ms(cv.free_at) AS first_free_at,
       coalesce(b.plays, 0) AS paid_plays_before, coalesce(b.ads, 0) AS ad_breaks_before,
       CAST(floor((cv.free_at - pf.paid_from) / 86400000.0) AS INTEGER) AS days_paid
FROM cv LEFT JOIN pf ON pf.userId = cv.userId LEFT JOIN b ON b.userId = cv.userId
