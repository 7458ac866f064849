, c AS (
  SELECT userId, ts, level FROM listen_events
  WHERE userId <> '' AND rtrim(page, ' ') = 'Account Closed' AND ts IS NOT NULL
),
f AS (SELECT userId, min(ts) AS closed FROM c GROUP BY userId),
l AS (
  SELECT f.userId, f.closed, max(c.level) AS level FROM f JOIN c ON c.userId = f.userId AND c.ts = f.closed
  GROUP BY f.userId, f.closed
),
pb AS (
  SELECT userId, count(*) AS n FROM (
    SELECT DISTINCT e.* FROM listen_events e JOIN f ON e.userId = f.userId
    WHERE rtrim(e.page, ' ') = 'NextSong' AND e.ts < f.closed) GROUP BY userId
),
da AS (
  SELECT e.userId, count(DISTINCT CAST(epoch_ms(e.ts) AS DATE)) AS n FROM listen_events e
  JOIN f ON e.userId = f.userId WHERE e.ts <= f.closed GROUP BY e.userId
)
SELECT l.userId AS user_id, epoch_ms(l.closed) AS closed_at, l.level,
       coalesce(pb.n, 0) AS plays_before, coalesce(da.n, 0) AS days_active
FROM l LEFT JOIN pb ON pb.userId = l.userId LEFT JOIN da ON da.userId = l.userId
