, r AS (SELECT DISTINCT * FROM listen_events WHERE ts IS NOT NULL AND userId <> ''),
o AS (
  SELECT userId, page, length, ts, lead(ts) OVER (PARTITION BY userId, sessionId ORDER BY ts, itemInSession, artist NULLS FIRST, auth NULLS FIRST, firstName NULLS FIRST, gender NULLS FIRST, lastName NULLS FIRST, length NULLS FIRST, level NULLS FIRST, location NULLS FIRST, method NULLS FIRST, page NULLS FIRST, registration NULLS FIRST, song NULLS FIRST, status NULLS FIRST, userAgent NULLS FIRST, source_file NULLS FIRST) AS nts FROM r
),
p AS (
  SELECT userId, count(*) AS plays,
         count(*) FILTER (WHERE nts IS NOT NULL AND nts - ts < length * 1000) AS skips
  FROM o WHERE rtrim(page, ' ') = 'NextSong' AND length IS NOT NULL GROUP BY userId
)
SELECT userId AS user_id, plays, skips, skips / plays AS skip_rate FROM p
