, p AS (
  SELECT DISTINCT * FROM listen_events
  WHERE rtrim(page, ' ') = 'NextSong' AND ts IS NOT NULL AND song IS NOT NULL AND userId <> ''
),
o AS (
  SELECT userId, rtrim(song, ' ') AS s, rtrim(artist, ' ') AS a,
         lag(rtrim(song, ' ')) OVER w AS ps, lag(rtrim(artist, ' ')) OVER w AS pa, row_number() OVER w AS rn
  FROM p WINDOW w AS (PARTITION BY userId, sessionId ORDER BY ts, itemInSession, artist NULLS FIRST, auth NULLS FIRST, firstName NULLS FIRST, gender NULLS FIRST, lastName NULLS FIRST, length NULLS FIRST, level NULLS FIRST, location NULLS FIRST, method NULLS FIRST, page NULLS FIRST, registration NULLS FIRST, song NULLS FIRST, status NULLS FIRST, userAgent NULLS FIRST, source_file NULLS FIRST)
)
SELECT userId AS user_id, count(*) AS plays,
       count(*) FILTER (WHERE rn > 1 AND s IS NOT DISTINCT FROM ps AND a IS NOT DISTINCT FROM pa) AS repeats
FROM o GROUP BY userId
