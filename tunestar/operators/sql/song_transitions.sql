, p AS (
  SELECT DISTINCT * FROM listen_events
  WHERE rtrim(page, ' ') = 'NextSong' AND ts IS NOT NULL AND song IS NOT NULL AND userId <> ''
),
o AS (
  SELECT rtrim(song, ' ') AS from_song, rtrim(artist, ' ') AS from_artist,
         lead(rtrim(song, ' ')) OVER w AS to_song, lead(rtrim(artist, ' ')) OVER w AS to_artist,
         lead(1) OVER w AS has_next
  FROM p WINDOW w AS (PARTITION BY userId, sessionId ORDER BY ts, itemInSession, artist NULLS FIRST, auth NULLS FIRST, firstName NULLS FIRST, gender NULLS FIRST, lastName NULLS FIRST, length NULLS FIRST, level NULLS FIRST, location NULLS FIRST, method NULLS FIRST, page NULLS FIRST, registration NULLS FIRST, song NULLS FIRST, status NULLS FIRST, userAgent NULLS FIRST, source_file NULLS FIRST)
)
SELECT from_song, from_artist, to_song, to_artist, count(*) AS transitions
FROM o WHERE has_next IS NOT NULL GROUP BY 1, 2, 3, 4
