, ev_r AS (
  SELECT ts, userId, level, song, CAST(round(length) AS DECIMAL(18,0)) AS length, artist, sessionId,
         location, userAgent, page
  FROM (SELECT ts, rtrim(userId, ' ') AS userId, rtrim(level, ' ') AS level, rtrim(song, ' ') AS song, length,
               rtrim(artist, ' ') AS artist, CAST(sessionId AS SMALLINT) AS sessionId,
               rtrim(location, ' ') AS location, rtrim(userAgent, ' ') AS userAgent, rtrim(page, ' ') AS page
        FROM listen_events)
),
songs_r AS (
  SELECT DISTINCT rtrim(song_id, ' ') AS song_id, rtrim(title, ' ') AS title, rtrim(artist_id, ' ') AS artist_id,
         CAST(year AS SMALLINT) AS year, CAST(round(duration) AS DECIMAL(18,0)) AS duration
  FROM song_records
),
base_r AS (
  SELECT DISTINCT epoch_ms(e.ts) AS start_time, e.userId AS user_id, e.level, s.song_id, a.artist_id,
         e.sessionId AS session_id, e.location, e.userAgent AS user_agent
  FROM ev_r e
  JOIN songs_r s ON e.song = s.title AND e.length = s.duration
  JOIN artists a ON e.artist = a.name
  WHERE e.page = 'NextSong' AND e.ts IS NOT NULL AND e.song IS NOT NULL AND e.userId IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST,
            song_id NULLS FIRST, artist_id NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST,
            user_agent NULLS FIRST) - 1 AS BIGINT) AS songplay_id, *
FROM base_r
