-- Staging coercion and the star tables, as one run builds them.
-- Text loses trailing blanks; decimals lose their fraction toward zero.
WITH RECURSIVE
staging_events AS (
  SELECT
    rtrim(artist, ' ') AS artist,
    rtrim(auth, ' ') AS auth,
    rtrim(firstName, ' ') AS firstName,
    rtrim(gender, ' ') AS gender,
    CAST(itemInSession AS SMALLINT) AS itemInSession,
    rtrim(lastName, ' ') AS lastName,
    CAST(trunc(length) AS DECIMAL(18,0)) AS length,
    rtrim(level, ' ') AS level,
    rtrim(location, ' ') AS location,
    rtrim(method, ' ') AS method,
    rtrim(page, ' ') AS page,
    CAST(trunc(registration) AS DECIMAL(18,0)) AS registration,
    CAST(sessionId AS SMALLINT) AS sessionId,
    rtrim(song, ' ') AS song,
    CAST(status AS VARCHAR) AS status,
    ts,
    rtrim(userAgent, ' ') AS userAgent,
    rtrim(userId, ' ') AS userId
  FROM listen_events
),
staging_songs AS (
  SELECT
    CAST(num_songs AS SMALLINT) AS num_songs,
    rtrim(artist_id, ' ') AS artist_id,
    CAST(trunc(artist_latitude) AS DECIMAL(18,0)) AS artist_latitude,
    CAST(trunc(artist_longitude) AS DECIMAL(18,0)) AS artist_longitude,
    rtrim(artist_location, ' ') AS artist_location,
    rtrim(artist_name, ' ') AS artist_name,
    rtrim(song_id, ' ') AS song_id,
    rtrim(title, ' ') AS title,
    CAST(trunc(duration) AS DECIMAL(18,0)) AS duration,
    CAST(year AS SMALLINT) AS year
  FROM song_records
),
users AS (
  SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
  FROM staging_events
  WHERE userId IS NOT NULL AND firstName IS NOT NULL AND lastName IS NOT NULL
),
songs AS (
  SELECT DISTINCT song_id, title, artist_id, year, duration FROM staging_songs
),
artists AS (
  SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude
  FROM staging_songs
),
time_dim AS (
  SELECT start_time,
         CAST(hour(start_time) AS SMALLINT) AS hour,
         CAST(day(start_time) AS SMALLINT) AS day,
         CAST(week(start_time) AS SMALLINT) AS week,
         CAST(month(start_time) AS SMALLINT) AS month,
         CAST(year(start_time) AS SMALLINT) AS year,
         CAST(dayofweek(start_time) AS SMALLINT) AS weekday
  FROM (SELECT DISTINCT epoch_ms(ts) AS start_time FROM staging_events WHERE page = 'NextSong' AND ts IS NOT NULL)
),
songplays_base AS (
  SELECT DISTINCT epoch_ms(e.ts) AS start_time, e.userId AS user_id, e.level, s.song_id, a.artist_id,
         e.sessionId AS session_id, e.location, e.userAgent AS user_agent
  FROM staging_events e
  JOIN songs s ON e.song = s.title AND e.length = s.duration
  JOIN artists a ON e.artist = a.name
  WHERE e.page = 'NextSong' AND e.ts IS NOT NULL AND e.song IS NOT NULL AND e.userId IS NOT NULL
),
songplays AS (
  SELECT CAST(row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST, song_id NULLS FIRST,
              artist_id NULLS FIRST, level NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST,
              user_agent NULLS FIRST) - 1 AS BIGINT) AS songplay_id, *
  FROM songplays_base
)
