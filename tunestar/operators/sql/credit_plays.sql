-- Full case folding of the letters that lower-casing leaves apart is spelled out.
, plays AS (
  SELECT DISTINCT userId AS user_id, sessionId AS session_id, itemInSession AS item_in_session, epoch_ms(ts) AS start_time, song, artist, length
  FROM listen_events
  WHERE rtrim(page, ' ') = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL
),
spelled AS (
  SELECT *, replace(replace(nfc_normalize(lower(nfc_normalize(trim(song, ' ')))), 'ς', 'σ'), 'ß', 'ss') AS s,
         replace(replace(nfc_normalize(lower(nfc_normalize(trim(artist, ' ')))), 'ς', 'σ'), 'ß', 'ss') AS a
  FROM plays
),
catalog AS (
  SELECT DISTINCT song_id, artist_id, duration,
         replace(replace(nfc_normalize(lower(nfc_normalize(trim(title, ' ')))), 'ς', 'σ'), 'ß', 'ss') AS s,
         replace(replace(nfc_normalize(lower(nfc_normalize(trim(artist_name, ' ')))), 'ς', 'σ'), 'ß', 'ss') AS a
  FROM song_records
)
SELECT p.user_id, p.session_id, p.item_in_session, p.start_time, p.song, p.artist, p.length, c.song_id, c.artist_id
FROM spelled p LEFT JOIN catalog c ON c.s = p.s AND c.a = p.a AND abs(c.duration - p.length) < 4
QUALIFY row_number() OVER (
  PARTITION BY p.user_id, p.session_id, p.item_in_session, p.start_time, p.song, p.artist, p.length
  ORDER BY abs(c.duration - p.length) NULLS LAST, c.song_id, c.artist_id) = 1
