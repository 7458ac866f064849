, runs AS (
  SELECT DISTINCT userId AS user_id, sessionId AS session_id, ts AS start_ms, ts + CAST(trunc(length) AS BIGINT) * 1000 AS end_ms
  FROM listen_events
  WHERE rtrim(page, ' ') = 'NextSong' AND ts IS NOT NULL AND userId <> '' AND length >= 1
),
instants AS (SELECT user_id, start_ms AS moment FROM runs UNION SELECT user_id, end_ms FROM runs),
spans AS (SELECT user_id, moment, lead(moment) OVER (PARTITION BY user_id ORDER BY moment) AS until FROM instants),
playing AS (
  SELECT s.user_id, s.moment, s.until, count(DISTINCT r.session_id) AS sessions
  FROM spans s JOIN runs r ON r.user_id = s.user_id AND r.start_ms <= s.moment AND r.end_ms > s.moment
  GROUP BY ALL
)
SELECT user_id, max(sessions) AS peak_sessions, epoch_ms(min(moment)) AS first_overlap_at, CAST(sum(until - moment) AS BIGINT) AS overlap_ms
FROM playing WHERE sessions >= 2 GROUP BY user_id
