, r AS (
  SELECT rtrim(userId, ' ') AS user_id, rtrim(firstName, ' ') AS first_name, rtrim(lastName, ' ') AS last_name,
         rtrim(gender, ' ') AS gender, rtrim(level, ' ') AS level, ts
  FROM listen_events
  WHERE userId <> '' AND firstName IS NOT NULL AND lastName IS NOT NULL AND ts IS NOT NULL
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, level DESC NULLS LAST,
         first_name DESC NULLS LAST, last_name DESC NULLS LAST, gender DESC NULLS LAST) AS rk
  FROM r
)
SELECT user_id, first_name, last_name, gender, level, epoch_ms(ts) AS last_seen FROM o WHERE rk = 1
