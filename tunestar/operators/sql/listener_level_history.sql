, r AS (
  SELECT userId, ts, level FROM listen_events WHERE userId <> '' AND ts IS NOT NULL AND level IS NOT NULL
),
o AS (SELECT userId, ts, level, lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS prev FROM r),
s AS (SELECT DISTINCT userId, ts, level FROM o WHERE prev IS NULL OR prev <> level)
SELECT userId AS user_id, level, epoch_ms(ts) AS valid_from,
       epoch_ms(lead(ts) OVER (PARTITION BY userId ORDER BY ts, level)) AS valid_to
FROM s
