, f AS (
  SELECT userId, min(CAST(trunc(registration) AS BIGINT)) AS reg FROM listen_events
  WHERE userId <> '' AND registration IS NOT NULL GROUP BY userId
)
SELECT CAST(date_trunc('week', CAST(epoch_ms(reg) AS DATE)) AS DATE) AS week_start, count(DISTINCT userId) AS listeners
FROM f GROUP BY 1
