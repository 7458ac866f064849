, w AS (
  SELECT DISTINCT userId, CAST(date_trunc('week', CAST(epoch_ms(ts) AS DATE)) AS DATE) AS wk FROM listen_events
  WHERE rtrim(page, ' ') = 'NextSong' AND ts IS NOT NULL AND userId <> ''
),
c AS (SELECT userId, min(wk) AS cohort_week FROM w GROUP BY userId),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, w.wk) // 7 AS INTEGER) AS week_offset,
       sz.cohort_size, count(*) AS active, count(*) / sz.cohort_size AS retention
FROM w JOIN c ON w.userId = c.userId JOIN sz ON sz.cohort_week = c.cohort_week
GROUP BY 1, 2, 3
