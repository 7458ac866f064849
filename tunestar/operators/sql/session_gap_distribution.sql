, r AS (SELECT DISTINCT * FROM listen_events WHERE userId <> '' AND ts IS NOT NULL),
s AS (SELECT userId, sessionId, min(ts) AS t0, max(ts) AS t1 FROM r GROUP BY userId, sessionId),
g AS (
  SELECT (t0 - lag(t1) OVER (PARTITION BY userId ORDER BY t0, t1, sessionId)) / 60000.0 AS gap FROM s
),
e AS (SELECT unnest([0, 1, 5, 10, 15, 30, 60, 120, 240, 480, 1440, 10080]) AS lo),
bins AS (SELECT CAST(lo AS DOUBLE) AS lo, CAST(lead(lo) OVER (ORDER BY lo) AS DOUBLE) AS hi FROM e),
b AS (
  SELECT (SELECT max(lo) FROM bins WHERE g.gap >= bins.lo) AS gap_from_minutes FROM g WHERE gap IS NOT NULL
),
c AS (
  SELECT b.gap_from_minutes, CASE WHEN b.gap_from_minutes IS NULL THEN 0.0 ELSE bins.hi END AS gap_to_minutes,
         count(*) AS gaps
  FROM b LEFT JOIN bins ON bins.lo = b.gap_from_minutes GROUP BY 1, 2
)
SELECT gap_from_minutes, gap_to_minutes, gaps, gaps / sum(gaps) OVER () AS share,
       sum(gaps) OVER (ORDER BY gap_from_minutes NULLS FIRST) / sum(gaps) OVER () AS cumulative_share
FROM c
