, r AS (SELECT DISTINCT * FROM listen_events WHERE userId <> '' AND ts IS NOT NULL),
s AS (
  SELECT CAST(max(ts) - min(ts) AS DOUBLE) / 1000.0 AS d,
         count(*) FILTER (WHERE rtrim(page, ' ') = 'NextSong') AS plays
  FROM r GROUP BY userId, sessionId
),
od AS (SELECT d, row_number() OVER (ORDER BY d) AS rn, count(*) OVER () AS n FROM s),
op AS (SELECT plays, row_number() OVER (ORDER BY plays) AS rn, count(*) OVER () AS n FROM s),
ps AS (SELECT unnest([50, 90, 99]) AS p)
SELECT CAST(p AS INTEGER) AS p,
       (SELECT d FROM od WHERE rn = CAST(ceil(p * n / 100.0) AS BIGINT)) AS duration_seconds,
       (SELECT plays FROM op WHERE rn = CAST(ceil(p * n / 100.0) AS BIGINT)) AS plays
FROM ps
