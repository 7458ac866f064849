, r AS (SELECT DISTINCT * FROM listen_events WHERE ts IS NOT NULL),
h AS (
  SELECT CAST(floor(ts / 3600000) AS BIGINT) AS h, count(*) AS requests,
         count(*) FILTER (WHERE status = 404) AS errors
  FROM r GROUP BY 1
),
t AS (
  SELECT h.h, h.requests, h.errors,
         coalesce((SELECT sum(p.requests) FROM h p WHERE p.h BETWEEN h.h - 24 AND h.h - 1), 0) AS trailing_requests,
         coalesce((SELECT sum(p.errors) FROM h p WHERE p.h BETWEEN h.h - 24 AND h.h - 1), 0) AS trailing_errors
  FROM h
)
SELECT epoch_ms(h * 3600000) AS hour, requests, errors, errors / requests AS error_rate,
       CAST(trailing_requests AS BIGINT) AS trailing_requests, CAST(trailing_errors AS BIGINT) AS trailing_errors,
       CASE WHEN trailing_requests > 0 THEN trailing_errors / trailing_requests END AS trailing_error_rate,
       errors >= 3 AND errors / requests > 3.0 * coalesce(CASE WHEN trailing_requests > 0 THEN trailing_errors / trailing_requests END, 0.0) AS is_spike
FROM t
