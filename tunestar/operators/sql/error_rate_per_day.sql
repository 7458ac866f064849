, r AS (SELECT DISTINCT * FROM listen_events WHERE ts IS NOT NULL)
SELECT CAST(epoch_ms(ts) AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE status = 404) AS errors,
       (count(*) FILTER (WHERE status = 404)) / count(*) AS error_rate,
       count(DISTINCT CASE WHEN status = 404 AND userId <> '' THEN userId END) AS error_listeners
FROM r GROUP BY 1
