, r AS (
  SELECT CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS delivery_day,
         CAST(epoch_ms(ts) AS DATE) AS event_day
  FROM listen_events WHERE ts IS NOT NULL
)
SELECT delivery_day, CAST(date_diff('day', event_day, delivery_day) AS INTEGER) AS lag_days, count(*) AS rows
FROM r GROUP BY 1, 2
