, r AS (SELECT DISTINCT * FROM listen_events WHERE userId <> '' AND ts IS NOT NULL AND level = 'free'),
g AS (
  SELECT userId AS user_id, CAST(date_trunc('week', CAST(epoch_ms(ts) AS DATE)) AS DATE) AS week_start,
         count(*) FILTER (WHERE rtrim(page, ' ') = 'Ad Break') AS ad_breaks,
         coalesce(sum(length) FILTER (WHERE rtrim(page, ' ') = 'NextSong'), 0) / 3600.0 AS hours_played
  FROM r GROUP BY 1, 2
)
SELECT user_id, week_start, ad_breaks, CAST(hours_played AS DOUBLE) AS hours_played,
       CASE WHEN hours_played > 0 THEN ad_breaks / hours_played END AS ads_per_hour
FROM g
