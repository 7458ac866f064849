, paid AS (
  SELECT *, CAST(date_trunc('month', start_time) AS DATE) AS month FROM songplays WHERE level = 'paid' AND user_id <> ''
),
parts AS (SELECT *, 1.0::DOUBLE / count(*) OVER (PARTITION BY month, user_id) AS part FROM paid)
SELECT month, artist_id, count(DISTINCT user_id) AS listeners, count(*) AS plays, sum(part) AS payout
FROM parts GROUP BY month, artist_id
