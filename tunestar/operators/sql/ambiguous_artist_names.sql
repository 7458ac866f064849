, names AS (
  SELECT name, list_sort(list(DISTINCT artist_id)) AS artist_ids FROM artists GROUP BY name
  HAVING count(DISTINCT artist_id) >= 2
)
SELECT n.name, n.artist_ids,
       (SELECT count(*) FROM staging_events e
        WHERE e.page = 'NextSong' AND e.ts IS NOT NULL AND e.song IS NOT NULL AND e.userId IS NOT NULL
          AND e.artist = n.name) AS plays_affected
FROM names n
