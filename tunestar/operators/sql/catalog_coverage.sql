, cat AS (SELECT artist_id, count(DISTINCT song_id) AS catalog_songs FROM songs GROUP BY artist_id),
sa AS (SELECT DISTINCT song_id, artist_id FROM songs),
fp AS (SELECT song_id, count(*) AS n FROM songplays GROUP BY song_id),
pl AS (SELECT sa.artist_id, count(*) AS played_songs, sum(fp.n) AS plays FROM fp JOIN sa ON sa.song_id = fp.song_id GROUP BY sa.artist_id)
SELECT cat.artist_id, cat.catalog_songs, coalesce(pl.played_songs, 0) AS played_songs, CAST(coalesce(pl.plays, 0) AS BIGINT) AS plays,
       coalesce(pl.played_songs, 0) / cat.catalog_songs AS coverage
FROM cat LEFT JOIN pl ON pl.artist_id = cat.artist_id
