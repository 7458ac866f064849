SELECT e.ts, e.userId, e.level, e.song, e.length, e.artist, e.sessionId, e.location, e.userAgent, a.artist_id
FROM staging_events e
JOIN (SELECT DISTINCT name, artist_id FROM artists) a ON e.artist = a.name
WHERE e.page = 'NextSong' AND e.ts IS NOT NULL AND e.song IS NOT NULL AND e.userId IS NOT NULL
