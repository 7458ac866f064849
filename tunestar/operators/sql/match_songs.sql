SELECT e.ts, e.userId, e.level, e.song, e.length, e.artist, e.sessionId, e.location, e.userAgent, s.song_id
FROM staging_events e
JOIN (SELECT DISTINCT title, duration, song_id FROM songs) s ON e.song = s.title AND e.length = s.duration
WHERE e.page = 'NextSong' AND e.ts IS NOT NULL AND e.song IS NOT NULL AND e.userId IS NOT NULL
