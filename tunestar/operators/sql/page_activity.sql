SELECT page, count(*) AS actions,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners,
       count(DISTINCT CASE WHEN userId <> '' THEN row(userId, sessionId) END) AS sessions,
       count(*) / (SELECT count(*) FROM listen_events) AS share
FROM listen_events GROUP BY page
