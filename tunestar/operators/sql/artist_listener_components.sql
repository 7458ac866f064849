, la AS (
  SELECT DISTINCT userId, rtrim(artist, ' ') AS artist FROM listen_events
  WHERE rtrim(page, ' ') = 'NextSong' AND artist IS NOT NULL AND userId <> ''
),
nodes AS (SELECT DISTINCT artist FROM la),
pairs AS (
  SELECT x.artist AS a, y.artist AS b FROM la x JOIN la y ON x.userId = y.userId AND x.artist < y.artist
  GROUP BY 1, 2 HAVING count(*) >= 5
),
edges AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
reach(node, other) AS (
  SELECT artist, artist FROM nodes
  UNION
  SELECT r.node, e.b FROM reach r JOIN edges e ON e.a = r.other
),
comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node AS artist, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
