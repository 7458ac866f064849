, d AS (SELECT source_file, count(*) AS rows FROM listen_events GROUP BY 1),
u AS (SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM listen_events) GROUP BY 1)
SELECT d.source_file, rows, distinct_rows, rows - distinct_rows AS repeated_rows FROM d JOIN u USING (source_file)
