-- minute_join_coverage: the expected result, stated as a DuckDB query over the source tables (tests compare the Spark job with it).
WITH p AS (SELECT DISTINCT date_trunc('minute', "timestamp") AS m FROM electricity),
     a AS (SELECT DISTINCT date_trunc('minute', "TIMESTAMP") AS m FROM activity_sample),
     j AS (SELECT p.m AS pm, a.m AS am
           FROM (SELECT m FROM p WHERE m IS NOT NULL) p
           FULL JOIN (SELECT m FROM a WHERE m IS NOT NULL) a ON p.m = a.m)
SELECT count(*) FILTER (WHERE pm IS NOT NULL AND am IS NOT NULL) AS both_minutes,
       count(*) FILTER (WHERE pm IS NOT NULL AND am IS NULL) AS power_only_minutes,
       count(*) FILTER (WHERE pm IS NULL AND am IS NOT NULL) AS activity_only_minutes,
       (SELECT count(*) FROM p WHERE m IS NULL) + (SELECT count(*) FROM a WHERE m IS NULL) AS null_minute_rows
FROM j
