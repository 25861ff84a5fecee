-- arrival_delay_profile: the expected result, stated as a DuckDB query over the source tables (tests compare the Spark job with it).
SELECT "date", "rows", lo AS "min", av AS mean, hi AS "max",
       CAST(vals[CAST(round((n - 1) * 0.95::DOUBLE) AS BIGINT) + 1] AS DOUBLE) AS p95,
       CAST(vals[CAST(round((n - 1) * 0.5::DOUBLE) AS BIGINT) + 1] AS DOUBLE) AS p50,
       CAST(vals[CAST(round((n - 1) * 0.05::DOUBLE) AS BIGINT) + 1] AS DOUBLE) AS p05
FROM (
  SELECT "date", count(*) AS "rows", min(v) AS lo, avg(v) AS av, coalesce(max(v) FILTER (WHERE NOT isnan(v)), max(v)) AS hi,
         count(v) AS n, list(v ORDER BY v) FILTER (WHERE v IS NOT NULL) AS vals
  FROM (SELECT CAST("timestamp" AS DATE) AS "date", CAST(epoch_us(received_at) - epoch_us("timestamp") AS DOUBLE) / 1000000.0 AS v FROM electricity) src
  GROUP BY ALL
) g
