-- daily_power_profile_invariants: the expected result, stated as a DuckDB query over the source tables (tests compare the Spark job with it).
WITH prof AS (
SELECT "timestamp", area, lo AS "min", av AS mean, hi AS "max",
       CAST(vals[CAST(round((n - 1) * 0.95::DOUBLE) AS BIGINT) + 1] AS DOUBLE) AS p95,
       CAST(vals[CAST(round((n - 1) * 0.5::DOUBLE) AS BIGINT) + 1] AS DOUBLE) AS p50,
       CAST(vals[CAST(round((n - 1) * 0.05::DOUBLE) AS BIGINT) + 1] AS DOUBLE) AS p05
FROM (
  SELECT "timestamp", area, min(v) AS lo, avg(v) AS av, coalesce(max(v) FILTER (WHERE NOT isnan(v)), max(v)) AS hi,
         count(v) AS n, list(v ORDER BY v) FILTER (WHERE v IS NOT NULL) AS vals
  FROM (SELECT CAST("timestamp" AS DATE) AS "timestamp", area, power AS v FROM electricity) src
  GROUP BY ALL
) g
)
SELECT count(*) FILTER (WHERE checked AND NOT ordered) = 0 AS passed, count(*) AS row_count,
       count(*) FILTER (WHERE checked) AS checked_rows,
       count(*) FILTER (WHERE checked AND NOT ordered) AS violating_rows
FROM (SELECT ("min" IS NOT NULL AND p05 IS NOT NULL AND p50 IS NOT NULL AND p95 IS NOT NULL AND "max" IS NOT NULL
              AND NOT isnan("min") AND NOT isnan(p05) AND NOT isnan(p50) AND NOT isnan(p95) AND NOT isnan("max")) AS checked,
             ("min" <= p05 AND p05 <= p50 AND p50 <= p95 AND p95 <= "max") AS ordered
      FROM prof) t
