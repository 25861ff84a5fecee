-- materialize_all_assets: the expected result, stated as a DuckDB query over the source tables (tests compare the Spark job with it).
SELECT 'home-automation/bronze/power_by_area_and_date' AS asset, count(*) AS row_count, count(*) > 0 AS passed
FROM (SELECT DISTINCT CAST("timestamp" AS DATE), area FROM electricity) g
UNION ALL
SELECT 'home-automation/silver/power_and_activity_by_minute', count(*), count(*) > 0
FROM (SELECT date_trunc('minute', "timestamp") AS "minute" FROM electricity GROUP BY 1) p
FULL JOIN (SELECT date_trunc('minute', "TIMESTAMP") AS "minute" FROM activity_sample GROUP BY 1) a USING ("minute")
