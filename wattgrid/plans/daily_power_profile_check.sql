-- daily_power_profile_check: the expected result, stated as a DuckDB query over the source tables (tests compare the Spark job with it).
SELECT count(*) > 0 AS passed, count(*) AS row_count
FROM (SELECT DISTINCT CAST("timestamp" AS DATE), area FROM electricity) g
