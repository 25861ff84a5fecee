-- power_activity_by_minute_check: the expected result, stated as a DuckDB query over the source tables (tests compare the Spark job with it).
SELECT count(*) > 0 AS passed, count(*) AS row_count
FROM (SELECT date_trunc('minute', "timestamp") AS "minute" FROM electricity GROUP BY 1) p
FULL JOIN (SELECT date_trunc('minute', "TIMESTAMP") AS "minute" FROM activity_sample GROUP BY 1) a USING ("minute")
