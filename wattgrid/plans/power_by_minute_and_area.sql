-- power_by_minute_and_area: the expected result, stated as a DuckDB query over the source tables (tests compare the Spark job with it).
SELECT date_trunc('minute', "timestamp") AS "minute", area, avg(power) AS avg_power
FROM electricity GROUP BY 1, 2
