-- activity_by_minute: the expected result, stated as a DuckDB query over the source tables (tests compare the Spark job with it).
SELECT date_trunc('minute', "TIMESTAMP") AS "minute", avg(CAST(RAW_INTENSITY AS DOUBLE)) AS avg_raw_intensity
FROM activity_sample GROUP BY 1
