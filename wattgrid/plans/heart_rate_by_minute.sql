-- heart_rate_by_minute: the expected result, stated as a DuckDB query over the source tables (tests compare the Spark job with it).
SELECT date_trunc('minute', "TIMESTAMP") AS "minute", DEVICE_ID,
       count(HEART_RATE) FILTER (WHERE HEART_RATE BETWEEN 1 AND 254) AS readings,
       avg(CAST(HEART_RATE AS DOUBLE)) FILTER (WHERE HEART_RATE BETWEEN 1 AND 254) AS avg_heart_rate
FROM activity_sample GROUP BY 1, 2
