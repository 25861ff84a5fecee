-- daily_row_counts: the expected result, stated as a DuckDB query over the source tables (tests compare the Spark job with it).
SELECT 'electricity' AS source, CAST("timestamp" AS DATE) AS "date", count(*) AS row_count FROM electricity GROUP BY 2
UNION ALL
SELECT 'activity_sample', CAST("TIMESTAMP" AS DATE), count(*) FROM activity_sample GROUP BY 2
UNION ALL
SELECT 'temperature_humidity', CAST(timezone('UTC', "timestamp") AS DATE), count(*) FROM temperature_humidity GROUP BY 2
UNION ALL
SELECT 'motion_sensor', CAST("timestamp" AS DATE), count(*) FROM motion_sensor GROUP BY 2
