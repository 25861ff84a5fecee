-- electricity_readings: the expected result, stated as a DuckDB query over the source tables (tests compare the Spark job with it).
SELECT CAST("timestamp" AS TIMESTAMP) AS "timestamp", CAST(area AS VARCHAR) AS area, CAST(power AS DOUBLE) AS power
FROM electricity
