-- climate_sensor_resets: the expected result, stated as a DuckDB query over the source tables (tests compare the Spark job with it).
SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS date, device_id,
       count(*) FILTER (temperature = 85.0) AS high_resets,
       count(*) FILTER (temperature = -40.0) AS low_resets,
       count(*) AS readings
FROM temperature_humidity
GROUP BY ALL
HAVING high_resets + low_resets > 0
