-- source_row_counts: the expected result, stated as a DuckDB query over the source tables (tests compare the Spark job with it).
SELECT 'home-automation/raw/electricity' AS "key", count(*) AS row_count FROM electricity
UNION ALL SELECT 'home-automation/raw/temperature-and-humidity', count(*) FROM temperature_humidity
UNION ALL SELECT 'home-automation/raw/motion-sensor', count(*) FROM motion_sensor
UNION ALL SELECT 'home-automation/raw/zigbee-devices', count(*) FROM zigbee_devices
UNION ALL SELECT 'gadgetbridge/bronze/huami_extended_activity_sample', count(*) FROM activity_sample
