-- orphan_device_readings: the expected result, stated as a DuckDB query over the source tables (tests compare the Spark job with it).
SELECT 'electricity' AS source,
       count(*) FILTER (WHERE d.device_id IS NULL) AS orphan_rows,
       count(DISTINCT r.device_id) FILTER (WHERE d.device_id IS NULL) AS orphan_devices,
       count(*) AS total_rows
FROM electricity r LEFT JOIN zigbee_devices d ON r.device_id = d.device_id
UNION ALL
SELECT 'temperature_humidity', count(*) FILTER (WHERE d.device_id IS NULL),
       count(DISTINCT r.device_id) FILTER (WHERE d.device_id IS NULL), count(*)
FROM temperature_humidity r LEFT JOIN zigbee_devices d ON r.device_id = d.device_id
UNION ALL
SELECT 'motion_sensor', count(*) FILTER (WHERE d.device_id IS NULL),
       count(DISTINCT r.device_id) FILTER (WHERE d.device_id IS NULL), count(*)
FROM motion_sensor r LEFT JOIN zigbee_devices d ON r.device_id = d.device_id
