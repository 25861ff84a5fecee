-- device_last_seen: the expected result, stated as a DuckDB query over the source tables (tests compare the Spark job with it).
WITH r AS (
  SELECT device_id, "timestamp" AS ts, 'electricity' AS source FROM electricity
  UNION ALL
  SELECT device_id, CAST(timezone('UTC', "timestamp") AS TIMESTAMP), 'temperature_humidity' FROM temperature_humidity
  UNION ALL
  SELECT device_id, "timestamp", 'motion_sensor' FROM motion_sensor
), d AS (
  SELECT device_id, count(*) AS readings, min(ts) AS first_reading, max(ts) AS last_reading,
         list_sort(list(DISTINCT source)) AS sources
  FROM r GROUP BY device_id
)
SELECT z.device_id, z.friendly_name, z.kind, coalesce(d.readings, 0) AS readings,
       d.first_reading, d.last_reading, coalesce(d.sources, []::VARCHAR[]) AS sources
FROM zigbee_devices z LEFT JOIN d ON z.device_id = d.device_id
