WITH times AS (
  SELECT device_id, "timestamp" AS t FROM electricity
  UNION SELECT device_id, "timestamp" AT TIME ZONE 'UTC' FROM temperature_humidity),
known AS (
  SELECT device_id, friendly_name, t, lag(t) OVER (PARTITION BY device_id ORDER BY t) AS previous
  FROM times JOIN zigbee_devices USING (device_id)
  WHERE t IS NOT NULL AND (first_seen IS NULL OR t >= first_seen))
SELECT device_id, friendly_name, previous AS silent_from, t AS silent_until,
       (epoch_us(t) - epoch_us(previous)) / 1e6 AS seconds
FROM known WHERE t > previous + INTERVAL 1 HOUR
