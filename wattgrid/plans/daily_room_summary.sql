WITH energy AS (
WITH counted AS (
  SELECT CAST("timestamp" AS DATE) AS "date", area, energy, lag(energy) OVER (
    PARTITION BY device_id ORDER BY "timestamp", energy, area NULLS FIRST) AS previous
  FROM electricity
  WHERE "timestamp" IS NOT NULL AND isfinite(energy) AND energy >= 0)
SELECT "date", area, sum(CASE WHEN previous IS NULL THEN 0
                              WHEN energy < previous THEN energy
                              ELSE energy - previous END) AS energy_kwh
FROM counted GROUP BY ALL),
labels AS (
  SELECT area, nfc_normalize(lower(trim(area, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133)
         || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)
         || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287)
         || chr(12288)))) AS room
  FROM (SELECT area FROM electricity UNION SELECT area FROM temperature_humidity UNION SELECT area FROM motion_sensor)),
readings AS (
  SELECT CAST("timestamp" AS DATE) AS "date", area,
         CASE WHEN isfinite(power) AND power >= 0 AND power <> 65535 THEN power END AS power,
         NULL::DOUBLE AS temperature, NULL::DOUBLE AS humidity, NULL::DOUBLE AS occupied, NULL::DOUBLE AS energy_kwh
  FROM electricity WHERE "timestamp" IS NOT NULL
  UNION ALL
  SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE), area, NULL,
         CASE WHEN isfinite(temperature) AND temperature NOT IN (85.0, -40.0) THEN temperature END,
         CASE WHEN humidity BETWEEN 0 AND 100 THEN humidity END, NULL, NULL
  FROM temperature_humidity WHERE "timestamp" IS NOT NULL
  UNION ALL
  SELECT CAST("timestamp" AS DATE), area, NULL, NULL, NULL, CAST(occupancy AS INT), NULL
  FROM motion_sensor WHERE "timestamp" IS NOT NULL
  UNION ALL
  SELECT "date", area, NULL, NULL, NULL, NULL, energy_kwh FROM energy)
SELECT "date", room, avg(power) AS mean_power, sum(energy_kwh) AS energy_kwh, avg(temperature) AS mean_temperature,
       avg(humidity) AS mean_humidity, avg(occupied) AS occupied_share
FROM readings LEFT JOIN labels ON readings.area IS NOT DISTINCT FROM labels.area GROUP BY "date", room
