WITH times AS (
  SELECT device_id, "timestamp" AS t, max(power) AS power FROM electricity
  WHERE "timestamp" IS NOT NULL AND isfinite(power) GROUP BY ALL),
marked AS (
  SELECT *, CASE WHEN lag(power) OVER w >= 5 AND t <= lag(t) OVER w + INTERVAL 1 HOUR
                 THEN 0 ELSE 1 END AS starts
  FROM times WINDOW w AS (PARTITION BY device_id ORDER BY t)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY device_id ORDER BY t) AS run FROM marked),
runs AS (
  SELECT device_id, min(t) AS started, max(t) AS ended, avg(power) AS mean_power
  FROM numbered WHERE power >= 5 GROUP BY device_id, run),
used AS (
  SELECT device_id, started, CAST(started AS DATE) AS day, nfc_normalize(lower(trim(area, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133)
         || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)
         || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287)
         || chr(12288)))) AS room
  FROM runs JOIN zigbee_devices USING (device_id)),
followed AS (
  SELECT *, lead(device_id) OVER w AS then_device, lead(started) OVER w AS then_started
  FROM used WINDOW w AS (PARTITION BY room, day ORDER BY started, device_id)),
pairs AS (
  SELECT room, device_id, then_device, count(DISTINCT day) AS days,
         avg((epoch_us(then_started) - epoch_us(started)) / 1e6) AS mean_seconds
  FROM followed WHERE then_device <> device_id AND then_started <= started + INTERVAL 1 HOUR GROUP BY ALL),
days_used AS (SELECT device_id, count(DISTINCT day) AS used FROM used GROUP BY device_id)
SELECT room, device_id AS first_device, then_device, days, days / used AS share, mean_seconds
FROM pairs JOIN days_used USING (device_id) WHERE days >= 3 AND days / used >= 0.2
