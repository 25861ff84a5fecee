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
labels AS (
  SELECT area, nfc_normalize(lower(trim(area, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133)
         || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)
         || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287)
         || chr(12288)))) AS room
  FROM (SELECT area FROM zigbee_devices UNION SELECT area FROM motion_sensor) WHERE area IS NOT NULL),
reports AS (
  SELECT room, "timestamp" AS t, bool_or(occupancy) AS occupied FROM motion_sensor JOIN labels USING (area)
  WHERE "timestamp" IS NOT NULL AND occupancy IS NOT NULL GROUP BY ALL),
states AS (
  SELECT *, lag(occupied) OVER w AS before,
         min(CASE WHEN occupied THEN t END) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS seen,
         max(t) OVER (PARTITION BY room) AS last
  FROM reports WINDOW w AS (PARTITION BY room ORDER BY t)),
periods AS (
  SELECT room, t AS empty_from, coalesce(seen, last) AS empty_until
  FROM states WHERE NOT occupied AND before IS DISTINCT FROM false)
SELECT device_id, room, started, greatest(started, empty_from) AS alone_from,
       least(ended, empty_until) AS alone_until, mean_power
FROM runs JOIN zigbee_devices USING (device_id) JOIN labels USING (area) JOIN periods USING (room)
WHERE greatest(started, empty_from) < least(ended, empty_until)
