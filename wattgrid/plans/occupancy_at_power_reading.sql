WITH labels AS (
  SELECT area, nfc_normalize(lower(trim(area, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133)
         || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)
         || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287)
         || chr(12288)))) AS room
  FROM (SELECT area FROM electricity UNION SELECT area FROM motion_sensor) WHERE area IS NOT NULL),
reports AS (
  SELECT room, "timestamp" AS reported_at, bool_or(occupancy) AS occupied FROM motion_sensor JOIN labels USING (area)
  WHERE "timestamp" IS NOT NULL AND occupancy IS NOT NULL GROUP BY ALL),
readings AS (SELECT e.*, room FROM electricity e LEFT JOIN labels USING (area))
SELECT device_id, "timestamp", area, power, occupied, reported_at
FROM readings ASOF LEFT JOIN reports ON readings.room = reports.room AND readings."timestamp" >= reports.reported_at
