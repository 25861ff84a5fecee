WITH labelled AS (
  SELECT *, nfc_normalize(lower(trim(area, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133)
         || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)
         || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287)
         || chr(12288)))) AS room
  FROM electricity)
SELECT "timestamp", room, power, device_id, energy, voltage, linkquality, min(received_at) AS received_at, count(*) AS copies,
       CASE WHEN "timestamp" IS NULL OR "timestamp" < TIMESTAMP '1971-01-01' THEN 'timestamp'
            WHEN power IS NULL OR NOT isfinite(power) OR power < 0 OR power = 65535 THEN 'power' END AS fault
FROM labelled GROUP BY "timestamp", room, power, device_id, energy, voltage, linkquality
