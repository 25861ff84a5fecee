WITH times AS (
  SELECT device_id, "timestamp" AS t, max(power) AS power FROM electricity
  WHERE "timestamp" IS NOT NULL AND isfinite(power) GROUP BY ALL),
held AS (
  SELECT device_id, power, t, date_trunc('hour', t) AS hour,
         least(coalesce(lead(t) OVER (PARTITION BY device_id ORDER BY t), t + INTERVAL 1 HOUR), t + INTERVAL 1 HOUR) AS u
  FROM times),
parts AS (
  SELECT device_id, power, hour, epoch_us(least(u, hour + INTERVAL 1 HOUR)) - epoch_us(t) AS us FROM held
  UNION ALL
  SELECT device_id, power, hour + INTERVAL 1 HOUR, epoch_us(u) - epoch_us(hour + INTERVAL 1 HOUR) FROM held)
SELECT device_id, hour::TIMESTAMP AS hour, sum(power * us) / sum(us) AS mean_power, sum(us) / 1e6 AS covered_seconds
FROM parts WHERE us > 0 GROUP BY device_id, hour
