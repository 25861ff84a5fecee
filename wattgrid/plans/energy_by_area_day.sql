WITH counted AS (
  SELECT CAST("timestamp" AS DATE) AS "date", area, energy, lag(energy) OVER (
    PARTITION BY device_id ORDER BY "timestamp", energy, area NULLS FIRST) AS previous
  FROM electricity
  WHERE "timestamp" IS NOT NULL AND isfinite(energy) AND energy >= 0)
SELECT "date", area, sum(CASE WHEN previous IS NULL THEN 0
                              WHEN energy < previous THEN energy
                              ELSE energy - previous END) AS energy_kwh
FROM counted GROUP BY ALL
