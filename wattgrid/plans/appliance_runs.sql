WITH times AS (
  SELECT device_id, "timestamp" AS t, max(power) AS power FROM electricity
  WHERE "timestamp" IS NOT NULL AND isfinite(power) GROUP BY ALL),
marked AS (
  SELECT *, CASE WHEN lag(power) OVER w >= 5 AND t <= lag(t) OVER w + INTERVAL 1 HOUR
                 THEN 0 ELSE 1 END AS starts
  FROM times WINDOW w AS (PARTITION BY device_id ORDER BY t)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY device_id ORDER BY t) AS run FROM marked)
SELECT device_id, min(t) AS started, max(t) AS ended, count(*) AS readings,
       avg(power) AS mean_power, max(power) AS peak_power
FROM numbered WHERE power >= 5 GROUP BY device_id, run
