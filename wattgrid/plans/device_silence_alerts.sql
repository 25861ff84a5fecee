WITH arrivals AS (SELECT DISTINCT device_id, received_at AS t FROM electricity WHERE received_at IS NOT NULL),
followed AS (
  SELECT device_id, t, coalesce(lead(t) OVER (PARTITION BY device_id ORDER BY t), max(t) OVER ()) AS following
  FROM arrivals)
SELECT device_id, t AS silent_since, t + INTERVAL 1 HOUR AS alert_at
FROM followed WHERE following > t + INTERVAL 1 HOUR
