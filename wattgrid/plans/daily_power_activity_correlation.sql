-- daily_power_activity_correlation: the expected result, stated as a DuckDB query over the source tables (tests compare the Spark job with it).
WITH j AS (
  SELECT "minute", avg_power AS p, avg_raw_intensity AS a
  FROM (SELECT date_trunc('minute', "timestamp") AS "minute", avg(power) AS avg_power
        FROM electricity GROUP BY 1) pw
  JOIN (SELECT date_trunc('minute', "TIMESTAMP") AS "minute",
               avg(CAST(RAW_INTENSITY AS DOUBLE)) AS avg_raw_intensity
        FROM activity_sample GROUP BY 1) ac USING ("minute")
  WHERE avg_power IS NOT NULL AND avg_raw_intensity IS NOT NULL
    AND NOT isnan(avg_power) AND NOT isnan(avg_raw_intensity)
)
SELECT CAST("minute" AS DATE) AS "date", count(*) AS minutes,
       CASE WHEN count(*) >= 2 AND min(p) < max(p) AND min(a) < max(a) THEN corr(p, a) END AS correlation
FROM j GROUP BY 1
