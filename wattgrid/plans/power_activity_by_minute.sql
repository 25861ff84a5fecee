-- power_activity_by_minute: the expected result, stated as a DuckDB query over the source tables (tests compare the Spark job with it).
SELECT "minute", avg_power, avg_raw_intensity
FROM (SELECT date_trunc('minute', "timestamp") AS "minute", avg(power) AS avg_power
      FROM electricity GROUP BY 1) p
FULL JOIN (SELECT date_trunc('minute', "TIMESTAMP") AS "minute",
                  avg(CAST(RAW_INTENSITY AS DOUBLE)) AS avg_raw_intensity
           FROM activity_sample GROUP BY 1) a USING ("minute")
ORDER BY 1 NULLS FIRST
