-- power_occupancy_by_minute_and_area: the expected result, stated as a DuckDB query over the source tables (tests compare the Spark job with it).
SELECT "minute", area, avg_power, occupied_share
FROM (SELECT date_trunc('minute', "timestamp") AS "minute", area, avg(power) AS avg_power
      FROM electricity GROUP BY 1, 2) p
FULL JOIN (SELECT date_trunc('minute', "timestamp") AS "minute", area,
                  avg(CASE WHEN occupancy THEN 1.0 WHEN NOT occupancy THEN 0.0 END) AS occupied_share
           FROM motion_sensor GROUP BY 1, 2) m USING ("minute", area)
