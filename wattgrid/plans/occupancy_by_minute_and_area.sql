-- occupancy_by_minute_and_area: the expected result, stated as a DuckDB query over the source tables (tests compare the Spark job with it).
SELECT date_trunc('minute', "timestamp") AS "minute", area, count(*) AS reports,
       avg(CASE WHEN occupancy THEN 1.0 WHEN NOT occupancy THEN 0.0 END) AS occupied_share
FROM motion_sensor GROUP BY 1, 2
