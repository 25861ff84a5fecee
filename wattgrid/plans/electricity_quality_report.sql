-- electricity_quality_report: the expected result, stated as a DuckDB query over the source tables (tests compare the Spark job with it).
SELECT count(*) AS row_count,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamp,
       count(*) FILTER (WHERE area IS NULL) AS null_area,
       count(*) FILTER (WHERE power IS NULL) AS null_power,
       count(*) FILTER (WHERE isnan(power)) AS nan_power,
       count(*) FILTER (WHERE power < 0 AND NOT isnan(power)) AS negative_power,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT "timestamp", area, power, device_id, energy, voltage, linkquality, received_at FROM electricity))) AS repeated_rows
FROM electricity
