-- electricity_deduplicated: the expected result, stated as a DuckDB query over the source tables (tests compare the Spark job with it).
SELECT "timestamp", area, power, device_id, energy, voltage, linkquality, min(received_at) AS received_at
FROM electricity GROUP BY ALL
