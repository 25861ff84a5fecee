-- dates_touched_after: the expected result, stated as a DuckDB query over the source tables (tests compare the Spark job with it).
SELECT CAST("timestamp" AS DATE) AS "date", count(*) AS new_rows, min("timestamp") AS earliest_timestamp
FROM electricity
WHERE received_at > CAST($cutoff AS TIMESTAMP)
GROUP BY 1
