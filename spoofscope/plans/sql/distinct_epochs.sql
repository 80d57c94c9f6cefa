-- Every (log_id, time) of the raw scoring log with first arrival and row count.
SELECT log_id, time, min(ingest_ts) AS first_ingest_ts, CAST(count(*) AS BIGINT) AS rows
FROM scoring_log GROUP BY log_id, time
