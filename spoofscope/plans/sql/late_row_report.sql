-- Per log: rows with a time, rows arriving more than 600 s late, worst delay and late share.
WITH d AS (SELECT log_id, (epoch_us(ingest_ts) - time * 1000) / 1e6 AS delay FROM tracking_log WHERE time IS NOT NULL)
SELECT log_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE delay > 600) AS BIGINT) AS late_rows,
       max(delay) AS max_delay_s, count(*) FILTER (WHERE delay > 600) / count(*) AS late_share
FROM d GROUP BY log_id
