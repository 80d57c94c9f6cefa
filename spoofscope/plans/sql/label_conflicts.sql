-- Epochs whose raw rows carry both labels.
SELECT log_id, time, CAST(count(*) FILTER (WHERE spoofed = 1) AS BIGINT) AS spoofed_rows,
       CAST(count(*) FILTER (WHERE spoofed = 0) AS BIGINT) AS authentic_rows
FROM tracking_log WHERE time IS NOT NULL AND spoofed IS NOT NULL
GROUP BY log_id, time HAVING count(*) FILTER (WHERE spoofed = 1) > 0 AND count(*) FILTER (WHERE spoofed = 0) > 0
