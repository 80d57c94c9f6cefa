-- Keys with two or more raw rows: rows, distinct raw versions, conflict flag, first and last arrival.
SELECT log_id, channel, time, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (PRN, Carrier_Doppler_hz, Pseudorange_m, RX_time, TOW, Carrier_phase, EC, LC, PC, PIP, PQP, TCD, CN0, spoofed)) AS BIGINT) AS n_versions,
       count(DISTINCT (PRN, Carrier_Doppler_hz, Pseudorange_m, RX_time, TOW, Carrier_phase, EC, LC, PC, PIP, PQP, TCD, CN0, spoofed)) > 1 AS conflicting,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM tracking_log WHERE time IS NOT NULL AND channel IS NOT NULL
GROUP BY log_id, channel, time HAVING count(*) >= 2
