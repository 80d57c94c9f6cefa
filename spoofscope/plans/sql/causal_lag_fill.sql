-- Lags over one and three rows per series, gaps filled only from earlier rows.
WITH parsed AS (
  SELECT log_id, time, channel,
    CASE WHEN regexp_full_match(trim(PRN, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(PRN, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(PRN, ' ' || chr(9)) AS DOUBLE) END AS PRN,
    CASE WHEN regexp_full_match(trim(Carrier_Doppler_hz, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(Carrier_Doppler_hz, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(Carrier_Doppler_hz, ' ' || chr(9)) AS DOUBLE) END AS Carrier_Doppler_hz,
    CASE WHEN regexp_full_match(trim(Pseudorange_m, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(Pseudorange_m, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(Pseudorange_m, ' ' || chr(9)) AS DOUBLE) END AS Pseudorange_m,
    CASE WHEN regexp_full_match(trim(RX_time, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(RX_time, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(RX_time, ' ' || chr(9)) AS DOUBLE) END AS RX_time,
    CASE WHEN regexp_full_match(trim(TOW, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(TOW, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(TOW, ' ' || chr(9)) AS DOUBLE) END AS TOW,
    CASE WHEN regexp_full_match(trim(Carrier_phase, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(Carrier_phase, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(Carrier_phase, ' ' || chr(9)) AS DOUBLE) END AS Carrier_phase,
    CASE WHEN regexp_full_match(trim(EC, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(EC, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(EC, ' ' || chr(9)) AS DOUBLE) END AS EC,
    CASE WHEN regexp_full_match(trim(LC, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(LC, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(LC, ' ' || chr(9)) AS DOUBLE) END AS LC,
    CASE WHEN regexp_full_match(trim(PC, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(PC, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(PC, ' ' || chr(9)) AS DOUBLE) END AS PC,
    CASE WHEN regexp_full_match(trim(PIP, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(PIP, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(PIP, ' ' || chr(9)) AS DOUBLE) END AS PIP,
    CASE WHEN regexp_full_match(trim(PQP, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(PQP, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(PQP, ' ' || chr(9)) AS DOUBLE) END AS PQP,
    CASE WHEN regexp_full_match(trim(TCD, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(TCD, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(TCD, ' ' || chr(9)) AS DOUBLE) END AS TCD,
    CASE WHEN regexp_full_match(trim(CN0, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(CN0, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(CN0, ' ' || chr(9)) AS DOUBLE) END AS CN0,
    spoofed, ingest_ts
  FROM tracking_log),
surviving AS (SELECT * FROM parsed WHERE Carrier_Doppler_hz IS NOT NULL AND Pseudorange_m IS NOT NULL AND time IS NOT NULL),
series AS (SELECT * FROM surviving WHERE channel IS NOT NULL),
l AS (SELECT log_id, channel, time, ingest_ts, PRN, Carrier_Doppler_hz, Pseudorange_m, RX_time, TOW, Carrier_phase, EC, LC, PC, PIP, PQP, TCD, CN0,
         lag(CN0, 1) OVER (PARTITION BY log_id, channel ORDER BY time, ingest_ts, PRN NULLS FIRST, Carrier_Doppler_hz NULLS FIRST, Pseudorange_m NULLS FIRST, RX_time NULLS FIRST, TOW NULLS FIRST, Carrier_phase NULLS FIRST, EC NULLS FIRST, LC NULLS FIRST, PC NULLS FIRST, PIP NULLS FIRST, PQP NULLS FIRST, TCD NULLS FIRST, CN0 NULLS FIRST) AS l_CN0_1,
         lag(CN0, 3) OVER (PARTITION BY log_id, channel ORDER BY time, ingest_ts, PRN NULLS FIRST, Carrier_Doppler_hz NULLS FIRST, Pseudorange_m NULLS FIRST, RX_time NULLS FIRST, TOW NULLS FIRST, Carrier_phase NULLS FIRST, EC NULLS FIRST, LC NULLS FIRST, PC NULLS FIRST, PIP NULLS FIRST, PQP NULLS FIRST, TCD NULLS FIRST, CN0 NULLS FIRST) AS l_CN0_3,
         lag(Carrier_Doppler_hz, 1) OVER (PARTITION BY log_id, channel ORDER BY time, ingest_ts, PRN NULLS FIRST, Carrier_Doppler_hz NULLS FIRST, Pseudorange_m NULLS FIRST, RX_time NULLS FIRST, TOW NULLS FIRST, Carrier_phase NULLS FIRST, EC NULLS FIRST, LC NULLS FIRST, PC NULLS FIRST, PIP NULLS FIRST, PQP NULLS FIRST, TCD NULLS FIRST, CN0 NULLS FIRST) AS l_Carrier_Doppler_hz_1,
         lag(Carrier_Doppler_hz, 3) OVER (PARTITION BY log_id, channel ORDER BY time, ingest_ts, PRN NULLS FIRST, Carrier_Doppler_hz NULLS FIRST, Pseudorange_m NULLS FIRST, RX_time NULLS FIRST, TOW NULLS FIRST, Carrier_phase NULLS FIRST, EC NULLS FIRST, LC NULLS FIRST, PC NULLS FIRST, PIP NULLS FIRST, PQP NULLS FIRST, TCD NULLS FIRST, CN0 NULLS FIRST) AS l_Carrier_Doppler_hz_3,
         lag(Carrier_phase, 1) OVER (PARTITION BY log_id, channel ORDER BY time, ingest_ts, PRN NULLS FIRST, Carrier_Doppler_hz NULLS FIRST, Pseudorange_m NULLS FIRST, RX_time NULLS FIRST, TOW NULLS FIRST, Carrier_phase NULLS FIRST, EC NULLS FIRST, LC NULLS FIRST, PC NULLS FIRST, PIP NULLS FIRST, PQP NULLS FIRST, TCD NULLS FIRST, CN0 NULLS FIRST) AS l_Carrier_phase_1,
         lag(Carrier_phase, 3) OVER (PARTITION BY log_id, channel ORDER BY time, ingest_ts, PRN NULLS FIRST, Carrier_Doppler_hz NULLS FIRST, Pseudorange_m NULLS FIRST, RX_time NULLS FIRST, TOW NULLS FIRST, Carrier_phase NULLS FIRST, EC NULLS FIRST, LC NULLS FIRST, PC NULLS FIRST, PIP NULLS FIRST, PQP NULLS FIRST, TCD NULLS FIRST, CN0 NULLS FIRST) AS l_Carrier_phase_3,
         lag(PC, 1) OVER (PARTITION BY log_id, channel ORDER BY time, ingest_ts, PRN NULLS FIRST, Carrier_Doppler_hz NULLS FIRST, Pseudorange_m NULLS FIRST, RX_time NULLS FIRST, TOW NULLS FIRST, Carrier_phase NULLS FIRST, EC NULLS FIRST, LC NULLS FIRST, PC NULLS FIRST, PIP NULLS FIRST, PQP NULLS FIRST, TCD NULLS FIRST, CN0 NULLS FIRST) AS l_PC_1,
         lag(PC, 3) OVER (PARTITION BY log_id, channel ORDER BY time, ingest_ts, PRN NULLS FIRST, Carrier_Doppler_hz NULLS FIRST, Pseudorange_m NULLS FIRST, RX_time NULLS FIRST, TOW NULLS FIRST, Carrier_phase NULLS FIRST, EC NULLS FIRST, LC NULLS FIRST, PC NULLS FIRST, PIP NULLS FIRST, PQP NULLS FIRST, TCD NULLS FIRST, CN0 NULLS FIRST) AS l_PC_3
  FROM series)
SELECT log_id, channel, time, ingest_ts,
       last_value(l_CN0_1 IGNORE NULLS) OVER (PARTITION BY log_id, channel ORDER BY time, ingest_ts, PRN NULLS FIRST, Carrier_Doppler_hz NULLS FIRST, Pseudorange_m NULLS FIRST, RX_time NULLS FIRST, TOW NULLS FIRST, Carrier_phase NULLS FIRST, EC NULLS FIRST, LC NULLS FIRST, PC NULLS FIRST, PIP NULLS FIRST, PQP NULLS FIRST, TCD NULLS FIRST, CN0 NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS CN0_lag1,
       last_value(l_CN0_3 IGNORE NULLS) OVER (PARTITION BY log_id, channel ORDER BY time, ingest_ts, PRN NULLS FIRST, Carrier_Doppler_hz NULLS FIRST, Pseudorange_m NULLS FIRST, RX_time NULLS FIRST, TOW NULLS FIRST, Carrier_phase NULLS FIRST, EC NULLS FIRST, LC NULLS FIRST, PC NULLS FIRST, PIP NULLS FIRST, PQP NULLS FIRST, TCD NULLS FIRST, CN0 NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS CN0_lag3,
       last_value(l_Carrier_Doppler_hz_1 IGNORE NULLS) OVER (PARTITION BY log_id, channel ORDER BY time, ingest_ts, PRN NULLS FIRST, Carrier_Doppler_hz NULLS FIRST, Pseudorange_m NULLS FIRST, RX_time NULLS FIRST, TOW NULLS FIRST, Carrier_phase NULLS FIRST, EC NULLS FIRST, LC NULLS FIRST, PC NULLS FIRST, PIP NULLS FIRST, PQP NULLS FIRST, TCD NULLS FIRST, CN0 NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Carrier_Doppler_hz_lag1,
       last_value(l_Carrier_Doppler_hz_3 IGNORE NULLS) OVER (PARTITION BY log_id, channel ORDER BY time, ingest_ts, PRN NULLS FIRST, Carrier_Doppler_hz NULLS FIRST, Pseudorange_m NULLS FIRST, RX_time NULLS FIRST, TOW NULLS FIRST, Carrier_phase NULLS FIRST, EC NULLS FIRST, LC NULLS FIRST, PC NULLS FIRST, PIP NULLS FIRST, PQP NULLS FIRST, TCD NULLS FIRST, CN0 NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Carrier_Doppler_hz_lag3,
       last_value(l_Carrier_phase_1 IGNORE NULLS) OVER (PARTITION BY log_id, channel ORDER BY time, ingest_ts, PRN NULLS FIRST, Carrier_Doppler_hz NULLS FIRST, Pseudorange_m NULLS FIRST, RX_time NULLS FIRST, TOW NULLS FIRST, Carrier_phase NULLS FIRST, EC NULLS FIRST, LC NULLS FIRST, PC NULLS FIRST, PIP NULLS FIRST, PQP NULLS FIRST, TCD NULLS FIRST, CN0 NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Carrier_phase_lag1,
       last_value(l_Carrier_phase_3 IGNORE NULLS) OVER (PARTITION BY log_id, channel ORDER BY time, ingest_ts, PRN NULLS FIRST, Carrier_Doppler_hz NULLS FIRST, Pseudorange_m NULLS FIRST, RX_time NULLS FIRST, TOW NULLS FIRST, Carrier_phase NULLS FIRST, EC NULLS FIRST, LC NULLS FIRST, PC NULLS FIRST, PIP NULLS FIRST, PQP NULLS FIRST, TCD NULLS FIRST, CN0 NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Carrier_phase_lag3,
       last_value(l_PC_1 IGNORE NULLS) OVER (PARTITION BY log_id, channel ORDER BY time, ingest_ts, PRN NULLS FIRST, Carrier_Doppler_hz NULLS FIRST, Pseudorange_m NULLS FIRST, RX_time NULLS FIRST, TOW NULLS FIRST, Carrier_phase NULLS FIRST, EC NULLS FIRST, LC NULLS FIRST, PC NULLS FIRST, PIP NULLS FIRST, PQP NULLS FIRST, TCD NULLS FIRST, CN0 NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS PC_lag1,
       last_value(l_PC_3 IGNORE NULLS) OVER (PARTITION BY log_id, channel ORDER BY time, ingest_ts, PRN NULLS FIRST, Carrier_Doppler_hz NULLS FIRST, Pseudorange_m NULLS FIRST, RX_time NULLS FIRST, TOW NULLS FIRST, Carrier_phase NULLS FIRST, EC NULLS FIRST, LC NULLS FIRST, PC NULLS FIRST, PIP NULLS FIRST, PQP NULLS FIRST, TCD NULLS FIRST, CN0 NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS PC_lag3
FROM l
