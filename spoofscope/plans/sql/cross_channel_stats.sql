-- The 25 cross-channel statistics per epoch.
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
m AS (
  SELECT *, CASE WHEN isfinite((EC - LC) / (2 * PC + 1e-9)) THEN (EC - LC) / (2 * PC + 1e-9) END AS delta_metric, CASE WHEN isfinite((EC + LC) / (2 * PC + 1e-9)) THEN (EC + LC) / (2 * PC + 1e-9) END AS ratio_metric,
         CASE WHEN isfinite(PQP / (PIP + 1e-9)) THEN PQP / (PIP + 1e-9) END AS qsqm, TOW - RX_time AS tow_rx_diff, PC - sqrt(PIP * PIP + PQP * PQP) AS pc_residual,
         CASE WHEN channel IS NOT NULL THEN coalesce(Pseudorange_m - lag(Pseudorange_m) OVER (PARTITION BY log_id, channel ORDER BY time, ingest_ts, PRN NULLS FIRST, Carrier_Doppler_hz NULLS FIRST, Pseudorange_m NULLS FIRST, RX_time NULLS FIRST, TOW NULLS FIRST, Carrier_phase NULLS FIRST, EC NULLS FIRST, LC NULLS FIRST, PC NULLS FIRST, PIP NULLS FIRST, PQP NULLS FIRST, TCD NULLS FIRST, CN0 NULLS FIRST), 0) + Carrier_Doppler_hz * 0.1903e0 END AS doppler_pseudo_residual
  FROM surviving)
SELECT log_id, time,
  CAST(count(*) FILTER (WHERE PC > 0) AS BIGINT) AS is_active_sum,
  stddev_samp(CN0) AS CN0_std, avg(CN0) AS CN0_mean, max(CN0) AS CN0_max, min(CN0) AS CN0_min, max(CN0) - min(CN0) AS CN0_range,
  stddev_samp(Carrier_Doppler_hz) AS Carrier_Doppler_hz_std, avg(Carrier_Doppler_hz) AS Carrier_Doppler_hz_mean,
  max(Carrier_Doppler_hz) - min(Carrier_Doppler_hz) AS Carrier_Doppler_hz_range,
  max(delta_metric) AS delta_metric_max, stddev_samp(delta_metric) AS delta_metric_std, avg(delta_metric) AS delta_metric_mean,
  max(ratio_metric) AS ratio_metric_max, stddev_samp(ratio_metric) AS ratio_metric_std,
  max(qsqm) AS qsqm_max, avg(qsqm) AS qsqm_mean,
  stddev_samp(tow_rx_diff) AS tow_rx_diff_std, avg(tow_rx_diff) AS tow_rx_diff_mean,
  stddev_samp(pc_residual) AS pc_residual_std, avg(pc_residual) AS pc_residual_mean,
  stddev_samp(doppler_pseudo_residual) AS doppler_pseudo_residual_std, avg(doppler_pseudo_residual) AS doppler_pseudo_residual_mean,
  avg(abs(doppler_pseudo_residual)) AS doppler_pseudo_residual_range,
  max(PC) AS PC_max, coalesce(sum(PC), 0) AS PC_sum
FROM m GROUP BY log_id, time
