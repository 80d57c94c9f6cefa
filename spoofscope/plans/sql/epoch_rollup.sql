-- Per epoch: mean, sample deviation, maximum and minimum of ten measures, NULL as 0.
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
surviving AS (SELECT * FROM parsed WHERE Carrier_Doppler_hz IS NOT NULL AND Pseudorange_m IS NOT NULL AND time IS NOT NULL)
SELECT log_id, time,
       coalesce(avg(Carrier_Doppler_hz), 0) AS Carrier_Doppler_hz_mean, coalesce(stddev_samp(Carrier_Doppler_hz), 0) AS Carrier_Doppler_hz_std, coalesce(max(Carrier_Doppler_hz), 0) AS Carrier_Doppler_hz_max, coalesce(min(Carrier_Doppler_hz), 0) AS Carrier_Doppler_hz_min,
       coalesce(avg(Pseudorange_m), 0) AS Pseudorange_m_mean, coalesce(stddev_samp(Pseudorange_m), 0) AS Pseudorange_m_std, coalesce(max(Pseudorange_m), 0) AS Pseudorange_m_max, coalesce(min(Pseudorange_m), 0) AS Pseudorange_m_min,
       coalesce(avg(Carrier_phase), 0) AS Carrier_phase_mean, coalesce(stddev_samp(Carrier_phase), 0) AS Carrier_phase_std, coalesce(max(Carrier_phase), 0) AS Carrier_phase_max, coalesce(min(Carrier_phase), 0) AS Carrier_phase_min,
       coalesce(avg(EC), 0) AS EC_mean, coalesce(stddev_samp(EC), 0) AS EC_std, coalesce(max(EC), 0) AS EC_max, coalesce(min(EC), 0) AS EC_min,
       coalesce(avg(LC), 0) AS LC_mean, coalesce(stddev_samp(LC), 0) AS LC_std, coalesce(max(LC), 0) AS LC_max, coalesce(min(LC), 0) AS LC_min,
       coalesce(avg(PC), 0) AS PC_mean, coalesce(stddev_samp(PC), 0) AS PC_std, coalesce(max(PC), 0) AS PC_max, coalesce(min(PC), 0) AS PC_min,
       coalesce(avg(PIP), 0) AS PIP_mean, coalesce(stddev_samp(PIP), 0) AS PIP_std, coalesce(max(PIP), 0) AS PIP_max, coalesce(min(PIP), 0) AS PIP_min,
       coalesce(avg(PQP), 0) AS PQP_mean, coalesce(stddev_samp(PQP), 0) AS PQP_std, coalesce(max(PQP), 0) AS PQP_max, coalesce(min(PQP), 0) AS PQP_min,
       coalesce(avg(TCD), 0) AS TCD_mean, coalesce(stddev_samp(TCD), 0) AS TCD_std, coalesce(max(TCD), 0) AS TCD_max, coalesce(min(TCD), 0) AS TCD_min,
       coalesce(avg(CN0), 0) AS CN0_mean, coalesce(stddev_samp(CN0), 0) AS CN0_std, coalesce(max(CN0), 0) AS CN0_max, coalesce(min(CN0), 0) AS CN0_min
FROM surviving GROUP BY log_id, time
