-- Epochs per epoch label and their share.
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
lab AS (SELECT log_id, time, CAST(coalesce(max(spoofed), 0) AS INTEGER) AS label FROM surviving GROUP BY log_id, time)
SELECT label, CAST(count(*) AS BIGINT) AS epochs, count(*) / sum(count(*)) OVER () AS share FROM lab GROUP BY label
