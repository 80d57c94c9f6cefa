-- Per scored epoch: the 0/1 verdict under the effective threshold.
WITH bundle AS (
  SELECT run_id, coalesce(CASE WHEN isnan(threshold) THEN NULL ELSE threshold END, 0.5e0) AS threshold,
    CASE WHEN NOT list_contains(folds_saved, 0) THEN 0 WHEN NOT list_contains(folds_saved, 1) THEN 1
         WHEN NOT list_contains(folds_saved, 2) THEN 2 WHEN NOT list_contains(folds_saved, 3) THEN 3
         WHEN NOT list_contains(folds_saved, 4) THEN 4 ELSE 5 END AS n_models
  FROM model_runs),
ens AS (
  SELECT mp.run_id, mp.log_id, mp.time, avg(mp.prob) AS prob, CAST(count(*) AS INTEGER) AS n_models
  FROM member_probs mp JOIN bundle b ON mp.run_id = b.run_id AND mp.fold < b.n_models
  GROUP BY mp.run_id, mp.log_id, mp.time),
rng AS (SELECT e.run_id, e.log_id, count(*) AS n, max(prob) AS max_prob,
               CASE WHEN min(prob) = max(prob) THEN min(prob) - 5e-1 ELSE min(prob) END AS a,
               CASE WHEN min(prob) = max(prob) THEN max(prob) + 5e-1 ELSE max(prob) END AS b
        FROM ens e GROUP BY e.run_id, e.log_id),
edges AS (SELECT run_id, log_id, a, b, CAST(i AS INTEGER) AS bin,
                 i * ((b - a) / 50e0) + a AS lo, CASE WHEN i = 49 THEN b ELSE (i + 1) * ((b - a) / 50e0) + a END AS hi
          FROM rng, range(50) t(i)),
hist AS (SELECT g.run_id, g.log_id, g.bin, g.lo, g.hi,
                CAST(count(e.prob) AS BIGINT) AS count
         FROM edges g LEFT JOIN ens e ON e.run_id = g.run_id AND e.log_id = g.log_id
              AND e.prob >= g.lo AND (e.prob < g.hi OR (g.bin = 49 AND e.prob <= g.hi))
         GROUP BY g.run_id, g.log_id, g.bin, g.lo, g.hi),
valley AS (SELECT h.run_id, h.log_id, arg_min(h.hi, h.count * 100 + h.bin) AS vhi
           FROM hist h JOIN rng r ON h.run_id = r.run_id AND h.log_id = r.log_id
           WHERE h.lo >= 5e-2 AND h.hi <= 8e-1 * r.max_prob GROUP BY h.run_id, h.log_id),
eff AS (SELECT r.run_id, r.log_id, b.threshold, r.max_prob,
               CASE WHEN r.max_prob >= b.threshold THEN b.threshold WHEN v.vhi IS NOT NULL THEN v.vhi ELSE 5e-1 * r.max_prob END AS effective,
               CASE WHEN r.max_prob >= b.threshold THEN 'kept' WHEN v.vhi IS NOT NULL THEN 'valley' ELSE 'half_max' END AS rule
        FROM rng r JOIN bundle b ON r.run_id = b.run_id LEFT JOIN valley v ON v.run_id = r.run_id AND v.log_id = r.log_id),
verdicts AS (SELECT e.run_id, e.log_id, e.time, e.prob, f.effective, CAST(e.prob > f.effective AS INTEGER) AS Spoofed
             FROM ens e JOIN eff f ON e.run_id = f.run_id AND e.log_id = f.log_id),
timeline AS (SELECT j.run_id, j.log_id, s.time, v.time IS NOT NULL AS scored,
                    CAST(coalesce(v.Spoofed, 0) AS INTEGER) AS Spoofed, coalesce(v.prob, 0e0) AS Confidence
             FROM (SELECT DISTINCT run_id, log_id FROM ens) j
             JOIN (SELECT DISTINCT log_id, time FROM scoring_log) s ON s.log_id = j.log_id
             LEFT JOIN verdicts v ON v.run_id = j.run_id AND v.log_id = j.log_id AND v.time = s.time)
SELECT * FROM verdicts
