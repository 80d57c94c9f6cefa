-- Mean probability of the loaded fold models per scored epoch.
WITH bundle AS (
  SELECT run_id, coalesce(CASE WHEN isnan(threshold) THEN NULL ELSE threshold END, 0.5e0) AS threshold,
    CASE WHEN NOT list_contains(folds_saved, 0) THEN 0 WHEN NOT list_contains(folds_saved, 1) THEN 1
         WHEN NOT list_contains(folds_saved, 2) THEN 2 WHEN NOT list_contains(folds_saved, 3) THEN 3
         WHEN NOT list_contains(folds_saved, 4) THEN 4 ELSE 5 END AS n_models
  FROM model_runs),
ens AS (
  SELECT mp.run_id, mp.log_id, mp.time, avg(mp.prob) AS prob, CAST(count(*) AS INTEGER) AS n_models
  FROM member_probs mp JOIN bundle b ON mp.run_id = b.run_id AND mp.fold < b.n_models
  GROUP BY mp.run_id, mp.log_id, mp.time)
SELECT * FROM ens
