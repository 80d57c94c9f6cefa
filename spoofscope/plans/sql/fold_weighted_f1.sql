-- Per run and fold: rows and support-weighted F1 at threshold 0.5.
WITH c AS (
  SELECT run_id, fold, count(*) FILTER (WHERE label = 0 AND prob <= 5e-1) AS tn, count(*) FILTER (WHERE label = 0 AND prob > 5e-1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prob <= 5e-1) AS fn, count(*) FILTER (WHERE label = 1 AND prob > 5e-1) AS tp
  FROM fold_scores GROUP BY run_id, fold)
SELECT run_id, fold, CAST(tn + fp + fn + tp AS BIGINT) AS rows,
  ((tn + fp) * CASE WHEN 2 * tn + fn + fp = 0 THEN 0 ELSE 2e0 * tn / (2 * tn + fn + fp) END
   + (tp + fn) * CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2e0 * tp / (2 * tp + fp + fn) END) / (tn + fp + fn + tp) AS weighted_f1
FROM c
