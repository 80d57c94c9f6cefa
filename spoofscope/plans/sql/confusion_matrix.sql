-- Per run: confusion counts at 0.5 and at the tuned threshold.
WITH grid AS (SELECT CAST(i AS INTEGER) AS point, 5e-2 + i * ((5e-2 + 1e-2) - 5e-2) AS threshold FROM range(90) t(i)),
sweep AS (
  SELECT s.run_id, g.point, g.threshold,
         CAST(count(*) FILTER (WHERE s.label = 1 AND s.prob > g.threshold) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE s.label <> 1 AND s.prob > g.threshold) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE s.label = 1 AND s.prob <= g.threshold) AS BIGINT) AS fn
  FROM fold_scores s, grid g GROUP BY s.run_id, g.point, g.threshold),
f1 AS (SELECT *, CASE WHEN 2 * tp + fp + fn = 0 THEN 0e0 ELSE 2e0 * tp / (2 * tp + fp + fn) END AS f1 FROM sweep),
best AS (SELECT run_id, point, threshold, f1 FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, point) AS r FROM f1) WHERE r = 1),
t AS (SELECT run_id, 'default' AS kind, 5e-1 AS threshold FROM best UNION ALL SELECT run_id, 'tuned', threshold FROM best)
SELECT t.run_id, t.kind, t.threshold,
  CAST(count(*) FILTER (WHERE s.label = 0 AND s.prob <= t.threshold) AS BIGINT) AS tn,
  CAST(count(*) FILTER (WHERE s.label = 0 AND s.prob > t.threshold) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE s.label = 1 AND s.prob <= t.threshold) AS BIGINT) AS fn,
  CAST(count(*) FILTER (WHERE s.label = 1 AND s.prob > t.threshold) AS BIGINT) AS tp
FROM t JOIN fold_scores s ON s.run_id = t.run_id GROUP BY t.run_id, t.kind, t.threshold
