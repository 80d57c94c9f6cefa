-- Per run and feature: mean split gain per model summed over models, over the model count.
WITH g AS (SELECT run_id, fold, feature, avg(gain) AS g FROM tree_splits GROUP BY run_id, fold, feature),
m AS (SELECT run_id, count(DISTINCT fold) AS m FROM tree_splits GROUP BY run_id)
SELECT g.run_id, g.feature, sum(g.g) / any_value(m.m) AS importance FROM g JOIN m ON g.run_id = m.run_id GROUP BY g.run_id, g.feature
