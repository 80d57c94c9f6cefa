-- Per run and fold: training negatives, positives and their ratio.
WITH f AS (SELECT run_id, fold, count(*) FILTER (WHERE label = 0) AS neg, count(*) FILTER (WHERE label = 1) AS pos FROM fold_scores GROUP BY run_id, fold)
SELECT run_id, fold, CAST(sum(neg) OVER (PARTITION BY run_id) - neg AS BIGINT) AS train_negatives,
       CAST(sum(pos) OVER (PARTITION BY run_id) - pos AS BIGINT) AS train_positives,
       CASE WHEN sum(pos) OVER (PARTITION BY run_id) - pos > 0
            THEN (sum(neg) OVER (PARTITION BY run_id) - neg) / (sum(pos) OVER (PARTITION BY run_id) - pos) END AS scale_pos_weight
FROM f
