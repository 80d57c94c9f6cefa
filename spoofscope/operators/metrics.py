"""Out-of-fold evaluation: confusion counts, reports, F1 and the threshold sweep.

All metrics derive from four confusion counts, so each report is one
aggregation with partial aggregation per run (and fold). The threshold sweep
takes a single pass: every score is mapped to the number of grid points below
it, counted per run, and cumulative sums over at most 91 values per run give
the counts at every threshold at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spoofscope.functions import grid
from spoofscope.operators.ordered import ordered_positions

DEFAULT_THRESHOLD = 0.5
# Time slice in which the epochs of a run are numbered; any width gives the same attacks.
CHUNK_MS = 3_600_000
CLASS_NAMES = ("Authentic (0)", "Spoofed (1)")


def _safe_div(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def confusion_counts(df: DataFrame, keys: list[str], threshold: Column) -> DataFrame:
    """tn, fp, fn, tp per ``keys`` with prediction 1 when prob > threshold."""
    pred = F.col("prob") > threshold
    pos = F.col("label") == 1
    return df.groupBy(*keys).agg(
        F.count_if(~pos & ~pred).alias("tn"),
        F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"),
        F.count_if(pos & pred).alias("tp"),
    )


def f1(tp: Column, fp: Column, fn: Column) -> Column:
    """2 TP / (2 TP + FP + FN), 0 when the denominator is 0."""
    return _safe_div(F.lit(2) * tp, F.lit(2) * tp + fp + fn)


def weighted_f1(tn: Column, fp: Column, fn: Column, tp: Column) -> Column:
    """Support-weighted mean of both classes' F1."""
    f1_pos, f1_neg = f1(tp, fp, fn), f1(tn, fn, fp)
    support_pos, support_neg = tp + fn, tn + fp
    total = support_pos + support_neg
    return _safe_div(support_neg * f1_neg + support_pos * f1_pos, total)


def threshold_sweep(scores: DataFrame, key: str = "run_id") -> DataFrame:
    """Per run and grid point: tp, fp, fn and spoofed-class F1 of prob > threshold."""
    below = scores.selectExpr(f"`{key}`", "label", f"{grid.points_below_sql()} AS _j")
    counts = below.groupBy(key, "_j").agg(
        F.count_if(F.col("label") == 1).alias("_pos"), F.count_if(F.col("label") != 1).alias("_neg")
    )
    runs = scores.groupBy(key).agg(F.count_if(F.col("label") == 1).alias("_P"))
    # One row per run and j = 0..90 (j points lie below the score); small, built by a generator.
    full = runs.select(key, "_P", F.explode(F.sequence(F.lit(0), F.lit(grid.GRID_POINTS))).alias("_j"))
    full = full.join(counts, [key, "_j"], "left").fillna(0, ["_pos", "_neg"])
    suffix = Window.partitionBy(key).orderBy(F.desc("_j")).rowsBetween(Window.unboundedPreceding, 0)
    cum = full.select(key, "_P", "_j", F.sum("_pos").over(suffix).alias("_tp"), F.sum("_neg").over(suffix).alias("_fp"))
    # Point i predicts 1 for scores with j > i: its counts sit on row j = i + 1.
    out = cum.where(F.col("_j") >= 1).select(
        key,
        (F.col("_j") - 1).cast("int").alias("point"),
        F.col("_tp").cast("long").alias("tp"),
        F.col("_fp").cast("long").alias("fp"),
        (F.col("_P") - F.col("_tp")).cast("long").alias("fn"),
    )
    thr = F.lit(grid.GRID_START) + F.col("point").cast("double") * F.lit(grid.GRID_STEP)
    return out.select(key, "point", thr.alias("threshold"), "tp", "fp", "fn", f1(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"))


def best_threshold(sweep: DataFrame, key: str = "run_id") -> DataFrame:
    """Per run: the grid point of largest F1; a tie goes to the lowest threshold."""
    w = Window.partitionBy(key).orderBy(F.desc("f1"), F.asc("point"))
    return sweep.select(key, "point", "threshold", "f1", F.row_number().over(w).alias("_r")).where("_r = 1").drop("_r")


def confusion_matrix(scores: DataFrame, best: DataFrame) -> DataFrame:
    """Per run: confusion counts at 0.5 ('default') and at the tuned threshold ('tuned')."""
    tuned = scores.join(best.select("run_id", F.col("threshold").alias("_t")), "run_id", "inner")
    d = confusion_counts(scores, ["run_id"], F.lit(DEFAULT_THRESHOLD)).select(
        "run_id", F.lit("default").alias("kind"), F.lit(DEFAULT_THRESHOLD).alias("threshold"), "tn", "fp", "fn", "tp"
    )
    t = confusion_counts(tuned, ["run_id", "_t"], F.col("_t")).select(
        "run_id", F.lit("tuned").alias("kind"), F.col("_t").alias("threshold"), "tn", "fp", "fn", "tp"
    )
    return d.unionByName(t)


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per run and kind: precision, recall, F1 and support per class, accuracy, macro and weighted means."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    all_ = tn + fp + fn + tp
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    f1_1, f1_0 = _safe_div(2 * p1 * r1, p1 + r1), _safe_div(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp

    def row(name, prec, rec, f, sup):
        return F.struct(F.lit(name).alias("row"), prec.cast("double").alias("precision"), rec.cast("double").alias("recall"),
                        f.cast("double").alias("f1"), sup.cast("long").alias("support"))

    rows = [
        row(CLASS_NAMES[0], p0, r0, f1_0, s0),
        row(CLASS_NAMES[1], p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), _safe_div(tp + tn, all_), all_),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, all_),
        row("weighted avg", _safe_div(s0 * p0 + s1 * p1, all_), _safe_div(s0 * r0 + s1 * r1, all_),
            _safe_div(s0 * f1_0 + s1 * f1_1, all_), all_),
    ]
    return confusion.select("run_id", "kind", F.explode(F.array(*rows)).alias("_r")).select(
        "run_id", "kind", "_r.row", "_r.precision", "_r.recall", "_r.f1", "_r.support"
    )


def fold_weighted_f1(scores: DataFrame) -> DataFrame:
    """Per run and validation fold: rows and support-weighted F1 at threshold 0.5."""
    c = confusion_counts(scores, ["run_id", "fold"], F.lit(DEFAULT_THRESHOLD))
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    return c.select("run_id", "fold", (tn + fp + fn + tp).alias("rows"), weighted_f1(tn, fp, fn, tp).alias("weighted_f1"))


def fold_class_weight(scores: DataFrame) -> DataFrame:
    """Per run and fold: training negatives / positives over the run's other folds."""
    per_fold = scores.groupBy("run_id", "fold").agg(
        F.count_if(F.col("label") == 0).alias("_neg"), F.count_if(F.col("label") == 1).alias("_pos")
    )
    run = Window.partitionBy("run_id")
    neg = F.sum("_neg").over(run) - F.col("_neg")
    pos = F.sum("_pos").over(run) - F.col("_pos")
    return per_fold.select(
        "run_id",
        "fold",
        neg.cast("long").alias("train_negatives"),
        pos.cast("long").alias("train_positives"),
        F.when(pos > 0, neg.cast("double") / pos).alias("scale_pos_weight"),
    )


def oof_evaluation(scores: DataFrame) -> DataFrame:
    """Per run, in one row: size, F1 at 0.5, the tuned threshold and weighted F1 at both thresholds."""
    best = best_threshold(threshold_sweep(scores))
    conf = confusion_matrix(scores, best)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    per_kind = conf.groupBy("run_id").agg(
        F.max(F.when(F.col("kind") == "default", tn + fp + fn + tp)).alias("rows"),
        F.max(F.when(F.col("kind") == "default", tp + fn)).alias("positives"),
        F.max(F.when(F.col("kind") == "default", f1(tp, fp, fn))).alias("f1_default"),
        F.max(F.when(F.col("kind") == "default", weighted_f1(tn, fp, fn, tp))).alias("weighted_f1_default"),
        F.max(F.when(F.col("kind") == "tuned", weighted_f1(tn, fp, fn, tp))).alias("weighted_f1_tuned"),
    )
    return per_kind.join(best, "run_id").select(
        "run_id",
        F.col("rows").cast("long"),
        F.col("positives").cast("long"),
        "f1_default",
        F.col("point").cast("int").alias("best_point"),
        F.col("threshold").alias("best_threshold"),
        F.col("f1").alias("best_f1"),
        "weighted_f1_default",
        "weighted_f1_tuned",
    )


def held_out_quality(scores: DataFrame) -> DataFrame:
    """One row over all held-out scores: weighted F1 at 0.5 and mean log loss."""
    attacked, alarm = F.col("label") == 1, F.col("prob") > 0.5
    tn, fp, fn, tp = (F.count_if(c) for c in (~attacked & ~alarm, ~attacked & alarm, attacked & ~alarm, attacked & alarm))
    # A probability of exactly 0 or 1 would make one wrong epoch's loss infinite.
    right = F.greatest(F.when(attacked, F.col("prob")).otherwise(1 - F.col("prob")), F.lit(1e-15))
    return scores.agg(weighted_f1(tn, fp, fn, tp).alias("weighted_f1"), F.avg(-F.log(right)).alias("logloss"))


def attack_catch_report(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per run and true attack: its span, epochs and alarms, and how long after its start it was first noticed.

    An attack is a maximal run of consecutive epochs with label 1. Exact
    positions and the running count of attacked epochs keep their difference
    within an attack, so no task orders a whole run.
    """
    attacked = F.coalesce(F.col("label") == 1, F.lit(False))
    placed = ordered_positions(
        scores, ["run_id"], ["time"], F.floor(F.col("time") / CHUNK_MS), counters=[("_attacked", attacked)]
    )
    noticed = F.when(F.col("prob") > F.col("threshold"), F.col("time"))
    rows = placed.where(attacked).join(thresholds.select("run_id", "threshold"), "run_id")
    return (
        rows.groupBy("run_id", (F.col("position") - F.col("_attacked")).alias("_attack"))
        .agg(
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            F.count(F.lit(1)).alias("epochs"),
            F.count(noticed).alias("alarms"),
            F.min(noticed).alias("first_alarm_time"),
        )
        .drop("_attack")
        .withColumn("delay_ms", F.col("first_alarm_time") - F.col("start_time"))
    )
