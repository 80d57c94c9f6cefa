"""Scoring jobs: from per-model probabilities to verdicts per epoch.

A detector bundle holds up to five fold models and a decision threshold. A
scoring job (one bundle, one log) averages the probabilities of the fold
models the bundle loads, studies the score distribution, chooses the
effective threshold and gives every raw epoch of the log a verdict.

Per-job statistics are computed by ``groupBy`` with partial aggregation and
joined back (adaptive execution picks the join from real sizes), so a log that holds a large
share of the rows is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoofscope.operators.ordered import ordered_positions
from spoofscope.operators.percentiles import exact_percentiles

MAX_FOLDS = 5
DEFAULT_THRESHOLD = 0.5
FIXED_CUTOFFS = (0.1, 0.2, 0.3, 0.4, 0.5)
HIST_BINS = 50
# Valley search: bins starting at or above this score ...
VALLEY_LOW = 0.05
# ... and ending at or below this fraction of the largest score.
VALLEY_HIGH_FRACTION = 0.8
JOB = ("run_id", "log_id")


def _clean_threshold(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def load_model_bundle(runs: DataFrame) -> DataFrame:
    """Per run: the fold models a scoring job loads (0, 1, ... up to the first gap) and the threshold.

    A run with no loadable model is unusable and must make a scoring job fail.
    """
    present = [F.array_contains(F.col("folds_saved"), F.lit(i)) for i in range(MAX_FOLDS)]
    n = F.lit(MAX_FOLDS)
    for i in reversed(range(MAX_FOLDS)):
        n = F.when(~F.coalesce(present[i], F.lit(False)), F.lit(i)).otherwise(n)
    all_folds = F.array(*[F.lit(i) for i in range(MAX_FOLDS)])
    return runs.select(
        "run_id",
        F.slice(all_folds, 1, n).cast("array<int>").alias("folds_loaded"),
        n.cast("int").alias("n_models"),
        F.coalesce(_clean_threshold(F.col("threshold")), F.lit(DEFAULT_THRESHOLD)).alias("threshold_used"),
        (n > 0).alias("usable"),
    )


def loaded_fold_pairs(runs: DataFrame) -> DataFrame:
    """(run_id, fold) of every loaded fold model, with the run's threshold."""
    bundle = load_model_bundle(runs)
    return bundle.select("run_id", "threshold_used", F.explode("folds_loaded").alias("fold"))


def ensemble_score(member_probs: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean probability over the loaded fold models per (run_id, log_id, time)."""
    pairs = loaded_fold_pairs(runs).select("run_id", "fold")
    return (
        member_probs.join(pairs, ["run_id", "fold"], "inner")
        .groupBy("run_id", "log_id", "time")
        .agg(F.avg("prob").alias("prob"), F.count(F.lit(1)).cast("int").alias("n_models"))
    )


def job_thresholds(runs: DataFrame) -> DataFrame:
    return load_model_bundle(runs).select("run_id", F.col("threshold_used").alias("threshold"))


def score_summary(scores: DataFrame) -> DataFrame:
    """Per job: n, min, mean, exact interpolated median / p90 / p99, max.

    The percentiles need several looks at the scores (see
    :func:`~spoofscope.operators.percentiles.exact_percentiles`), so store
    scores that are dear to compute.
    """
    summary = scores.groupBy(*JOB).agg(
        F.count("prob").alias("n"), F.min("prob").alias("min"), F.avg("prob").alias("mean"), F.max("prob").alias("max")
    )
    q = exact_percentiles(scores, JOB, "prob", (0.5, 0.9, 0.99))
    return summary.join(q, list(JOB)).select(
        *JOB, "n", "min", "mean", F.col("percentiles")[0].alias("median"), F.col("percentiles")[1].alias("p90"),
        F.col("percentiles")[2].alias("p99"), "max",
    )


def approx_score_percentiles(scores: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per job: approximate median, 90th and 99th percentile from a bounded sketch, in one pass."""
    q = F.percentile_approx("prob", [0.5, 0.9, 0.99], accuracy)
    return scores.groupBy(*JOB).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        *JOB, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def score_exceedance(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Per job: epochs above each fixed cutoff and above the bundle's threshold, with percentages."""
    thr = job_thresholds(runs)
    s = scores.join(thr, "run_id", "inner")
    aggs = [F.count(F.lit(1)).alias("_n"), F.first("threshold").alias("_t"),
            F.count_if(F.col("prob") > F.col("threshold")).alias("_above_t")]
    aggs += [F.count_if(F.col("prob") > F.lit(c)).alias(f"_above_{i}") for i, c in enumerate(FIXED_CUTOFFS)]
    per_job = s.groupBy(*JOB).agg(*aggs)
    rows = [F.struct(F.lit("fixed").alias("kind"), F.lit(c).alias("cutoff"), F.col(f"_above_{i}").alias("above"))
            for i, c in enumerate(FIXED_CUTOFFS)]
    rows.append(F.struct(F.lit("threshold").alias("kind"), F.col("_t").alias("cutoff"), F.col("_above_t").alias("above")))
    return per_job.select(*JOB, "_n", F.explode(F.array(*rows)).alias("_r")).select(
        *JOB, "_r.kind", "_r.cutoff", "_r.above", (F.lit(100.0) * F.col("_r.above") / F.col("_n")).alias("pct")
    )


def _edge(i: Column, a: Column, b: Column) -> Column:
    """Left edge of bin i: i * ((b - a) / 50) + a, and exactly b for i = 50."""
    return F.when(i >= HIST_BINS, b).otherwise(i.cast("double") * ((b - a) / F.lit(float(HIST_BINS))) + a)


def job_ranges(scores: DataFrame) -> DataFrame:
    """Per job: n, the histogram range (widened by 0.5 each way when all scores are equal) and the maximum."""
    agg = scores.groupBy(*JOB).agg(F.count(F.lit(1)).alias("n"), F.min("prob").alias("_min"), F.max("prob").alias("max_prob"))
    same = F.col("_min") == F.col("max_prob")
    return agg.select(
        *JOB,
        "n",
        "max_prob",
        F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_a"),
        F.when(same, F.col("max_prob") + 0.5).otherwise(F.col("max_prob")).alias("_b"),
    )


def score_histogram(scores: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Per job: 50 equal-width bins over [min, max], last bin closed, empty bins kept."""
    ranges = job_ranges(scores) if ranges is None else ranges
    r = ranges.select(*JOB, "_a", "_b")
    a, b, p = F.col("_a"), F.col("_b"), F.col("prob")
    guess = F.floor((p - a) / ((b - a) / F.lit(float(HIST_BINS)))).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(HIST_BINS - 1))
    # Correct the guess against the exact edges, so bins agree with e[i] <= p < e[i+1].
    down = F.when((guess > 0) & (p < _edge(guess, a, b)), guess - 1).otherwise(guess)
    binned = F.when((down < HIST_BINS - 1) & (p >= _edge(down + 1, a, b)), down + 1).otherwise(down)
    counts = scores.join(r, list(JOB), "inner").groupBy(*JOB, binned.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    bins = ranges.select(*JOB, "_a", "_b", F.explode(F.sequence(F.lit(0), F.lit(HIST_BINS - 1))).alias("bin"))
    return bins.join(counts, [*JOB, "bin"], "left").select(
        *JOB,
        F.col("bin").cast("int"),
        _edge(F.col("bin"), a, b).alias("lo"),
        _edge(F.col("bin") + 1, a, b).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def valley_threshold(scores: DataFrame, runs: DataFrame, fallback: bool = True) -> DataFrame:
    """Per job: keep the bundle's threshold unless no score reaches it; then the histogram valley.

    Valley: among bins with lo >= 0.05 and hi <= 0.8 * max, the emptiest
    (lowest bin on a tie, empty bins count); its right edge is the threshold.
    Without a qualifying bin the threshold is half the maximum. With
    ``fallback=False`` the bundle's threshold is always kept.
    """
    ranges = job_ranges(scores)
    thr = job_thresholds(runs)
    jobs = ranges.join(thr, "run_id", "inner")
    if not fallback:
        return jobs.select(*JOB, "threshold", "max_prob", F.col("threshold").alias("effective"), F.lit("kept").alias("rule"))
    hist = score_histogram(scores, ranges)
    valley = (
        hist.join(jobs.select(*JOB, "max_prob"), list(JOB), "inner")
        .where((F.col("lo") >= VALLEY_LOW) & (F.col("hi") <= F.lit(VALLEY_HIGH_FRACTION) * F.col("max_prob")))
        .groupBy(*JOB)
        .agg(F.min(F.struct("count", "bin", "hi")).alias("_v"))
    )
    out = jobs.join(valley, list(JOB), "left")
    kept = F.col("max_prob") >= F.col("threshold")
    return out.select(
        *JOB,
        "threshold",
        "max_prob",
        F.when(kept, F.col("threshold"))
        .when(F.col("_v").isNotNull(), F.col("_v.hi"))
        .otherwise(F.lit(0.5) * F.col("max_prob"))
        .alias("effective"),
        F.when(kept, F.lit("kept")).when(F.col("_v").isNotNull(), F.lit("valley")).otherwise(F.lit("half_max")).alias("rule"),
    )


def apply_threshold(scores: DataFrame, effective: DataFrame) -> DataFrame:
    """Spoofed = 1 when the ensemble probability is strictly above the job's effective threshold."""
    eff = effective.select(*JOB, "effective")
    return scores.join(eff, list(JOB), "inner").select(
        *JOB, "time", "prob", "effective", (F.col("prob") > F.col("effective")).cast("int").alias("Spoofed")
    )


def complete_timeline(verdicts: DataFrame, raw_scoring: DataFrame) -> DataFrame:
    """Every raw epoch of each scored log (NULL time once) gets a verdict; lost epochs are not spoofed."""
    jobs = verdicts.select(*JOB).distinct()
    epochs = raw_scoring.select("log_id", "time").distinct()
    grid = epochs.join(jobs, "log_id", "inner")
    v = verdicts.select(*JOB, "time", F.col("Spoofed").alias("_s"), F.col("prob").alias("_c"), F.lit(True).alias("_hit"))
    out = grid.join(v, [*JOB, "time"], "left")
    return out.select(
        *JOB,
        "time",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("scored"),
        F.coalesce(F.col("_s"), F.lit(0)).cast("int").alias("Spoofed"),
        F.coalesce(F.col("_c"), F.lit(0.0)).alias("Confidence"),
    )


def verdict_summary(timeline: DataFrame, effective: DataFrame) -> DataFrame:
    """Per job: epochs, epochs without a prediction, flagged epochs and their percentage."""
    agg = timeline.groupBy(*JOB).agg(
        F.count(F.lit(1)).alias("epochs"),
        F.count_if(~F.col("scored")).alias("unscored"),
        F.count_if(F.col("Spoofed") == 1).alias("flagged"),
    )
    return agg.join(effective.select(*JOB, "effective"), list(JOB), "left").select(
        *JOB, "epochs", "unscored", "flagged", (F.lit(100.0) * F.col("flagged") / F.col("epochs")).alias("flagged_pct"), "effective"
    )


def attack_episodes(timeline: DataFrame, chunk_ms: int = 3_600_000) -> DataFrame:
    """Maximal runs of consecutive flagged epochs per job, in time order.

    Exact positions and a running count of flagged epochs come from
    :func:`ordered_positions`; inside a run their difference is constant.
    """
    rows = timeline.where(F.col("time").isNotNull())
    pos = ordered_positions(
        rows, list(JOB), ["time"], F.floor(F.col("time") / F.lit(chunk_ms)),
        counters=[("_flagged_so_far", F.col("Spoofed") == 1)],
    )
    runs = pos.where(F.col("Spoofed") == 1).withColumn("_run", F.col("position") - F.col("_flagged_so_far"))
    return runs.groupBy(*JOB, "_run").agg(
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        F.count(F.lit(1)).alias("epochs"),
        F.max("Confidence").alias("max_confidence"),
    ).drop("_run")
