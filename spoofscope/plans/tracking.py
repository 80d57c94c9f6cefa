"""Jobs over the labeled raw tracking log: typing, cleaning, reports, features.

Each function reads ``tracking_log`` (or ``scoring_log``) from ``data_dir``
and returns the result as a lazy DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from spoofscope.functions import signal
from spoofscope.functions.parsing import parse_number
from spoofscope.operators import cleaning, epochs, folds, quality, series
from spoofscope.operators.ordered import DEFAULT_CHUNK_MS, ordered_positions
from spoofscope.schema import CLOCKS, EPOCH_KEYS, SERIES_KEYS, SERIES_ORDER
from spoofscope.session import ensure_checkpoint_dir
from spoofscope.sources.tables import read_csv_logs, scoring_log, tracking_log

log = logging.getLogger(__name__)

ROW_KEYS = ("log_id", "channel", "time", "ingest_ts")


def _series_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.surviving_rows(tracking_log(spark, data_dir), need_channel=True)


def _timed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.surviving_rows(tracking_log(spark, data_dir))


def epoch_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far do the satellites of a receiver disagree at each epoch?

    Active channels, spread of signal strength and spread of Doppler per
    (log_id, time) over surviving rows. One shuffle, partially aggregated.
    """
    return epochs.epoch_disagreement(_timed_rows(spark, data_dir))


def parse_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with PRN and the twelve measures typed as doubles."""
    return cleaning.parse_measures(tracking_log(spark, data_dir))


def drop_corrupt_rows(spark: SparkSession, data_dir: str, observation: Observation | None = None) -> DataFrame:
    """Parsed rows with both Doppler and pseudorange.

    ``observation``, if given, holds ``rows`` and ``dropped_rows`` once the
    result has been computed.
    """
    return cleaning.drop_corrupt(cleaning.parse_measures(tracking_log(spark, data_dir)), observation)


def corrupt_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log, how many raw rows cleaning drops for lacking Doppler or pseudorange."""
    return quality.corrupt_row_report(tracking_log(spark, data_dir))


def distinct_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every epoch of the uncleaned scoring log with its first-seen time, so each gets a verdict."""
    return quality.distinct_epochs(scoring_log(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys holding several raw rows, exact repeats told from conflicting versions."""
    return quality.duplicate_key_report(tracking_log(spark, data_dir))


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log, how late rows arrive after their epoch (allowed lateness 600 s)."""
    return quality.late_row_report(tracking_log(spark, data_dir))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training epochs whose channel rows disagree on the spoofed label."""
    return quality.label_conflicts(tracking_log(spark, data_dir))


def log_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One overview row per training log."""
    return quality.log_quality_summary(tracking_log(spark, data_dir))


def approx_cn0_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate CN0 percentiles per log and channel, to spot weak or saturated channels."""
    rows = cleaning.drop_corrupt(cleaning.parse_measures(tracking_log(spark, data_dir)))
    return quality.approx_cn0_quantiles(rows)


def approx_epochs_per_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct epochs per training log with exact row counts."""
    return quality.approx_epochs_per_log(tracking_log(spark, data_dir))


def signal_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight signal-quality metrics of every surviving row."""
    rows = _timed_rows(spark, data_dir)
    return rows.select(*ROW_KEYS, *signal.signal_metric_columns())


def cross_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 cross-channel consistency statistics per epoch."""
    return epochs.cross_channel_stats(_timed_rows(spark, data_dir))


def cross_channel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every surviving row with its epoch's 25 cross-channel statistics."""
    return epochs.attach_epoch_stats(_timed_rows(spark, data_dir))


def epoch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch mean, deviation, maximum and minimum of the ten measures, gaps as 0."""
    return epochs.epoch_rollup(_timed_rows(spark, data_dir))


def rollup_csv_logs(spark: SparkSession, csv_path: str) -> DataFrame:
    """Labeled receiver logs from headed CSV files: every measure they hold, rolled up to epochs.

    All columns but the keys, ``PRN``, the label and the arrival time are
    measures, whatever their names and order. The number of corrupt rows
    dropped is logged.
    """
    raw = read_csv_logs(spark, csv_path)
    measures = [c for c in raw.columns if c not in ("log_id", "time", "channel", "PRN", "spoofed", "ingest_ts")]
    rows = raw.select(
        "log_id",
        F.expr("try_cast(time AS BIGINT)").alias("time"),
        *[parse_number(c).alias(c) for c in measures],
        F.expr("try_cast(spoofed AS INT)").alias("spoofed"),
    )
    log.info("%s: %d corrupt rows dropped", csv_path, rows.where(~cleaning.valid_required()).count())
    kept = cleaning.drop_corrupt(rows).where(F.col("time").isNotNull())
    rolled = [m for m in measures if m not in CLOCKS]
    return kept.groupBy(*EPOCH_KEYS).agg(*epochs.rollup_aggs(rolled), epochs.label_agg())


def epoch_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """An epoch is spoofed if any of its surviving rows is."""
    return epochs.epoch_label(_timed_rows(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of authentic and spoofed epochs, to gauge class imbalance."""
    labels = epochs.epoch_label(_timed_rows(spark, data_dir))
    counts = labels.groupBy(F.col("spoofed").alias("label")).agg(F.count(F.lit(1)).alias("epochs"))
    # Two rows at most: the global window over them is trivial.
    total = F.sum("epochs").over(Window.partitionBy())
    return counts.select("label", "epochs", (F.col("epochs") / total).alias("share"))


def residual_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doppler and range rates, phase acceleration, clock deviation and consistency residual per row."""
    def compute(df, w):
        return df.select("*", *series.residual_columns(w))

    out = series.run_series(_series_rows(spark, data_dir), compute, lookback=series.TCD_WINDOW - 1)
    return out.select(*ROW_KEYS, *series.RESIDUALS)


def _measure_job(spark: SparkSession, data_dir: str, make, lookback: int, fills=()) -> DataFrame:
    def compute(df, w):
        return df.select("*", *make(w))

    out = series.run_series(_series_rows(spark, data_dir), compute, fills=fills, lookback=lookback)
    return out


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 5- and 20-row means of CN0, Doppler, carrier phase and prompt correlator."""
    out = _measure_job(spark, data_dir, series.rolling_mean_columns, lookback=19)
    return out.select(*ROW_KEYS, *[f"{c}_rollmean{n}" for c in series.ROLL_COLUMNS for n in series.ROLL_SIZES])


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 5- and 20-row sample deviations of the same four measures."""
    out = _measure_job(spark, data_dir, series.rolling_std_columns, lookback=19)
    return out.select(*ROW_KEYS, *[f"{c}_rollstd{n}" for c in series.ROLL_COLUMNS for n in series.ROLL_SIZES])


def diff_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences over one and three rows of the four measures."""
    out = _measure_job(spark, data_dir, series.diff_columns, lookback=3)
    return out.select(*ROW_KEYS, *[f"{c}_diff{k}" for c in series.ROLL_COLUMNS for k in series.DIFF_STEPS])


def _lag_job(spark: SparkSession, data_dir: str, direction: str) -> DataFrame:
    cols = series.ROLL_COLUMNS
    fills = series.lag_fills(cols, direction)
    out = _measure_job(spark, data_dir, lambda w: series.lag_source_columns(w, cols), lookback=3, fills=fills)
    return out.select(*ROW_KEYS, *[f.out for f in fills])


def lag_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags over one and three rows, gaps filled from the next available lagged value (may read ahead)."""
    return _lag_job(spark, data_dir, "back")


def causal_lag_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags over one and three rows, gaps filled only from the past: safe for live use."""
    return _lag_job(spark, data_dir, "forward")


def rolling_wavelet_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wavelet spectral entropy of the last 16 prompt, early and late correlator values."""
    out = series.run_series(_series_rows(spark, data_dir), series.entropy_compute(), lookback=15)
    return out.select(*ROW_KEYS, *[f"{c}_spectral_entropy" for c in series.ENTROPY_COLUMNS])


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 56 rolling, difference and lag features of seven signal columns."""
    rows = series.with_signal_metrics(_series_rows(spark, data_dir))
    fills = series.lag_fills(series.TEMPORAL_COLUMNS, "back", by_step=True)
    out = series.run_series(rows, series.temporal_compute(), fills=fills)
    # Metrics that need no series are computed afterwards, so that only the rows of the series are dealt.
    out = series.with_signal_metrics(out.drop(*signal.SIGNAL_METRICS))
    names = [c for c in epochs.CHANNEL_FEATURES if c in out.columns and ("_roll" in c or "_diff" in c or "_lag" in c)]
    return out.select(*ROW_KEYS, *names)


def channel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 97 derived channel-row features with the epoch's cross-channel statistics."""
    return epochs.channel_features(_timed_rows(spark, data_dir))


def channel_idle_spells(spark: SparkSession, data_dir: str, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Runs of consecutive inactive rows (PC not above 0) per channel series.

    Rows get their exact series position and a running count of inactive
    rows from :func:`ordered_positions`; within a spell the difference of the
    two is constant, which identifies the spell without a whole-series sort.
    """
    rows = _series_rows(spark, data_dir)
    inactive = ~F.coalesce(F.col("PC") > 0, F.lit(False))
    pos = ordered_positions(
        rows.select(*SERIES_KEYS, *SERIES_ORDER, inactive.alias("_inactive")),
        SERIES_KEYS,
        SERIES_ORDER,
        F.floor(F.col("time") / F.lit(chunk_ms)),
        counters=[("_n_inactive", F.col("_inactive"))],
    )
    spells = pos.where("_inactive").withColumn("_spell", F.col("position") - F.col("_n_inactive"))
    return spells.groupBy("log_id", "channel", "_spell").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count(F.lit(1)).alias("rows")
    ).drop("_spell")


def _epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    return epochs.epoch_label(_timed_rows(spark, data_dir))


def temporal_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training epochs ranked in time (then log) and cut into 20 equal-width blocks of rank."""
    return folds.temporal_blocks(_epochs(spark, data_dir).select("log_id", "time"))


def stratified_group_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 time blocks dealt into 5 class-balanced validation folds, whole blocks only."""
    labels = _epochs(spark, data_dir)
    blocks = folds.temporal_blocks(labels.select("log_id", "time"))
    return folds.stratified_group_folds(blocks, labels)


def purged_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold and epoch: held out, trained on, or purged for look-back into held-out time."""
    labels = _epochs(spark, data_dir)
    ensure_checkpoint_dir(spark)
    # Blocks feed three consumers; cut the lineage once in the shared checkpoint folder.
    blocks = folds.temporal_blocks(labels.select("log_id", "time")).checkpoint()
    return folds.purged_folds(blocks, folds.stratified_group_folds(blocks, labels))
