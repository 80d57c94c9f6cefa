"""Epoch-level operators: one row per (log, time).

An epoch is all channels of one receiver log at one ``time``. A single
spoofing transmitter makes the channels of an epoch look alike (similar signal
strength, consistent Doppler), so spreads across channels are strong features.

* :func:`cross_channel_stats` - the 25 per-epoch consistency statistics
* :func:`attach_epoch_stats` - the same statistics on every channel row
* :func:`epoch_rollup` - mean, deviation, maximum and minimum per measure
* :func:`epoch_label` - an epoch is spoofed if any of its rows is
* :func:`epoch_features` - the full per-epoch feature table for the model

Every aggregate is a single ``groupBy`` on (``log_id``, ``time``) with partial
aggregation before the shuffle; epochs have a handful of rows, so the keys are
fine-grained and never skewed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spoofscope.functions import signal
from spoofscope.operators import series
from spoofscope.operators.ordered import DEFAULT_CHUNK_MS, chunked_windows
from spoofscope.schema import EPOCH_KEYS, ROLLUP_MEASURES, SERIES_KEYS, SERIES_ORDER

# (column, statistic) of the cross-channel table, in output order.
CROSS_CHANNEL_SPEC = (
    ("is_active", "sum"),
    ("CN0", "std"),
    ("CN0", "mean"),
    ("CN0", "max"),
    ("CN0", "min"),
    ("CN0", "range"),
    ("Carrier_Doppler_hz", "std"),
    ("Carrier_Doppler_hz", "mean"),
    ("Carrier_Doppler_hz", "range"),
    ("delta_metric", "max"),
    ("delta_metric", "std"),
    ("delta_metric", "mean"),
    ("ratio_metric", "max"),
    ("ratio_metric", "std"),
    ("qsqm", "max"),
    ("qsqm", "mean"),
    ("tow_rx_diff", "std"),
    ("tow_rx_diff", "mean"),
    ("pc_residual", "std"),
    ("pc_residual", "mean"),
    ("doppler_pseudo_residual", "std"),
    ("doppler_pseudo_residual", "mean"),
    ("doppler_pseudo_residual", "range"),
    ("PC", "max"),
    ("PC", "sum"),
)

CROSS_CHANNEL_COLUMNS = tuple(f"{c}_{s}" for c, s in CROSS_CHANNEL_SPEC)

ROLLUP_STATS = ("mean", "std", "max", "min")

# The part of a log that a row was dealt to for its series features, and the keys of an epoch with it.
CHUNK = "_part_of_log"
DEALT_KEYS = ("log_id", CHUNK, "time")


def _stat(column: str, stat: str, w: WindowSpec | None = None) -> Column:
    """Statistic ``stat`` of ``column`` over the epoch: a grouped aggregate, or a window one over ``w``."""
    c = F.col(column)

    def agg(e: Column) -> Column:
        return e if w is None else e.over(w)

    if column == "is_active" and stat == "sum":
        # A sum of 0/1 rather than count_if, so it also works as a window aggregate.
        return agg(F.sum(F.when(c == 1, F.lit(1)).otherwise(F.lit(0)))).cast("long")
    if column == "doppler_pseudo_residual" and stat == "range":
        # The residual's "range" is its mean absolute value across channels.
        return agg(F.avg(F.abs(c)))
    if column == "PC" and stat == "sum":
        return F.coalesce(agg(F.sum(c)), F.lit(0.0))
    if stat == "range":
        return agg(F.max(c)) - agg(F.min(c))
    return agg({"std": F.stddev_samp, "mean": F.avg, "max": F.max, "min": F.min, "sum": F.sum}[stat](c))


def cross_channel_aggs() -> list[Column]:
    return [_stat(c, s).alias(f"{c}_{s}") for c, s in CROSS_CHANNEL_SPEC]


def _residual_only(df: DataFrame, w) -> DataFrame:
    rng, dop = F.col("Pseudorange_m"), F.col("Carrier_Doppler_hz")
    rate = F.coalesce(rng - F.lag(rng, 1).over(w), F.lit(0.0))
    return df.select("*", (rate + dop * F.lit(series.DOPPLER_TO_RANGE)).alias("doppler_pseudo_residual"))


def with_consistency_residual(rows: DataFrame, chunk_ms: int | None = DEFAULT_CHUNK_MS) -> DataFrame:
    """Rows plus ``doppler_pseudo_residual`` (NULL on rows without a channel), dealt by :data:`DEALT_KEYS`."""
    return chunked_windows(rows, SERIES_KEYS, SERIES_ORDER, _residual_only, lookback=1, chunk_ms=chunk_ms, chunk=CHUNK)


def cross_channel_stats(rows: DataFrame, chunk_ms: int | None = DEFAULT_CHUNK_MS) -> DataFrame:
    """The 25 cross-channel statistics per (log_id, time) of surviving rows with a time."""
    enriched = series.with_signal_metrics(with_consistency_residual(rows, chunk_ms))
    return enriched.groupBy(*DEALT_KEYS).agg(*cross_channel_aggs()).drop(CHUNK)


def attach_epoch_stats(rows: DataFrame, keep: Sequence[str] = ("log_id", "channel", "time", "ingest_ts"),
                       chunk_ms: int | None = DEFAULT_CHUNK_MS) -> DataFrame:
    """Every row with the statistics of its epoch, computed over a window on the epoch.

    A window partitioned by (log_id, time) gives the same values as a join
    with the aggregate, with one shuffle and no join.
    """
    enriched = series.with_signal_metrics(with_consistency_residual(rows, chunk_ms))
    w = Window.partitionBy(*DEALT_KEYS)
    return enriched.select(*keep, *[_stat(c, s, w).alias(f"{c}_{s}") for c, s in CROSS_CHANNEL_SPEC])


def epoch_disagreement(rows: DataFrame) -> DataFrame:
    """How far the satellites of a receiver disagree at each epoch."""
    return rows.groupBy(*EPOCH_KEYS).agg(
        F.count_if(F.col("PC") > 0).alias("active_channels"),
        F.stddev_samp("CN0").alias("CN0_std"),
        (F.max("CN0") - F.min("CN0")).alias("CN0_range"),
        (F.max("Carrier_Doppler_hz") - F.min("Carrier_Doppler_hz")).alias("Carrier_Doppler_hz_range"),
    )


def rollup_aggs(columns: Sequence[str]) -> list[Column]:
    """``{c}_mean, _std, _max, _min`` per column, NULL results as 0."""
    out = []
    for c in columns:
        for name, fn in (("mean", F.avg), ("std", F.stddev_samp), ("max", F.max), ("min", F.min)):
            out.append(F.coalesce(fn(F.col(c)).cast("double"), F.lit(0.0)).alias(f"{c}_{name}"))
    return out


def epoch_rollup(rows: DataFrame, columns: Sequence[str] = ROLLUP_MEASURES) -> DataFrame:
    """One row per (log_id, time) with the four statistics of each measure, gaps as 0."""
    return rows.groupBy(*EPOCH_KEYS).agg(*rollup_aggs(columns))


def label_agg(label: str = "spoofed") -> Column:
    return F.coalesce(F.max(label), F.lit(0)).cast("int").alias(label)


def epoch_label(rows: DataFrame, label: str = "spoofed") -> DataFrame:
    """Largest non-NULL label among the epoch's rows, 0 when all are NULL."""
    return rows.groupBy(*EPOCH_KEYS).agg(label_agg(label))


# Channel feature columns rolled up per epoch, in feature-table order.
CHANNEL_FEATURES = (
    *ROLLUP_MEASURES,
    *(f"{c}_spectral_entropy" for c in series.ENTROPY_COLUMNS),
    *signal.SIGNAL_METRICS,
    *series.RESIDUALS,
    *(f"{c}_rollmean{n}" for c in series.TEMPORAL_COLUMNS for n in series.ROLL_SIZES),
    *(f"{c}_rollstd{n}" for c in series.TEMPORAL_COLUMNS for n in series.ROLL_SIZES),
    *(f"{c}_diff{k}" for k in series.DIFF_STEPS for c in series.TEMPORAL_COLUMNS),
    *(f"{c}_lag{k}" for k in series.LAG_STEPS for c in series.TEMPORAL_COLUMNS),
)

DERIVED_CHANNEL_FEATURES = tuple(c for c in CHANNEL_FEATURES if c not in ROLLUP_MEASURES) + CROSS_CHANNEL_COLUMNS


def feature_names() -> list[str]:
    """Names of the epoch feature table's feature columns, in order (428)."""
    names = [f"{c}_{s}" for c in CHANNEL_FEATURES for s in ROLLUP_STATS]
    names += [f"{c}_{s}" for c in CROSS_CHANNEL_COLUMNS for s in ROLLUP_STATS]
    return names


def channel_feature_rows(rows: DataFrame, chunk_ms: int | None = DEFAULT_CHUNK_MS,
                         causal: bool = False) -> DataFrame:
    """Surviving rows plus all bounded series features and filled lags.

    Rows without a channel get no series features (NULL), as they belong to no series.
    Grouping by :data:`DEALT_KEYS` gives the epochs without another shuffle.
    """
    fills = series.lag_fills(series.TEMPORAL_COLUMNS, "forward" if causal else "back", by_step=True)
    out = series.run_series(rows, series.channel_compute, fills=fills, chunk_ms=chunk_ms, chunk=CHUNK)
    # The metrics need no series, so rows without a channel have them too.
    return series.with_signal_metrics(out.drop(*signal.SIGNAL_METRICS))


def channel_features(rows: DataFrame, chunk_ms: int | None = DEFAULT_CHUNK_MS, causal: bool = False) -> DataFrame:
    """All 97 derived channel-row features, cross-channel statistics attached by an epoch window."""
    feats = channel_feature_rows(rows, chunk_ms, causal)
    w = Window.partitionBy(*DEALT_KEYS)
    keep = [c for c in feats.columns if c in ("log_id", "channel", "time", "ingest_ts")]
    derived = [c for c in DERIVED_CHANNEL_FEATURES if c not in CROSS_CHANNEL_COLUMNS]
    return feats.select(*keep, *derived, *[_stat(c, s, w).alias(f"{c}_{s}") for c, s in CROSS_CHANNEL_SPEC])


def further_feature_names(measures: Sequence[str]) -> dict[str, list[str]]:
    """Names of the four epoch features of each further measure, told apart from the 428 where they would clash."""
    taken, out = {n.lower() for n in feature_names()} | {*EPOCH_KEYS, "spoofed"}, {}
    for m in sorted(measures):
        own = [f"{m}_{s}" for s in ROLLUP_STATS]
        while taken & {n.lower() for n in own}:
            own = [f"further_{n}" for n in own]
        taken |= {n.lower() for n in own}
        out[m] = own
    return out


def epoch_features(rows: DataFrame, label: str | None = "spoofed", chunk_ms: int | None = DEFAULT_CHUNK_MS,
                   causal: bool = False, further: Mapping[str, str] = {}) -> DataFrame:
    """One feature row per epoch: 428 features, plus the label when ``label`` is given.

    ``further`` names columns of ``rows`` that hold measures beyond the twelve
    (column: measure); their roll-ups become features as well.

    The cross-channel statistics are constant within an epoch, so their
    roll-up is computed inside the same aggregate: mean, maximum and minimum
    equal the statistic and the deviation is 0.
    """
    feats = channel_feature_rows(rows, chunk_ms, causal)
    aggs = rollup_aggs(CHANNEL_FEATURES)
    for c, s in CROSS_CHANNEL_SPEC:
        v = F.coalesce(_stat(c, s).cast("double"), F.lit(0.0))
        name = f"{c}_{s}"
        aggs += [v.alias(f"{name}_mean"), F.lit(0.0).alias(f"{name}_std"), v.alias(f"{name}_max"), v.alias(f"{name}_min")]
    names = further_feature_names(list(further.values()))
    for column, measure in sorted(further.items(), key=lambda item: item[1]):
        aggs += [agg.alias(name) for agg, name in zip(rollup_aggs([column]), names[measure])]
    if label is not None and label in feats.columns:
        aggs.append(label_agg(label))
    return feats.groupBy(*DEALT_KEYS).agg(*aggs).drop(CHUNK)
