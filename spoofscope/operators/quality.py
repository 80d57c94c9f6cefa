"""Data-quality reports over raw tracking rows.

Receiver logs arrive dirty: corrupt fields, repeated and re-sent rows, late
arrivals, labels that disagree within an epoch. These reports size each
problem per log so that cleaning rules and live-job lateness can be set from
evidence. All are aggregations with map-side partial aggregation, so a log
holding a large share of rows does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoofscope.functions.parsing import is_number
from spoofscope.schema import TEXT_NUMERIC

ALLOWED_LATENESS_S = 600.0


def corrupt_flag():
    """True for a raw row whose Doppler or pseudorange text is not a number."""
    return ~(is_number("Carrier_Doppler_hz") & is_number("Pseudorange_m"))


def corrupt_row_report(raw: DataFrame) -> DataFrame:
    """Per log: all rows, rows cleaning drops, rows kept and the dropped share."""
    return (
        raw.groupBy("log_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(corrupt_flag()).alias("dropped_rows"))
        .select(
            "log_id",
            "rows",
            "dropped_rows",
            (F.col("rows") - F.col("dropped_rows")).alias("kept_rows"),
            (F.col("dropped_rows") / F.col("rows")).alias("dropped_share"),
        )
    )


def distinct_epochs(raw: DataFrame) -> DataFrame:
    """Every (log_id, time) of the uncleaned log, NULL time once, with first-seen time and row count."""
    return raw.groupBy("log_id", "time").agg(
        F.min("ingest_ts").alias("first_ingest_ts"), F.count(F.lit(1)).alias("rows")
    )


def duplicate_key_report(raw: DataFrame) -> DataFrame:
    """Keys (log_id, channel, time) holding two or more rows; exact repeats versus conflicting versions."""
    version_fields = [*TEXT_NUMERIC, "spoofed"]
    version = F.struct(*[F.col(c) for c in version_fields])
    keyed = raw.where(F.col("time").isNotNull() & F.col("channel").isNotNull())
    # Count rows per (key, version) first: repeats collapse map-side, then versions per key.
    per_version = keyed.groupBy("log_id", "channel", "time", version.alias("_v")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("ingest_ts").alias("_first"), F.max("ingest_ts").alias("_last")
    )
    return (
        per_version.groupBy("log_id", "channel", "time")
        .agg(
            F.sum("_n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("_first").alias("first_ingest_ts"),
            F.max("_last").alias("last_ingest_ts"),
        )
        .where(F.col("n_rows") >= 2)
        .select(
            "log_id",
            "channel",
            "time",
            F.col("n_rows").cast("long"),
            F.col("n_versions").cast("long"),
            (F.col("n_versions") > 1).alias("conflicting"),
            "first_ingest_ts",
            "last_ingest_ts",
        )
    )


def delay_seconds():
    """Seconds from a row's epoch (ms since 1970 UTC) to its arrival."""
    return (F.unix_micros("ingest_ts") - F.col("time") * F.lit(1000)).cast("double") / F.lit(1e6)


def late_row_report(raw: DataFrame, allowed_lateness_s: float = ALLOWED_LATENESS_S) -> DataFrame:
    """Per log: rows with a time, rows later than the allowed lateness, the worst delay and the late share."""
    rows = raw.where(F.col("time").isNotNull()).select("log_id", delay_seconds().alias("_delay"))
    return (
        rows.groupBy("log_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_delay") > allowed_lateness_s).alias("late_rows"),
            F.max("_delay").alias("max_delay_s"),
        )
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))
    )


def label_conflicts(raw: DataFrame) -> DataFrame:
    """Training epochs whose rows carry both labels (before any other cleaning)."""
    return (
        raw.where(F.col("time").isNotNull() & F.col("spoofed").isNotNull())
        .groupBy("log_id", "time")
        .agg(F.count_if(F.col("spoofed") == 1).alias("spoofed_rows"), F.count_if(F.col("spoofed") == 0).alias("authentic_rows"))
        .where((F.col("spoofed_rows") > 0) & (F.col("authentic_rows") > 0))
    )


def log_quality_summary(raw: DataFrame) -> DataFrame:
    """One overview row per log: rows, epochs, channels, dropped rows, time span, attacked epochs."""
    bad = corrupt_flag()
    per_epoch = raw.groupBy("log_id", "time").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(bad).alias("_dropped"),
        F.max(F.when(~bad, F.col("spoofed"))).alias("_label"),
    )
    per_log = per_epoch.groupBy("log_id").agg(
        F.sum("_rows").alias("rows"),
        F.count("time").alias("epochs"),
        F.sum("_dropped").alias("dropped_rows"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count_if(F.col("time").isNotNull() & (F.col("_label") == 1)).alias("spoofed_epochs"),
    )
    channels = (
        raw.where(F.col("channel").isNotNull())
        .groupBy("log_id", "channel")
        .agg(F.lit(1).alias("_one"))
        .groupBy("log_id")
        .agg(F.count(F.lit(1)).alias("channels"))
    )
    return per_log.join(channels, "log_id", "left").select(
        "log_id",
        F.col("rows").cast("long"),
        F.col("epochs").cast("long"),
        F.coalesce(F.col("channels"), F.lit(0)).cast("long").alias("channels"),
        F.col("dropped_rows").cast("long"),
        "first_time",
        "last_time",
        F.col("spoofed_epochs").cast("long"),
    )


def approx_cn0_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per (log_id, channel): row count and approximate 5th, 50th and 95th percentile of CN0.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1 / accuracy), so a huge channel never has to be sorted in one task.
    """
    q = F.percentile_approx("CN0", [0.05, 0.5, 0.95], accuracy)
    return (
        rows.where(F.col("channel").isNotNull() & F.col("CN0").isNotNull())
        .groupBy("log_id", "channel")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("log_id", "channel", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))
    )


def approx_epochs_per_log(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per log with a time: exact row count and a HyperLogLog estimate of distinct epochs."""
    return (
        raw.groupBy("log_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("time").alias("_timed"),
            F.approx_count_distinct("time", rsd).alias("epochs_estimate"),
        )
        .where(F.col("_timed") > 0)
        .select("log_id", "rows", F.col("epochs_estimate").cast("long"))
    )
