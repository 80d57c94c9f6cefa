"""Ingest jobs: typed acceptance with quarantine, and the keyed tracking store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoofscope.operators import cleaning, store
from spoofscope.schema import TYPED_COLUMNS
from spoofscope.session import shared_dir
from spoofscope.sources import sinks
from spoofscope.sources.tables import tracking_log


def ingest_rows(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write accepted typed rows, quarantined raw rows with a reason and per-log counts under ``out_dir``.

    Returns the accepted rows as stored.
    """
    spark = raw.sparkSession
    parsed = cleaning.parse_measures(raw)
    sinks.write_parquet(cleaning.accept_rows(parsed).select(*TYPED_COLUMNS), f"{out_dir}/accepted")
    sinks.write_parquet(cleaning.quarantine_rows(raw), f"{out_dir}/quarantine")
    report = parsed.groupBy("log_id").agg(
        F.count_if(cleaning.rejection_reason().isNull()).alias("accepted"),
        F.count_if(cleaning.rejection_reason().isNotNull()).alias("rejected"),
    )
    sinks.write_parquet(report, f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/accepted")


def ingest_tracking_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read raw tracking rows with the declared text schema, type them, accept or quarantine each row.

    Accepted rows (time, channel, Doppler and pseudorange present) are stored
    as a typed table; rejected rows keep their raw fields and a reason; the
    accepted and rejected counts per log are stored beside them.
    """
    out = out_dir or shared_dir(spark, "ingest", unique=True)
    return ingest_rows(tracking_log(spark, data_dir), out)


def upsert_tracking_store(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge accepted tracking rows into the keyed store; later arrivals replace earlier ones.

    ``store_dir`` may hold earlier merges. Merging the same input again changes nothing.
    """
    path = store_dir or shared_dir(spark, "tracking_store", unique=True)
    store.merge_into_store(path, store.accepted_with_text(tracking_log(spark, data_dir)))
    return store.read_store(spark, path)


def compact_tracking_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Rewrite the store so that each key is stored once, since every read otherwise sifts all batches ever merged."""
    return store.compact_store(spark, store_dir)
