"""Writers: verdict CSV files and Parquet feature tables. A folder that exists is an error, never replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` to the new folder ``path`` as Parquet (no index column, schema kept)."""
    df.write.parquet(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, for results with several uses."""
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_verdict_csv(verdicts: DataFrame, path: str, job_keys=("run_id", "log_id")) -> None:
    """One headed CSV per job under ``path/<key>=<value>/...`` with columns time,Spoofed,Confidence.

    Rows of a job are brought together by a shuffle on the job keys and sorted
    by time inside the file, so every job folder holds exactly one file.
    """
    cols = [*job_keys, "time", "Spoofed", "Confidence"]
    (
        verdicts.select(*cols)
        .repartition(*[F.col(k) for k in job_keys])
        .sortWithinPartitions(*job_keys, F.col("time").asc_nulls_first())
        .write.partitionBy(*job_keys)
        .option("header", True)
        .csv(path)
    )


def read_verdict_csv(spark, path: str) -> DataFrame:
    """Read verdict CSV files written by :func:`write_verdict_csv` back, with typed columns."""
    return spark.read.option("header", True).schema(
        "time bigint, Spoofed int, Confidence double, run_id bigint, log_id string"
    ).csv(path)
