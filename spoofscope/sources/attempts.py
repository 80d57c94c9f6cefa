"""Results written once, each attempt in a folder of its own.

A marker, written last, makes an attempt count. One that was cut off is passed
over and never removed or replaced, so a restart can't destroy what an earlier
run, or another job, left under the same path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from spoofscope.sources.bundle import COMPLETE, file_system, mark_complete


def new_attempt(path: str) -> str:
    """A fresh folder name below ``path``."""
    return f"{path}/{uuid.uuid4().hex}"


def complete_attempts(spark: SparkSession, pattern: str) -> list[str]:
    """One complete attempt for each folder that matches ``pattern``."""
    fs, marker = file_system(spark, f"{pattern}/*/{COMPLETE}")
    folders = sorted(f.getPath().getParent().toString() for f in fs.globStatus(marker) or [])
    return list({folder.rpartition("/")[0]: folder for folder in folders}.values())


def complete_attempt(spark: SparkSession, path: str) -> str | None:
    return next(iter(complete_attempts(spark, path)), None)


def write_once(df: DataFrame, path: str) -> str:
    """The folder below ``path`` that holds ``df`` as Parquet, written unless a complete one is there."""
    spark = df.sparkSession
    folder = complete_attempt(spark, path)
    if folder is None:
        folder = new_attempt(path)
        df.write.parquet(folder)
        mark_complete(spark, folder)
    return folder
