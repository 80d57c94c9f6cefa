"""Typing and cleaning of raw tracking rows.

* :func:`parse_measures` types ``PRN`` and the twelve text measures.
* :func:`drop_corrupt` keeps rows whose Doppler and pseudorange are numbers.
* :func:`accept_rows` / :func:`quarantine_rows` split rows for the ingest step:
  accepted rows also need a time and a channel.

All of it is a projection and a filter: no shuffle, and the NULL-time check is
pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from spoofscope.functions.parsing import parse_number
from spoofscope.schema import REQUIRED, TEXT_NUMERIC


def parse_measures(raw: DataFrame) -> DataFrame:
    """One typed row per raw row; junk text in a numeric field becomes NULL.

    Columns other than the numeric text fields pass through unchanged, in
    their original order. Header lines and repeated rows are kept.
    """
    numeric = set(TEXT_NUMERIC)
    cols = [parse_number(c).alias(c) if c in numeric else F.col(c) for c in raw.columns]
    return raw.select(*cols)


def valid_required() -> Column:
    """True when Doppler and pseudorange are both numbers (on parsed columns)."""
    return F.col(REQUIRED[0]).isNotNull() & F.col(REQUIRED[1]).isNotNull()


def drop_corrupt(parsed: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Keep parsed rows that have both Doppler and pseudorange.

    Other gaps stay: a NULL CN0, PRN, time or channel does not drop a row.
    With an ``observation`` the number of input and dropped rows is recorded
    when the result is first computed (``observation.get``).
    """
    df = parsed
    if observation is not None:
        df = df.observe(
            observation,
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~valid_required()).alias("dropped_rows"),
        )
    return df.where(valid_required())


def surviving_rows(raw: DataFrame, need_channel: bool = False) -> DataFrame:
    """Parsed rows that survive cleaning and carry a time (and channel if asked)."""
    df = drop_corrupt(parse_measures(raw)).where(F.col("time").isNotNull())
    if need_channel:
        df = df.where(F.col("channel").isNotNull())
    return df


def rejection_reason() -> Column:
    """Why a parsed row is rejected by ingest, NULL when it is accepted."""
    return (
        F.when(F.col("time").isNull(), F.lit("missing_time"))
        .when(F.col("channel").isNull(), F.lit("missing_channel"))
        .when(F.col("Carrier_Doppler_hz").isNull(), F.lit("bad_doppler"))
        .when(F.col("Pseudorange_m").isNull(), F.lit("bad_pseudorange"))
    )


def accept_rows(parsed: DataFrame) -> DataFrame:
    """Parsed rows accepted by ingest: time, channel, Doppler and pseudorange present."""
    return parsed.where(rejection_reason().isNull())


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Raw rows rejected by ingest, with their raw text fields and a reason."""
    typed = {c: parse_number(c) for c in ("Carrier_Doppler_hz", "Pseudorange_m")}
    reason = (
        F.when(F.col("time").isNull(), F.lit("missing_time"))
        .when(F.col("channel").isNull(), F.lit("missing_channel"))
        .when(typed["Carrier_Doppler_hz"].isNull(), F.lit("bad_doppler"))
        .when(typed["Pseudorange_m"].isNull(), F.lit("bad_pseudorange"))
    )
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())
