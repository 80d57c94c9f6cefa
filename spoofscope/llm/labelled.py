"""Bounded samples of labelled documents, and the rows kept back to measure a model."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model learns labels from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, columns: list[str], max_rows: int, max_chars: int,
    unlabelled_rows: int = 0,
) -> pd.DataFrame:
    """At most ``max_rows`` labelled documents (columns ``columns`` and ``label``) for fitting on the driver.

    Held-out rows and null labels never take part. Rows are picked by a hash of
    the id, so reruns agree; documents of more than ``max_chars`` characters
    aren't used for fitting, which bounds the sample's size in memory. With
    ``unlabelled_rows``, as many further documents come with a null label.
    """

    def first_by_hash(ids: DataFrame, n: int) -> DataFrame:
        return ids.orderBy(F.xxhash64("_picked"), "_picked").limit(n)

    known = labels.where(F.col(label_col).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy(F.col("doc_id").alias("_picked")).agg(F.max(label_col).cast("double").alias("label"))
    picked = first_by_hash(known, max_rows)
    if unlabelled_rows:
        ids = documents.select(F.col("doc_id").alias("_picked")).where("_picked is not null")
        others = first_by_hash(ids.join(labels, F.col("_picked") == labels["doc_id"], "left_anti"), unlabelled_rows)
        picked = picked.unionByName(others.withColumn("label", F.lit(None).cast("double")))
    # Small by construction: max_rows + unlabelled_rows pairs of numbers.
    texts = documents.where(F.length("text") <= max_chars).select(F.col("doc_id").alias("_doc"), *columns)
    rows = texts.join(F.broadcast(picked), F.col("_doc") == F.col("_picked")).select("_picked", *columns, "label")
    return rows.toPandas().sort_values(["_picked", "text"]).drop(columns="_picked").reset_index(drop=True)
