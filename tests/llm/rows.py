"""Small tables for the operator tests; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import types as T

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        # A column that an operator might use as a name of its own.
        T.StructField("size", T.LongType()),
    ]
)


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(n)]


def sentences(rng: random.Random, n: int, length: int = 9) -> str:
    return " ".join(" ".join(words(rng, length)).capitalize() + "." for _ in range(n))


def documents(spark, texts, source=lambda i: f"s{i % 3}", partitions=4):
    """A documents table with ids 0, 1, ...; a text may be given as (id, text)."""
    rows = []
    for i, t in enumerate(texts):
        doc_id, text = t if isinstance(t, tuple) else (i, t)
        rows.append((doc_id, text, "en", source(i), 1))
    return spark.createDataFrame(rows, DOCUMENTS).repartition(partitions)


def odd_texts(rng: random.Random) -> list:
    """Nulls, empty and very long texts, repeated rows, case and white-space variants, non-ASCII capitals."""
    long_text = sentences(rng, 4000)
    return [
        None, "", "", " \n\t", "Same text here.", "same TEXT here.", "Same text here.", "Same  text here.",
        "Éa", "éa", "ÉA", long_text, long_text, long_text.upper(), (77, "twice"), (77, "twice"), (None, "twice"),
        (None, "no id"), (78, "x"), (78, "y"), "ß ẞ   漢字 🙂", "a" * 50_000,
    ]
