"""From raw documents to token ids: the stages of the training corpus, in order.

Each stage takes ``(spark, docs, data_dir)``. All but the last return documents
with the columns they got; :func:`run` stores each result and hands it on.

A null text counts as an empty one, which is harmless, a copy of other empty
texts, and encoded to no ids. Of equal texts the one with the largest id stays.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoofscope.llm import byte_bpe, exact_dedup, near_dedup, source_mix
from spoofscope.llm.queries import TOXIC_FROM
from spoofscope.llm.storage import corpus_table, stored
from spoofscope.llm.toxicity import train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score as harmless; the model is learnt from the labelled ones among them."""
    model = train_toxicity(docs, corpus_table(spark, data_dir, "labels"))
    return docs.where(model.score(F.col("text"))["score"] < TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, the one with the largest id."""
    return exact_dedup.drop_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them."""
    return source_mix.mix_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids (packed, four bytes each) and the digest of the text decoded from them.

    The new columns replace ``text`` and ``n_chars``, and columns of ``docs``
    that have their names.
    """
    bpe = byte_bpe.ByteBpe(spark)
    rest = [c for c in docs.columns if c.lower() not in ("text", "n_chars", "ids", "n_tokens", "decoded_sha256")]
    coded = docs.select(*rest, bpe.round_trip(F.col("text")).alias("_coded"))
    ids = F.col("_coded.ids")
    return coded.select(
        *rest, ids.alias("ids"), byte_bpe.token_count(ids).alias("n_tokens"), F.sha2("_coded.decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the table ``documents``; the result is stored in the shared folder."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
