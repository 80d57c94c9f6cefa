"""The operators applied to the tables of a corpus folder, each to the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoofscope.llm import (
    byte_bpe, chat_format, html_text, lexical_search, near_dedup, quality, source_mix, substring_dedup, vector_search,
)
from spoofscope.llm.exact_dedup import duplicate_groups
from spoofscope.llm.labelled import held_out
from spoofscope.llm.storage import corpus_table
from spoofscope.llm.toxicity import train_toxicity

#: Scores from here on are reported as toxic.
TOXIC_FROM = 0.3
QUERY_EVERY = 50


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of one another, and which copy stays (the one with the largest id)."""
    groups = duplicate_groups(corpus_table(spark, data_dir, "documents"), keep="largest")
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors most similar to every fiftieth one."""
    found = vector_search.top_matches(corpus_table(spark, data_dir, "embeddings"), F.col("id") % QUERY_EVERY == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier document, or an earlier place, already has."""
    return substring_dedup.remove_repeated_passages(corpus_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as training text from the view of each participant."""
    return chat_format.rotate_perspectives(corpus_table(spark, data_dir, "conversations")).withColumnRenamed(
        "conversation", "conv_id"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document."""
    sizes = source_mix.document_sizes(corpus_table(spark, data_dir, "documents"))
    mixed = source_mix.with_copies(sizes, source_mix.mix_plan(sizes), "id", "source")
    return mixed.select(
        F.col("id").alias("doc_id"),
        "size",
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        (F.col("_copies") * F.col("size")).alias("taken"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = corpus_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", html_text.extract_text(pages).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    groups = near_dedup.near_duplicate_groups(corpus_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    bpe = byte_bpe.ByteBpe(spark)
    coded = corpus_table(spark, data_dir, "documents").select("doc_id", bpe.round_trip(F.col("text")).alias("c"))
    return coded.select(
        "doc_id",
        byte_bpe.token_count(F.col("c.ids")).alias("n_tokens"),
        F.sha2("c.ids", 256).alias("ids_sha256"),
        F.sha2("c.decoded", 256).alias("decoded_sha256"),
    )


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is of good quality, from its content and its page metadata."""
    documents = corpus_table(spark, data_dir, "documents")
    score = quality.quality_scorer(documents, corpus_table(spark, data_dir, "labels"))
    scored = documents.select("doc_id", score(F.col("text"), F.col("source"), F.col("lang")).alias("q"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "q.*", (F.col("q.score") >= 0.5).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document and the sentences that cause it."""
    documents = corpus_table(spark, data_dir, "documents")
    model = train_toxicity(documents, corpus_table(spark, data_dir, "labels"))
    scored = documents.select("doc_id", model.score(F.col("text")).alias("t"))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("t.score").alias("score"),
        (F.col("t.score") >= TOXIC_FROM).cast("int").alias("predicted"),
        F.arrays_zip(F.col("t.starts").alias("start"), F.col("t.ends").alias("end")).alias("offending"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item, to look for leaked test data."""
    index = lexical_search.build_index(corpus_table(spark, data_dir, "documents"))
    found = lexical_search.search(index, corpus_table(spark, data_dir, "benchmark"), "item_id")
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
