import random
import string
from hashlib import sha256

from pyspark.sql import functions as F
from rows import documents, odd_texts, sentences

import corpus_pipeline

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_token_ids_come_with_the_digest_of_their_text(spark):
    texts = ["Plain words.", "café 漢字 \U0001f642\n", None]
    got = corpus_pipeline.encode_tokens(spark, documents(spark, texts), "").orderBy("doc_id").collect()
    assert [r.decoded_sha256 for r in got] == [sha256((t or "").encode()).hexdigest() for t in texts]
    assert all(len(r.ids) == 4 * r.n_tokens for r in got)


def test_columns_with_the_names_of_results_are_replaced(spark):
    docs = documents(spark, ["one two"]).withColumn("ids", F.lit("x")).withColumn("N_tokens", F.lit(9))
    got = corpus_pipeline.encode_tokens(spark, docs, "").first()
    assert got.n_tokens == 2 and len(got.ids) == 8 and got.lang == "en"


def test_whole_pipeline_on_odd_rows(spark, tmp_path):
    rng = random.Random(3)
    # Made-up texts; toxic ones hold a word of their own.
    texts = [t for t in odd_texts(rng) if not isinstance(t, tuple)]
    texts += [sentences(rng, 6) + (" You vilefool." if i % 3 == 0 else "") for i in range(120)] + [" " * 50_000]
    docs = documents(spark, texts).withColumn("label", F.lit(1)).withColumn("n_chars", F.length("text"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    toxic = [(i, int("vilefool" in (t or "")), 1) for i, t in enumerate(texts)]
    spark.createDataFrame(toxic, "doc_id long, toxic int, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in got}
    assert got and all(len(r.ids) == 4 * r.n_tokens for r in got)
    assert sum("vilefool" in (texts[i] or "") for i in kept) < 10
    seen = {(texts[i] or "").translate(LOWER) for i in kept}
    assert len(seen) == len(kept)
    assert all(r.decoded_sha256 == sha256((texts[r.doc_id] or "").encode()).hexdigest() for r in got)
