"""Quality and toxicity models: held-out accuracy on invented texts, and odd rows."""

import random

from pyspark.sql import functions as F
from rows import documents, odd_texts, sentences, words

from spoofscope.llm.labelled import held_out
from spoofscope.llm.quality import quality_scorer
from spoofscope.llm.toxicity import train_toxicity


def labels(spark, rows, name):
    return spark.createDataFrame(rows, f"doc_id long, {name} int")


def accuracy(scored, truth, at):
    tested = [r for r in scored if r.doc_id in truth and r.held_out]
    assert len(tested) > 50
    return sum((r.s >= at) == truth[r.doc_id] for r in tested) / len(tested)


def test_toxicity_is_learnt_from_documents_and_located(spark):
    rng = random.Random(15)
    # Stand-ins for insults.
    insults = ["grumblefink", "grumblefinks", "snarkwort", "blatherskite"]
    texts, truth = [], {}
    for i in range(900):
        parts = [sentences(rng, 1) for _ in range(rng.randint(1, 12))]
        truth[i] = i % 4 == 0
        if truth[i]:
            at = rng.randrange(len(parts))
            parts[at] = f"You {rng.choice(insults)} {rng.choice(insults)} there."
        texts.append(" ".join(parts))
    df = documents(spark, texts + [(1000 + i, t[1] if isinstance(t, tuple) else t) for i, t in enumerate(odd_texts(rng))])
    model = train_toxicity(df, labels(spark, [(i, int(y)) for i, y in truth.items()] + [(5000, 1), (1, None)], "toxic"))
    got = df.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("t"))
    got = got.select("*", F.col("t.score").alias("s")).collect()
    assert len(got) == len(texts) + len(odd_texts(rng))
    assert accuracy(got, truth, 0.3) > 0.97
    assert all(0 <= r.s <= 1 for r in got) and all(r.s == 0 for r in got if not r.text)
    spans = [(r, s, e) for r in got if truth.get(r.doc_id) for s, e in zip(r.t.starts, r.t.ends)]
    assert sum("there." in r.text[s:e] for r, s, e in spans) > 0.95 * len(spans) > 180


def test_quality_views_agree_on_held_out_documents(spark):
    rng = random.Random(16)
    texts, truth = [], {}
    for i in range(900):
        good = i % 3 > 0
        w = words(rng, rng.randint(20, 80))
        texts.append(sentences(rng, rng.randint(3, 9)) if good else " ".join(x.upper() + "!!" for x in w))
        if i % 2 == 0:
            truth[i] = good
    df = documents(spark, texts + [(1000 + i, t[1] if isinstance(t, tuple) else t) for i, t in enumerate(odd_texts(rng))],
                   source=lambda i: None if i % 5 == 0 else f"s{i % 3}")
    score = quality_scorer(df, labels(spark, [(i, int(y)) for i, y in truth.items()], "quality"))
    got = df.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), F.col("source"), F.col("lang")).alias("q"))
    got = got.select("*", F.col("q.score").alias("s")).collect()
    assert accuracy(got, truth, 0.5) > 0.97
    assert all(0 <= x <= 1 for r in got for x in r.q)


def test_without_labels_nothing_is_told_apart(spark):
    df, none = documents(spark, ["Some text.", None]), [spark.createDataFrame([], f"doc_id long, {n} int") for n in ("toxic", "quality")]
    assert {r[0] for r in df.select(train_toxicity(df, none[0]).score(F.col("text"))["score"]).collect()} == {0.0}
    score = quality_scorer(df, none[1])(F.col("text"), F.col("source"), F.col("lang"))
    assert {r[0] for r in df.select(score["score"]).collect()} == {0.5}
    assert documents(spark, []).select(score).count() == 0
