import random
import re

import pytest
from pyspark.sql import functions as F
from rows import documents, odd_texts, words

from spoofscope.llm.source_mix import document_sizes, mix_documents, mix_plan, source_targets, with_copies


def targets_by_resharing(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """The rule in words: share by weight, cap, share the excess again until nothing is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, free = {}, share * sum(sizes.values()), set(names)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= full
    return target


def test_targets(spark):
    rng = random.Random(8)
    for n in (1, 2, 5, 23):
        sizes = {f"src{i}": rng.choice([0, 3, 50, 1000, 20_000]) + 1 for i in range(n)} | {None: 7}
        df = spark.createDataFrame([(s, w) for s, w in sizes.items()], "source string, size long")
        got = {r.source: r.target for r in source_targets(df).collect()}
        assert got == pytest.approx(targets_by_resharing(sizes))


def test_sources_come_near_their_targets_and_reruns_agree(spark):
    rng = random.Random(9)
    texts = odd_texts(rng)[:11] + [" ".join(words(rng, rng.randint(1, 60))) for _ in range(3000)]
    # One source holds most rows, one has no name.
    df = documents(spark, texts, source=lambda i: None if i % 20 == 0 else "hot" if i % 3 else f"s{i % 7}")
    sizes = document_sizes(df)
    assert {r["size"] for r in sizes.where("id = 0").collect()} == {0}
    runs = []
    for _ in range(2):
        got = with_copies(sizes, mix_plan(sizes), "id", "source").collect()
        assert len(got) == len(texts) and all(0 <= r["_copies"] <= 2 for r in got)
        by = {}
        for r in got:
            taken, target = by.get(r.source, (0, r["_target"]))
            by[r.source] = taken + r["_copies"] * r["size"], target
        assert all(abs(taken - target) <= 30 for taken, target in by.values())
        runs.append(sorted((r.id, r["_copies"]) for r in got))
    assert runs[0] == runs[1]


def test_long_documents_are_passed_over_when_they_do_not_fit(spark):
    rng = random.Random(12)
    # Made-up sizes: a few documents hold most words of their source.
    rows = [(i, f"s{i % 9}", int(rng.paretovariate(0.5)) % 20_000 + 1, 1.0) for i in range(900)]
    sizes = spark.createDataFrame(rows, "id long, source string, size long, weight double")
    got = with_copies(sizes, mix_plan(sizes), "id", "source").collect()
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        missing = own[0]["_target"] - sum(r["_copies"] * r["size"] for r in own)
        # Every document may be taken once more than its certain copies.
        certain = own[0]["_target"] // own[0]["_source_size"]
        left_out = [r["size"] for r in own if r["_copies"] == certain < 2]
        assert abs(missing) <= 0.01 * own[0]["_target"] or all(abs(missing - n) >= abs(missing) for n in left_out)


def test_weighted_documents_are_taken_more_often(spark):
    rng = random.Random(10)
    df = documents(spark, [" ".join(words(rng, 20)) for _ in range(4000)], source=lambda i: "one")
    weight = F.when(F.col("doc_id") % 2 == 0, 3.0).otherwise(1.0)
    sizes = document_sizes(df, weight=weight)
    plan = mix_plan(sizes, weights=(1,), share=0.2)
    got = with_copies(sizes, plan, "id", "source", F.col("weight")).collect()
    even = sum(r["_copies"] for r in got if r.id % 2 == 0)
    odd = sum(r["_copies"] for r in got if r.id % 2)
    assert even + odd == pytest.approx(800, abs=2)
    assert 2.3 < even / odd < 3.9


def test_mixed_documents_keep_their_columns(spark):
    df = documents(spark, odd_texts(random.Random(1)))
    mixed = mix_documents(df)
    assert mixed.columns == df.columns
    total = sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in df.collect())
    assert total < sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in mixed.collect()) < 2.01 * total
    assert mix_documents(documents(spark, [])).count() == 0
