import math
import random
import re
from collections import Counter

import numpy as np
from rows import documents, odd_texts, words

from spoofscope.llm.lexical_search import build_index, packed, search, unpacked

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs, items, k):
    held = {i: Counter(terms(t)) for i, t in docs if i is not None and terms(t)}
    n, total = len(held), sum(c.total() for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    out = set()
    for item, text in items:
        asked = terms(text)
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in asked}
        scored = []
        for i, c in held.items():
            norm = 12 * (75 + 25 * c.total() * n // total)
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + norm)) for t in asked)
            scored += [(-score, i)] if score > 0 else []
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)}
    return out


def test_equals_brute_force(spark):
    rng = random.Random(8)
    vocabulary = words(rng, 300)
    common = [vocabulary[min(299, int(rng.paretovariate(0.6)))] for _ in range(60_000)]
    texts = [" ".join(common[i : i + rng.randint(1, 120)]) for i in range(0, 60_000, 60)]
    # Ids stay unique here; equal texts give equal scores.
    texts += texts[:40] + [t for t in odd_texts(rng) if not isinstance(t, tuple)]
    docs = list(enumerate(texts))
    items = [(i, " ".join(rng.choices(common, k=25))) for i in range(12)]
    items += [(50, ""), (51, None), (52, "unheard-of"), (53, "É éa 漢字 SAME same"), (54, vocabulary[0])]
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, score int")
    # Many small shards and blocks give pruning something to do.
    index = build_index(documents(spark, texts), shard_words=9000, block=8)
    got = search(index, asked, "item_id", k=5)
    assert {tuple(r) for r in got.collect()} == brute_force(docs, items, 5)


def test_rows_without_an_id_and_empty_tables(spark):
    df = documents(spark, [(None, "red fish"), (4, "red fish"), (5, "blue")])
    asked = spark.createDataFrame([("a", "fish"), ("a", "fish"), (None, "fish")], "item string, text string")
    got = search(build_index(df), asked, "item").collect()
    assert sorted((r.query or "", r.rank, r.id) for r in got) == [("", 1, 4), ("a", 1, 4)]
    assert search(build_index(documents(spark, [])), asked, "item").count() == 0
    assert search(build_index(df), asked.limit(0), "item").count() == 0


def test_blocks_keep_their_postings():
    gaps = np.array([[3, 1], [1, 2], [896, 1], [69_100, 300]])
    blocks = packed(gaps, np.array([0, 2, 3]), np.array([2, 3, 4]))
    assert [b[0] for b in blocks] == [1, 2, 4]
    assert [a.tolist() for a in unpacked(blocks[0], 0)] == [[3, 4], [1, 2]]
    assert [a.tolist() for a in unpacked(blocks[2], 900)] == [[70_000], [300]]
