import math

import numpy as np
from pyspark.sql import functions as F

from spoofscope.llm.vector_search import top_matches

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, every, k):
    vectors = {i: [math.floor(256 * float(x)) for x in v] for i, v in rows}
    out = set()
    for q, a in vectors.items():
        if q % every == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors.items() if i != q)
            out |= {(q, n, i, -s) for n, (s, i) in enumerate(scored[:k], 1)}
    return out


def test_equals_brute_force_with_ties_and_many_blocks(spark):
    rng = np.random.default_rng(3)
    # Few distinct values give many equal scores.
    rows = [(i, (rng.integers(-3, 4, 6) / 4).astype("float32").tolist()) for i in range(400)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (None, [1.0] * 6), (904, [])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows + odd + rows[:5]], SCHEMA)
    for components in (6 * 37, 60_000):
        got = top_matches(df, F.col("id") % 10 == 0, block_components=components, query_rows=11)
        assert {tuple(r) for r in got.collect()} == brute_force(rows, 10, 5)


def test_early_stop_keeps_the_top(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.standard_normal(16) * (10 if i % 97 == 0 else 0.1)).astype("float32").tolist()) for i in range(1500)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    got = top_matches(df, F.col("id") % 50 == 0)
    assert {tuple(r) for r in got.collect()} == brute_force(rows, 50, 5)


def test_fewer_candidates_than_asked_for_and_empty_table(spark):
    two = spark.createDataFrame([(0, [1.0, 2.0], "x"), (1, [0.5, -1.0], "x"), (2, [1.0], "x")], SCHEMA)
    assert [tuple(r) for r in top_matches(two, F.col("id") == 0).collect()] == [(0, 1, 1, 256 * 128 - 512 * 256)]
    assert top_matches(two.limit(0), F.col("id") == 0).count() == 0
