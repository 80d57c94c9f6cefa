import hashlib
import random

import numpy as np
from pyspark.sql import functions as F
from rows import documents, odd_texts

from spoofscope.llm.periodic_runs import find_runs, periodic_runs, run_report


def brute_force(words):
    """Every period tried over the whole text; the smallest one of a stretch counts."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def looping(rng, n, alphabet):
    """Made-up words with some loops, whose own root may be nearly periodic too."""
    words = [rng.randrange(alphabet) for _ in range(n)]
    for _ in range(rng.randint(0, 3) if n > 30 else 0):
        start, period = rng.randrange(n), rng.randint(1, n // 4)
        if rng.random() < 0.5:
            words[start : start + period] = [i % rng.randint(1, 3) for i in range(len(words[start : start + period]))]
            words[min(n - 1, start + rng.randrange(period))] = 99
        for i in range(start + period, min(n, start + rng.randint(3, 6) * period)):
            words[i] = words[i - period]
    return words


def test_equals_brute_force():
    rng, runs = random.Random(5), 0
    for _ in range(1500):
        words = looping(rng, rng.randint(0, 250), rng.choice([1, 2, 3, 40]))
        expected = brute_force(words)
        assert find_runs(np.array(words, np.int64)) == expected
        runs += len(expected)
    assert runs > 500


def test_very_long_loops():
    same = np.zeros(300_000, np.int64)
    assert find_runs(same) == [(0, 300_000, 1)]
    mostly_same = np.arange(100_100) % 1001 // 1000
    found = find_runs(mostly_same)
    assert (0, 100_100, 1001) in found and len(found) == 101


def test_collapsed_text_and_report(spark):
    texts = ["a b " * 12 + "end", "x " * 23, "x\n" * 24, "one two three"] + odd_texts(random.Random(2))
    df = documents(spark, texts).withColumn("runs", F.lit(1))
    got = df.select("doc_id", "text", periodic_runs(F.col("text")).alias("r")).collect()
    by_text = {r.text: r.r for r in got}
    assert by_text[texts[0]].collapsed == "a b end"
    assert [tuple(r) for r in by_text[texts[0]].runs] == [(0, 24, 2)]
    assert by_text[texts[1]].runs == [] and by_text[texts[2]].collapsed == "x"
    assert by_text[None].collapsed == "" and by_text[None].runs == []

    report = run_report(df)
    assert report.count() == len(texts)
    looped = report.where("doc_id = 0").first()
    assert (looped.n_runs, looped.start, looped.length, looped.period, looped.exponent_milli) == (1, 0, 24, 2, 12_000)
    assert looped.runs_sha256 == hashlib.sha256(b"0,24,2\n").hexdigest()
    assert looped.collapsed_sha256 == hashlib.sha256(b"a b end").hexdigest()
    plain = report.where("doc_id = 3").first()
    assert (plain.n_runs, plain.start, plain.exponent_milli, plain.runs_sha256) == (0, None, None, hashlib.sha256().hexdigest())
    assert run_report(documents(spark, [])).count() == 0


def test_most_repetitive_run_wins_and_ties_go_to_the_first(spark):
    def first_run(*loops):
        return run_report(documents(spark, [" - ".join(loops)])).first()

    twelve, thirteen = "a b " * 12, "c d " * 13
    assert first_run(twelve, thirteen).start == 25
    assert first_run(twelve, twelve.replace("a", "e")).start == 0
