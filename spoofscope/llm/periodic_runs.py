"""Stretches of text that repeat with a period: machine-made loops, boilerplate lists, stuck generators.

A run is a stretch of words that repeats with a smallest period and can't be
extended. They are found by catching squares: the text is cut into blocks of
every power of two. Once such a block is complete, its catcher compares it with
the suffixes of the words appended next, as long as these lie one to two block
lengths behind it. A match reports a square, which is followed in both
directions as far as its period holds, so that all squares of one run merge
into it. Each block size has one active catcher at any word, so a text of n
words takes about n comparisons a size. They run as array operations over
the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in the smallest blocks. Two thirds of a run of MIN_WORDS always hold a complete one.
BLOCK = 8
MIN_WORDS = 24
MIN_REPEATS = 3
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def shared_prefix(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences have in common from their start on."""
    end, done, step = min(len(a), len(b)), 0, 64
    while done < end:
        stop = min(end, done + step)
        differ = a[done:stop] != b[done:stop]
        first = int(differ.argmax())
        if differ[first]:
            return done + first
        done, step = stop, 2 * step
    return end


class Stretches:
    """The longest stretches of a text that keep a period, each followed only once."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.known: dict[int, list[tuple[int, int]]] = {}

    def around(self, at: int, period: int) -> tuple[int, int]:
        """Start and end of the stretch that holds the words ``at`` and ``at + period``, which are equal."""
        # Catchers go from left to right and look at two places, so older stretches don't come up again.
        for start, end in self.known.get(period, [])[-2:]:
            if start <= at and at + period < end:
                return start, end
        w = self.words
        end = at + period + shared_prefix(w[at:], w[at + period :])
        start = at - shared_prefix(w[:at][::-1], w[: at + period][::-1])
        self.known.setdefault(period, []).append((start, end))
        return start, end


def caught(blocks: np.ndarray, size: int, nearest: int) -> Iterator[tuple[int, list[int]]]:
    """Complete blocks that recur ``nearest`` to ``nearest + size - 1`` words on: (start, places of the first two matches).

    ``blocks`` holds a mark of the ``size`` words from each place on.
    """
    later = blocks[nearest:]
    hits = np.flatnonzero(later == np.repeat(blocks[::size], size)[: len(later)])
    block = hits // size
    first = np.flatnonzero(np.diff(block, prepend=-1))
    for at, i in zip(block[first].tolist(), first.tolist()):
        yield at * size, [int(h) + nearest for h, b in zip(hits[i : i + 2], block[i : i + 2]) if b == at]


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``min_words`` words and three periods, by start, then period.

    ``words`` are numbers, equal for equal words; ``min_words`` is at least 24.
    """
    stretches, runs = Stretches(words), {}

    def report(at: int, period: int) -> None:
        start, end = stretches.around(at, period)
        if end - start >= max(min_words, MIN_REPEATS * period):
            # Multiples of a period hold over the same stretch; the smallest one comes first.
            runs.setdefault((start, end - start), period)

    size, marks = BLOCK, words.astype(np.uint64)
    for half in (1, 2, 4):
        marks = joined(marks, half)
    # Periods up to the smallest block's length: its first recurrence is one period on.
    for at, places in caught(marks, size, nearest=1):
        report(at, places[0] - at)
    while MIN_REPEATS * size <= len(words):
        for at, places in caught(marks, size, nearest=size):
            if len(places) == 1:
                report(at, places[0] - at)
                continue
            # The block itself has a shorter period, so it matches at many places. A longer period can only
            # hold where the short one ends, or begins, at the same place in both copies.
            short = places[1] - places[0]
            here, there = stretches.around(at, short), stretches.around(places[0], short)
            for period in {there[0] - here[0], there[1] - here[1]}:
                if period > 0 and np.array_equal(words[at : at + size], words[at + period : at + period + size]):
                    report(at, period)
        marks, size = joined(marks, size), 2 * size
    return sorted((start, length, period) for (start, length), period in runs.items())


def joined(marks: np.ndarray, size: int) -> np.ndarray:
    """Marks of the ``2 * size`` words from each place on, from those of ``size`` words."""
    if len(marks) <= size:
        return marks[:0]
    left, right = marks[:-size], marks[size:]
    mixed = (left ^ (left >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + right
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def split_words(text: str | None) -> tuple[list[bytes], np.ndarray]:
    """The words of a text, separated by ASCII white space, and a number for each, equal for equal words."""
    words = (text or "").encode().split()
    numbers: dict[bytes, int] = {}
    return words, np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The text with only the first period of every run, its words joined by one blank."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return b" ".join(w for w, k in zip(words, keep.tolist()) if k).decode()


def periodic_runs(text: Column) -> Column:
    """``runs`` (start, length, period in words, by start, then period) and the ``collapsed`` text of each text.

    A run has at least 24 words and three periods. The collapsed text keeps the
    first period of each. A null or empty text has no runs and collapses to "".
    """

    @F.pandas_udf(f"runs {RUNS}, collapsed string")
    def analysed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found, collapsed = [], []
            for one in texts:
                words, numbers = split_words(one)
                runs = find_runs(numbers)
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                collapsed.append(without_repeats(words, runs))
            yield pd.DataFrame({"runs": found, "collapsed": collapsed})

    return analysed(text)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: its number of runs, the one that repeats most, and digests of all runs and of the collapsed text.

    Of equally repetitive runs the first is shown, then the one with the smaller
    period; a document without runs has nulls there.
    """
    done = documents.select("doc_id", periodic_runs(F.col("text")).alias("r")).select("doc_id", "r.*")
    # length / period as an exact order: a / b > c / d when a * d > c * b.
    most = F.reduce(
        "runs",
        F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"),
        lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return done.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
