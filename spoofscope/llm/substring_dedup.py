"""Repeated passages removed by sliding spans of sentences.

Long sentences are cut into parts at words that only their neighbours determine,
so a passage has the same parts whatever surrounds it. Every run of consecutive
parts that is long enough to be more than a stock phrase is hashed. A global
join finds the runs that occur more than once, and all parts covered by any
occurrence but the first are cut out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoofscope.llm.storage import stored

#: A span has at least so many parts of sentences and so many words.
SPAN_SENTENCES = 3
SPAN_WORDS = 25
#: Spans handed on at a time.
SPAN_ROWS = 100_000
#: No part has more words. A repeated passage of SPAN_WORDS + 3 * PART_WORDS - 2 = 50 words thus holds a whole span
#: wherever it starts and ends; at an end within a sentence, at most PART_WORDS of its words stay.
PART_WORDS = 9
#: Sentences end with a word that ends in one of these marks, or at a line end.
MARKS = [ord(mark) for mark in ".!?"]
WORD = re.compile(r"\S+\s*")
#: White space by code point; the last entry stands for all higher ones, which have none.
BLANK = np.array([chr(point).isspace() for point in range(0x3002)])
#: Odd base of the polynomials that hash words and spans, its inverse modulo 2**64, and an odd factor that spreads bits.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPREAD = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=16)
def _powers(bits: int) -> np.ndarray:
    """The first ``2**bits`` powers of ``BASE`` and of ``INVERSE``."""
    factors = np.full((2, 1 << bits), [[BASE], [INVERSE]], np.uint64)
    factors[:, 0] = 1
    return np.cumprod(factors, axis=1)


def _slice_hashes(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every slice ``values[first:end]``, wherever it lies."""
    rising, falling = _powers(len(values).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * rising[: len(values)], out=sums[1:])
    hashes = (sums[end] - sums[first]) * falling[first]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * SPREAD
    return hashes ^ (hashes >> np.uint64(32))


def _parts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the word numbers at which parts begin or end."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    filled = np.zeros(len(points) + 2, bool)
    filled[1:-1] = ~BLANK[np.minimum(points, len(BLANK) - 1)]
    first, end = np.flatnonzero(filled[1:] != filled[:-1]).reshape(-1, 2).T
    hashes = _slice_hashes(points.astype(np.uint64) + np.uint64(1), first, end)
    ends = np.zeros(len(hashes) + 1, bool)
    last = points[end - 1]
    ends[1:] = (last == MARKS[0]) | (last == MARKS[1]) | (last == MARKS[2])
    ends[np.searchsorted(end, np.flatnonzero(points == ord("\n")), side="right")] = True
    if len(hashes) >= PART_WORDS:
        # Within a sentence, a part ends at the least hash of any PART_WORDS consecutive words.
        sentence = np.cumsum(ends)[:-1]
        whole = np.flatnonzero(sentence[: 1 - PART_WORDS] == sentence[PART_WORDS - 1 :])
        windows = hashes[whole[:, None] + np.arange(PART_WORDS)]
        ends[whole + windows.argmin(axis=1) + 1] = True
    ends[[0, -1]] = True
    return hashes, np.flatnonzero(ends)


def _runs(text: str, min_sentences: int, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and end (word number) of every span, see :func:`spans`."""
    hashes, bounds = _parts(text)
    at = np.arange(len(bounds))
    until = np.maximum(at + min_sentences, np.searchsorted(bounds, bounds + min_words))
    since = np.minimum(at - min_sentences, np.searchsorted(bounds, bounds - min_words, side="right") - 1)
    forward, backward = until < len(bounds), since >= 0
    runs = np.concatenate([at[forward] * len(bounds) + until[forward], since[backward] * len(bounds) + at[backward]])
    runs.sort()
    first, end = np.divmod(runs[np.diff(runs, prepend=-1) > 0], len(bounds))
    first, end = bounds[first], bounds[end]
    return _slice_hashes(hashes, first, end).view(np.int64), first, end


def _word_ends(text: str) -> np.ndarray:
    """Where each word and the white space after it end; 0 for the text's start."""
    return np.array([0, *(word.end() for word in WORD.finditer(text))])


def sentences(text: str) -> list[tuple[int, int]]:
    """``(start, end)`` of the parts of sentences, which together cover the whole text."""
    at = _word_ends(text)[_parts(text)[1]].tolist()
    return list(zip(at, at[1:]))


def spans(text: str, min_sentences: int = SPAN_SENTENCES, min_words: int = SPAN_WORDS) -> list[tuple[int, int, int]]:
    """``(hash, start, end)`` of the shortest spans from each part on, and of those up to each part.

    Both are needed: every part of a repeated passage then lies in a span
    that doesn't reach beyond the passage.
    """
    hashes, first, end = _runs(text, min_sentences, min_words)
    at = _word_ends(text)
    return list(zip(hashes.tolist(), at[first].tolist(), at[end].tolist()))


def _cut(text: str, repeated: np.ndarray, min_sentences: int, min_words: int) -> tuple[str | None, int]:
    """``text`` without spans in ``repeated`` or seen before in it (None: unchanged), and the number of these spans."""
    hashes, first, end = _runs(text, min_sentences, min_words)
    again = np.ones(len(hashes), bool)
    again[np.unique(hashes, return_index=True)[1]] = False
    again |= np.isin(hashes, repeated)
    if not again.any():
        return None, 0
    ends = _word_ends(text)
    kept, at = [], 0
    for start, stop in zip(ends[first[again]].tolist(), ends[end[again]].tolist()):
        if start > at:
            kept.append(text[at:start])
        at = max(at, stop)
    return "".join([*kept, text[at:]]), int(again.sum())


def remove_repeated_passages(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    min_sentences: int = SPAN_SENTENCES, min_words: int = SPAN_WORDS,
) -> DataFrame:
    """One row per input row: ``id``, ``text`` without repeated passages, ``removed_chars``, ``n_spans``.

    The first occurrence, by id and then position, stays; later ones go, within
    a document too. Case and white space don't matter. Texts shorter than a span
    and texts without repeats come back unchanged, a null text as empty. Rows
    of the same id are versions of one document: what only they share stays in
    each. Rows without an id count as one document after all others.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = df.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("row", F.xxhash64("id", "text"))

    def span_rows(*keys: str) -> DataFrame:
        """``keys`` and ``hash``, a row for each different span of each text."""

        def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found, counts, total = [np.array([], np.int64)], [], 0

                def rows_so_far() -> pa.RecordBatch:
                    places = np.repeat(np.arange(done - len(counts), done), counts)
                    columns = batch.select(keys).take(pa.array(places)).columns
                    return pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(found))], [*keys, "hash"])

                for done, text in enumerate(batch.column("text"), 1):
                    found.append(np.unique(_runs(text.as_py(), min_sentences, min_words)[0]))
                    counts.append(len(found[-1]))
                    total += counts[-1]
                    if total >= SPAN_ROWS or done == len(batch):
                        yield rows_so_far()
                        found, counts, total = [np.array([], np.int64)], [], 0

        return rows.select(*keys, "text").mapInArrow(hashed, rows.select(*keys).schema.add("hash", "long"))

    @F.pandas_udf("text string, n_spans int")
    def without_spans(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, repeated in batches:
            none = np.array([], np.int64)
            cut = [_cut(t, none if r is None else r, min_sentences, min_words) for t, r in zip(texts, repeated)]
            yield pd.DataFrame(cut, columns=["text", "n_spans"])

    # Spans are hashed once to find those of several documents and once more to find their places: that costs less
    # than to store them all. Only the first id of a span is needed, so partial sums spread the most frequent ones.
    documents = span_rows("id").groupBy("hash").agg(
        F.min("id").alias("first"), F.max("id").alias("last"), F.bool_or(F.col("id").isNull()).alias("no_id")
    )
    repeated = stored(documents.where("first < last or (first is not null and no_id)").select("hash", "first"), "spans")
    later = span_rows("id", "row").join(repeated, "hash").where("id is null or id > first")
    cuts = later.groupBy(F.col("row").alias("_cut_row")).agg(F.collect_set("hash").alias("repeated"))
    joined = rows.join(cuts, F.col("row") == F.col("_cut_row"), "left")
    cut = joined.select("id", "text", without_spans("text", "repeated").alias("cut"))
    kept = F.coalesce("cut.text", "text")
    return cut.select(
        "id", kept.alias("text"), (F.length("text") - F.length(kept)).alias("removed_chars"), F.col("cut.n_spans").alias("n_spans")
    )
