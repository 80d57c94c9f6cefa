"""Ranked search for the documents that best match some texts, word by word.

The documents are indexed in shards. For every term a shard holds the postings
(which documents, how often) in compressed blocks, each with the most occurrences and
the shortest document in it. These bound the score that a posting of the block
can give, whatever the rest of the corpus looks like.

A search takes a text's terms from the highest bound to the lowest. Terms are
essential while a document that holds only the terms left could still enter the
top; their postings are added up whole. For the other terms only the documents
found so far matter: a block is decompressed only if its own bound could lift
one of them into the top. The best of all shards are then merged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spoofscope.llm.storage import stored

#: A shard is closed when it has this many words.
SHARD_WORDS = 1 << 22
#: Postings in a block.
POSTINGS = 256
#: Texts searched for together.
TEXTS_AT_ONCE = 1_000
INDEX = pa.schema(
    [("shard", pa.string()), ("term", pa.string()), ("documents", pa.int64())]
    + [(name, pa.list_(pa.int32())) for name in ("last", "most", "shortest")]
    + [("blocks", pa.list_(pa.binary())), ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32()))]
)
ROWS_AT_ONCE = 10_000
#: Everything but digits, letters and non-ASCII characters separates terms.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms(text: str) -> list[bytes]:
    """The terms of a text in order, A-Z in lower case."""
    return text.encode().translate(_FOLDED).split()


def query_terms(text: Column) -> Column:
    """As :func:`terms`, as a Spark column."""
    folded = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(folded, F.lit(TERM), F.lit(0))


def packed(numbers: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Rows ``starts`` to ``ends`` of the table ``numbers`` as blocks, each in the narrowest integers that hold it."""
    widths = 1 << np.searchsorted([1 << 8, 1 << 16], np.maximum.reduceat(numbers.max(axis=1), starts), side="right")
    # A block is cut from the copy of the whole table that has its width.
    whole = {w: numbers.astype(f"u{w}").tobytes() for w in (1, 2, 4)}
    row = numbers.shape[1]
    return [
        bytes([w]) + whole[w][row * w * start : row * w * end]
        for w, start, end in zip(widths.tolist(), starts.tolist(), ends.tolist())
    ]


def unpacked(block: bytes, before: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of a block's documents, counted on from the place ``before``, and the term's occurrences in them."""
    gaps, times = np.frombuffer(block, f"u{block[0]}", offset=1).astype(np.int64).reshape(-1, 2).T
    return gaps.cumsum() + before, times


class ShardBuilder:
    """Collects documents and gives the rows of their index."""

    def __init__(self, block: int = POSTINGS):
        self.block = block
        self.numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.ids, self.codes = [], []
        self.words = 0

    def add(self, doc_id: int, text: str) -> None:
        found = terms(text)
        if found:
            self.ids.append(doc_id)
            self.codes.append(np.fromiter(map(self.numbers.__getitem__, found), np.int64, len(found)))
            self.words += len(found)

    def rows(self, shard: str) -> Iterator[pa.RecordBatch]:
        """One row that holds the documents' ids and lengths, then one row per term."""
        size, lengths = len(self.ids), np.array([len(c) for c in self.codes])
        own = {"shard": shard, "documents": size, "ids": self.ids, "lengths": lengths.tolist()}
        yield pa.RecordBatch.from_pylist([own], INDEX)
        pairs, times = np.unique(np.concatenate(self.codes) * size + np.repeat(np.arange(size), lengths), return_counts=True)
        places, held = pairs % size, np.bincount(pairs // size)
        first = np.cumsum(held) - held
        blocks = -(-held // self.block)
        offsets = np.append(0, np.cumsum(blocks))
        starts = np.repeat(first, blocks) + self.block * (np.arange(offsets[-1]) - np.repeat(offsets[:-1], blocks))
        ends = np.append(starts[1:], len(places))
        gaps = np.diff(places, prepend=0)
        gaps[first] = places[first]

        def per_term(values) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

        columns = {
            "shard": pa.repeat(shard, len(held)),
            "term": pa.array(list(self.numbers), pa.binary()).cast(pa.string()),
            "documents": pa.array(held),
            "last": per_term(pa.array(places[ends - 1], pa.int32())),
            "most": per_term(pa.array(np.maximum.reduceat(times, starts), pa.int32())),
            "shortest": per_term(pa.array(np.minimum.reduceat(lengths[places], starts), pa.int32())),
            "blocks": per_term(pa.array(packed(np.stack([gaps, times], axis=1), starts, ends), pa.binary())),
        }
        rows = pa.RecordBatch.from_arrays(
            [columns[f.name].cast(f.type) if f.name in columns else pa.nulls(len(held), f.type) for f in INDEX], schema=INDEX
        )
        for start in range(0, len(held), ROWS_AT_ONCE):
            yield rows.slice(start, ROWS_AT_ONCE)


def build_index(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shard_words: int = SHARD_WORDS, block: int = POSTINGS
) -> DataFrame:
    """The index of all documents with a term and an id, stored in the shared folder."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, built = TaskContext.get().partitionId(), count()
        shard = ShardBuilder(block)
        for batch in batches:
            for doc_id, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                shard.add(doc_id, text)
                if shard.words >= shard_words:
                    yield from shard.rows(f"{part}-{next(built)}")
                    shard = ShardBuilder(block)
        if shard.words:
            yield from shard.rows(f"{part}-{next(built)}")

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).dropna()
    return stored(rows.mapInArrow(index, from_arrow_schema(INDEX)), "lexical_index")


class Postings:
    """One term's postings in a shard, and what they can add to a score."""

    def __init__(self, weight: int, last: np.ndarray, bounds: np.ndarray, blocks: list[bytes]):
        self.weight, self.last, self.blocks = weight, last, blocks
        self.bounds = weight * bounds
        self.bound = int(self.bounds.max())

    def read(self, blocks: list[int], penalty: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the documents in ``blocks`` and what the term adds to their scores."""
        parts = [unpacked(self.blocks[b], int(self.last[b - 1]) if b else 0) for b in blocks]
        places, times = (np.concatenate(p) for p in zip(*parts))
        return places, self.weight * impact(times, penalty[places])


def impact(times: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """What occurrences in one document count for: they add less and less, and less in long documents."""
    return 1_000_000_000 * times // (1000 * times + penalty)


def length_penalty(lengths: np.ndarray, documents: int, words: int) -> np.ndarray:
    """12 for a document of average length, a quarter of it in proportion to the length (in hundredths)."""
    return 12 * (75 + 25 * lengths.astype(np.int64) * documents // words)


def best_documents(lists: list[Postings], penalty: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all documents of a shard that can be among its ``k`` best, ties included."""
    lists = sorted(lists, key=lambda p: -p.bound)
    # What the lists from each one on can add at most.
    left = np.cumsum([0, *(p.bound for p in reversed(lists))])[::-1].tolist()
    scores, bar, i = np.zeros(len(penalty), np.int64), 1, 0

    def kth(found: np.ndarray) -> int:
        return max(bar, int(np.partition(found, -k)[-k])) if len(found) >= k else bar

    while i < len(lists) and left[i] >= bar:
        places, gain = lists[i].read(range(len(lists[i].blocks)), penalty)
        scores[places] += gain
        bar, i = kth(scores), i + 1
    found = np.flatnonzero(scores)
    for term, rest in zip(lists[i:], left[i + 1 :]):
        found = found[scores[found] + term.bound + rest >= bar]
        block = np.searchsorted(term.last, found)
        gain = np.append(term.bounds, 0)[block]
        hopeful = scores[found] + gain + rest >= bar
        found, block = found[hopeful], block[hopeful]
        needed = np.unique(block[block < len(term.blocks)]).tolist()
        if needed:
            places, gain = term.read(needed, penalty)
            at = np.minimum(np.searchsorted(places, found), len(places) - 1)
            scores[found] += np.where(places[at] == found, gain[at], 0)
            bar = kth(scores[found])
    found = found[scores[found] >= bar]
    return found, scores[found]


def search(index: DataFrame, texts: DataFrame, id_col: str, text_col: str = "text", k: int = 20) -> DataFrame:
    """``query``, ``rank`` (from 1), ``id``, ``score``: the ``k`` documents that match each text best.

    A term weighs more the fewer documents hold it, and counts as often as the
    text repeats it. Equal scores rank by ascending id; documents that share no
    term with the text aren't listed, so a null or empty text has no rows. Of
    texts with the same id the smallest counts.
    """
    shards = index.where("term is null")
    documents, words = shards.agg(F.sum("documents"), F.sum(F.expr("aggregate(lengths, 0L, (a, n) -> a + n)"))).first()
    asked = texts.groupBy(F.col(id_col).alias("query")).agg(F.min(text_col).alias("text"))
    groups = max(1, -(-asked.count() // TEXTS_AT_ONCE))
    part = F.pmod(F.xxhash64("query"), F.lit(groups)).cast("int").alias("part")
    asked = asked.select("query", part, F.explode(query_terms(F.col("text"))).alias("term"))
    asked = asked.groupBy("part", "query", "term").agg(F.count(F.lit(1)).alias("repeats"))

    postings = index.join(asked.select("part", "term").distinct(), "term")
    holding = index.join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("documents").alias("df"))
    rarity = F.floor(1000 * F.log((F.lit(2 * (documents or 0) + 2)) / (2 * F.col("df") + 1)))
    weighed = asked.join(holding, "term").select("part", "query", "term", (rarity * F.col("repeats")).alias("weight"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    there = postings.unionByName(shards.withColumn("part", parts))
    wanted = weighed.join(shards.select("shard", parts.alias("part")), "part").select(
        F.col("part").alias("for_part"), F.col("shard").alias("for_shard"), "query", "term", "weight"
    )

    def best(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        own = rows["term"].isna()
        ids, lengths = (np.asarray(rows.loc[own, c].iloc[0], np.int64) for c in ("ids", "lengths"))
        penalty = length_penalty(lengths, documents, words)
        lists = {
            r.term: (r.last, impact(r.most.astype(np.int64), length_penalty(r.shortest, documents, words)), r.blocks)
            for r in rows[~own].itertuples()
        }
        found = []
        for query, its in wanted[wanted["term"].isin(lists)].groupby("query", dropna=False):
            places, scores = best_documents([Postings(w, *lists[t]) for t, w in zip(its["term"], its["weight"]) if w], penalty, k)
            top = np.lexsort((ids[places], -scores))[:k]
            found.append(pd.DataFrame({"query": query, "id": ids[places][top], "score": scores[top]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["query", "id", "score"])

    id_type = asked.schema["query"].dataType.simpleString()
    pairs = there.groupBy("part", "shard").cogroup(wanted.groupBy("for_part", "for_shard"))
    tops = pairs.applyInPandas(best, f"query {id_type}, id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    return tops.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "rank", "id", "score")
