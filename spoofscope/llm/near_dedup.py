"""Near duplicates by SimHash, found through per-segment bit counts.

A fingerprint is cut into 32 segments of two bits and mapped to the number of
set bits in each. The Manhattan distance of two such count vectors never
exceeds the number of differing bits, so fingerprints within ``max_bits`` lie
close together on the grid of counts. With the segments in ``max_bits // 2 + 1``
parts, some part differs by at most one: a join on equal cells and on cells one
step apart finds every candidate, and each candidate is verified on its bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoofscope.llm.components import component_roots
from spoofscope.llm.storage import stored

SEGMENTS = 32
#: The lower bit of every segment.
LOW_BITS = 0x5555555555555555
HASH_SEED = 42
#: One bit in each byte; sums of up to 255 such words don't overflow a byte.
BYTE_LANES = np.uint64(0x0101010101010101)
BIT_OF_BYTE = np.arange(8, dtype=np.uint64)[:, None]


def _long(bits: int) -> Column:
    """64 unsigned bits as Spark's signed long."""
    return F.lit(bits - (1 << 64) if bits >= 1 << 63 else bits).cast("long")


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """64-bit fingerprint: a bit is set when more than half of the shingles' XXH64 values have it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    digest = xxhash.xxh64_intdigest
    spans = zip(starts, starts[shingle_words:]) if len(words) > shingle_words else [(0, len(joined) + 1)]
    hashes = np.array([digest(joined[s : e - 1], HASH_SEED) for s, e in spans], dtype=np.uint64)
    lanes = np.add.reduceat((hashes >> BIT_OF_BYTE) & BYTE_LANES, np.arange(0, len(hashes), 255), axis=1)
    # Row b holds how often bit b of each byte is set.
    counts = np.ascontiguousarray(lanes).view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    return int(np.packbits(counts.T * 2 > len(hashes), axis=1, bitorder="little").reshape(8).view("<u8")[0])


def fingerprints(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id``, ``fingerprint`` (the 64 bits as a long) and ``raw_hash`` (XXH64 of the text) of every row."""

    @F.pandas_udf("long")
    def of_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            bits = np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64)
            yield pd.Series(bits.view(np.int64))

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return df.select(F.col(id_col).alias("id"), of_text(text).alias("fingerprint"), F.xxhash64(text).alias("raw_hash"))


def close_fingerprints(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints that differ in at most ``max_bits`` bits.

    Only verified pairs leave the join, each at most once per part.
    """
    parts = max_bits // 2 + 1
    f = F.col("fingerprint")
    one, other = f.bitwiseAND(_long(LOW_BITS)), F.shiftrightunsigned(f, 1).bitwiseAND(_long(LOW_BITS))
    # The two bits of a segment added up in place: 0, 1 or 2 (written in binary, so no carry leaves the segment).
    counts = one.bitwiseXOR(other).bitwiseOR(F.shiftleft(one.bitwiseAND(other), 1))
    bounds = [round(SEGMENTS * p / parts) for p in range(parts + 1)]
    masks = [((1 << 2 * e) - 1) ^ ((1 << 2 * s) - 1) for s, e in zip(bounds, bounds[1:])]

    def step(cell: Column, segment: int) -> Column:
        """The cell with one more bit in ``segment``, null where the segment is full."""
        count = F.shiftrightunsigned(F.col("counts"), 2 * segment).bitwiseAND(F.lit(3))
        return F.when(count == 0, cell.bitwiseXOR(_long(1 << 2 * segment))).when(
            count == 1, cell.bitwiseXOR(_long(3 << 2 * segment))
        )

    own, near = [], []
    for p, mask in enumerate(masks):
        cell = F.col("counts").bitwiseAND(_long(mask))
        own.append(F.struct(F.lit(p).alias("part"), cell.alias("cell"), F.lit(0).alias("step")))
        for s in range(bounds[p], bounds[p + 1]):
            near.append(F.struct(F.lit(p).alias("part"), step(cell, s).alias("cell"), F.lit(1).alias("step")))
    table = distinct.select("fingerprint", counts.alias("counts"))
    here = table.select(F.col("fingerprint").alias("b"), F.inline(F.array(*own))).drop("step")
    probes = table.select(F.col("fingerprint").alias("a"), F.inline(F.array(*own, *near))).where("cell is not null")
    close = (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits) & ((F.col("step") == 1) | (F.col("a") < F.col("b")))
    return (
        probes.join(here.withColumnsRenamed({"part": "_part", "cell": "_cell"}),
                    (F.col("part") == F.col("_part")) & (F.col("cell") == F.col("_cell")) & close)
        .select("a", "b")
    )


def near_duplicate_groups(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row per input row: ``id``, ``fingerprint``, ``component_id``, ``root``, ``raw_hash``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, the row's own included, and ``root`` a
    fingerprint that names the component. Null and empty texts
    have fingerprint zero and are linked like any other; a component of null
    ids only has a null ``component_id``. Copies are joined as one fingerprint
    and never expanded into pairs.
    """
    rows = stored(fingerprints(df, id_col, text_col, shingle_words), "fingerprints")
    smallest = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("smallest")), "distinct-fingerprints")
    roots = component_roots(close_fingerprints(smallest, max_bits))
    rooted = smallest.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root")
    )
    lowest = rooted.groupBy(F.col("root").alias("of")).agg(F.min("smallest").alias("component_id"))
    members = stored(
        rooted.join(lowest, F.col("root") == F.col("of")).select(F.col("fingerprint").alias("of"), "root", "component_id"),
        "fingerprint-components",
    )
    return rows.join(members, F.col("fingerprint") == F.col("of")).select(
        "id", "fingerprint", "component_id", "root", "raw_hash"
    )


def drop_near_duplicates(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """The rows of ``df`` whose id is the smallest of their component, one per component."""
    groups = near_duplicate_groups(df, id_col, text_col, shingle_words, max_bits)
    # Where rows repeat the smallest id with different texts, the smallest hash decides.
    kept = (
        groups.where(F.col("id").eqNullSafe(F.col("component_id")))
        .groupBy("root")
        .agg(F.min("id").alias("_kept_id"), F.min("raw_hash").alias("_kept_hash"))
    )
    marked = df.withColumn("_raw_hash", F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit(""))))
    same_row = marked[id_col].eqNullSafe(kept["_kept_id"]) & (marked["_raw_hash"] == kept["_kept_hash"])
    return marked.join(kept, same_row, "left_semi").dropDuplicates([id_col, "_raw_hash"]).drop("_raw_hash")
