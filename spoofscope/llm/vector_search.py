"""Exact top-k search by inner product with an impact-ordered index.

Components are quantised to integers. The candidates are dealt into blocks, and
each block is indexed by postings: per dimension, segments of rows with similar
impact. A query takes the segments in order of the most they can add to a score
and adds them to its accumulators. It stops once the segments left can't lift
more than a few rows into the top, and these possible members are scored
exactly. All queries meet all candidates, block by block; only the best of each
block leave a task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spoofscope.llm.storage import stored

#: Components in a block of candidates; its index takes about 64 bytes for each.
BLOCK_COMPONENTS = 1 << 20
QUERY_ROWS = 1_024
#: Impact segments per dimension.
LEVELS = 4
#: Segments processed between two looks at the proof.
STRIDE = 32
#: Accumulation stops when at most this share of a block may still be in the top. Scoring a row exactly costs
#: far less than adding up its postings one by one.
RESCORED = 0.5


class ImpactIndex:
    """Impact-ordered postings of one block of candidate vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        # Doubles hold these sums exactly and multiply faster; larger components stay integers.
        largest = max(1, int(np.abs(vectors).max()))
        self.exact = vectors.astype(float) if largest**2 * vectors.shape[1] < 1 << 53 else vectors
        n, dims = vectors.shape
        self.low, self.high = vectors.min(axis=0), vectors.max(axis=0)
        step = np.maximum(1, -(-(self.high - self.low + 1) // LEVELS))
        level = (vectors - self.low) // step
        dim, least, most = [], [], []
        # Embeddings are dense, so a segment is kept as a column with zeros for the rows it doesn't hold: how far
        # its values lie above the dimension's lowest, and below its highest.
        self.above, self.below = [], []
        for d in range(vectors.shape[1]):
            for part in range(LEVELS):
                held = level[:, d] == part
                if held.any():
                    values = vectors[:, d]
                    self.above.append(np.where(held, values - self.low[d], 0))
                    self.below.append(np.where(held, self.high[d] - values, 0))
                    dim.append(d)
                    least.append(values[held].min())
                    most.append(values[held].max())
        self.dim, self.least, self.most = np.array(dim), np.array(least), np.array(most)

    def search(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows other than ``own_id``, ties to the smaller id."""
        # Measured from each dimension's worst value, every impact is at least 0 and sums only grow.
        worst = np.where(query > 0, self.low, self.high)
        weight = query[self.dim]
        impact = np.maximum(weight * (self.least - worst[self.dim]), weight * (self.most - worst[self.dim]))
        order = np.argsort(-impact, kind="stable")
        base = int(worst @ query)
        sums, gain = np.zeros((2, len(self.ids)), np.int64)
        possible = np.flatnonzero(self.ids != own_id)
        for start in range(0, len(order), STRIDE):
            if len(possible) <= max(k, RESCORED * len(sums)):
                break
            for s in order[start : start + STRIDE]:
                if impact[s] > 0:
                    np.multiply((self.above if weight[s] > 0 else self.below)[s], abs(weight[s]), out=gain)
                    sums += gain
            left = order[start + STRIDE :]
            # A row is in one segment per dimension, so it can gain the best segment left of each at most.
            best_left = np.zeros(len(query), np.int64)
            np.maximum.at(best_left, self.dim[left], impact[left])
            # The full scores of the leaders so far are a proven bar for all others.
            leaders = possible[np.argpartition(sums[possible], -k)[-k:]]
            bar = self.scores(leaders, query).min() - base
            possible = possible[sums[possible] + best_left.sum() >= bar]
        scores = self.scores(possible, query)
        best = np.lexsort((self.ids[possible], -scores))[:k]
        return self.ids[possible][best], scores[best]

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        return (self.exact[rows] @ query.astype(self.exact.dtype)).astype(np.int64)


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and integer ``vector`` (``floor(scale * x)``) of the rows that can take part."""
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & (F.abs(x) < F.lit(math.inf)))
    usable = vectors.where(F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size(vector_col) > 0))
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return usable.groupBy(F.col(id_col).alias("id")).agg(F.min(whole).alias("vector"))


def top_matches(
    vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5,
    scale: int = 256, block_components: int = BLOCK_COMPONENTS, query_rows: int = QUERY_ROWS,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id``, ``score``: the ``k`` best other rows of every query.

    ``is_query`` is a condition on the column ``id``. Vectors that are null or
    empty or hold a null, NaN or infinite component take no part, nor do rows
    without an id; of rows that repeat an id the smallest vector counts. Vectors
    are compared with those of their own length only.
    """
    rows = stored(quantised(vectors, id_col, vector_col, scale).withColumn("dims", F.size("vector")), "vectors")
    queries = rows.where(is_query)
    components = rows.agg(F.sum("dims")).first()[0] or 0
    blocks = max(1, -(-components // block_components))
    query_blocks = max(1, -(-queries.count() // query_rows))

    def dealt(df: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        """Deal rows into ``n`` blocks and give each block a copy for every block of the other side."""
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        )

    def search(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(there):
            index = ImpactIndex(there["id"].to_numpy(np.int64), np.stack(there["vector"]).astype(np.int64))
            for own_id, query in zip(asked["id"], asked["vector"]):
                ids, scores = index.search(np.asarray(query, np.int64), own_id, k)
                found.append(pd.DataFrame({"query_id": own_id, "id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")

    keys = ("dims", "block", "query_block")
    best = (
        dealt(queries, "query_block", query_blocks, "block", blocks)
        .groupBy(*keys)
        .cogroup(dealt(rows, "block", blocks, "query_block", query_blocks).groupBy(*keys))
        .applyInPandas(search, "query_id long, id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score"
    )
