"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoofscope.llm.storage import stored


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _far_to_lowest(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the lowest of its neighbourhood."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _lowest(both).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    far = both.where("b > a").join(low, F.col("a") == F.col("node"))
    return far.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _near_to_lowest(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the lowest of these (``a > b`` in every link)."""
    low = _lowest(links).withColumnRenamed("a", "node")
    near = links.join(low, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return near.where("a <> b").unionByName(low.select(F.col("node").alias("a"), F.col("low").alias("b"))).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``links`` (columns ``a``, ``b``) that isn't its component's smallest.

    Two steps alternate until nothing changes: each turns chains into stars and
    keeps components whole, so the number of passes grows with the logarithm of
    the longest chain. Every pass is stored, which cuts the lineage.
    """
    now = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links"
    )
    seen = None
    while True:
        # A sum of hashes tells two link tables apart without comparing them.
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = mark
        now = stored(_near_to_lowest(_far_to_lowest(now)), "links")
