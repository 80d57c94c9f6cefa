"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. A document's expected number of
copies is its source's target over the source's size; the whole copies are
certain, and the fraction is the document's inclusion probability for one
more. Documents are ranked by their random odds divided by these inclusion
odds, and a source takes the head of its ranking that fills the words still
missing: a sample of fixed size with unequal probabilities.

A document too long for the words still missing is passed over, and the filling
goes on with shorter ones further down the ranking.

The ranking is never collected. Word sums per slice of the ranking find the
slice where a source is full, and only that slice is sorted. What is left is
one row per source, from which each document's copies follow row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spoofscope.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Slices of a source's ranking; one slice of it is sorted in one task.
SLICES = 4096
#: Inclusion probabilities stay this far from 0 and 1, so that odds are finite.
EDGE = 1e-9
#: A source that is this close to its target, as a share of it, is full.
NEAR = 0.002
#: Documents below ``size`` up to a place in the ranking are taken.
STEPS = "array<struct<size: double, slice: int, rank: double>>"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_copies: int = 2
) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``.

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times all words. A target stops at ``max_copies`` times its
    source's size and the rest is shared again by weight. The windows hold one
    row per source, not per document.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_copies)))
    )
    everything = Window.partitionBy()
    # Sources that fill up first come first; all before a row are full when the row's own level is tried.
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = sources.withColumn("level", left / weight_left)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    return levels.withColumn("level", F.max(fits).over(everything)).select(
        "source",
        "source_size",
        F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def _with_rank(df: DataFrame, id_col: str, weight: Column, seed: int, max_copies: int) -> DataFrame:
    """Adds ``_whole`` copies, the Pareto ``_rank`` of one more copy and its ``_slice``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    expected = F.least(F.lit(float(max_copies)), F.col("rate") * weight / F.col("mean_weight"))

    def odds(p: Column) -> Column:
        inner = F.greatest(F.lit(EDGE), F.least(F.lit(1 - EDGE), p))
        return inner / (1 - inner)

    ranked = df.withColumn("_whole", F.floor(expected)).withColumn(
        "_rank", odds(uniform) / odds(expected - F.col("_whole"))
    )
    # Scaled by the source's own odds, ranks spread evenly over the slices.
    even = F.col("_rank") * odds(F.col("rate") - F.floor("rate"))
    return ranked.withColumn("_slice", F.floor(even / (1 + even) * SLICES).cast("int"))


def mix_plan(
    sizes: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_copies: int = 2,
    seed: int = 7,
) -> DataFrame:
    """One row per source with its target and the place where its ranking is cut.

    ``sizes`` has ``id``, ``source``, ``size`` and ``weight`` (relative
    inclusion weight of a document within its source).
    """
    weighted = sizes.groupBy("source").agg(
        (F.sum(F.col("size") * F.col("weight")) / F.sum("size")).alias("mean_weight")
    )
    targets = source_targets(sizes, weights, share, max_copies)
    rates = stored(
        targets.join(weighted, targets["source"].eqNullSafe(weighted["source"]))
        .select(
            targets["source"],
            "source_size",
            "target",
            F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
            F.coalesce("mean_weight", F.lit(1.0)).alias("mean_weight"),
        ),
        "mix-rates",
    )
    own = rates.withColumnRenamed("source", "_source")
    ranked = _with_rank(
        sizes.join(own, sizes["source"].eqNullSafe(own["_source"])), "id", F.col("weight"), seed, max_copies
    )
    ranked = stored(ranked.select("_source", "id", "size", "_whole", "_slice", "_rank"), "mix-ranks")
    certain = ranked.groupBy("_source").agg(F.sum(F.col("_whole") * F.col("size")).alias("certain"))
    plan = rates.join(certain, rates["source"].eqNullSafe(certain["_source"])).select(
        *rates.columns, (F.col("target") - F.col("certain")).alias("missing"), F.array().cast(STEPS).alias("steps")
    )
    open_rows = ranked.where((F.col("_whole") < max_copies) & (F.col("size") > 0))
    while True:
        plan = stored(plan, "mix-plan")
        longer = _next_step(open_rows, plan)
        if longer is None:
            return plan
        plan = longer


def _taken(size: Column) -> Column:
    """Whether one of a source's ``steps`` takes one more copy of a document of ``size``."""
    here = F.col("_slice"), F.col("_rank")
    return F.exists(
        "steps",
        lambda s: (size < s["size"]) & ((here[0] < s["slice"]) | ((here[0] == s["slice"]) & (here[1] <= s["rank"]))),
    )


def _next_step(open_rows: DataFrame, plan: DataFrame) -> DataFrame | None:
    """``plan`` with one more step for sources that a document not yet taken would bring closer to their target.

    Each step takes at least one document or, the first time, finds that none fits.
    """
    below = F.when(F.size("steps") == 0, F.lit(float("inf"))).otherwise(2 * F.col("missing"))
    unfilled = plan.where(F.col("missing") > NEAR * F.col("target")).select("source", "missing", "steps", below.alias("below"))
    left = open_rows.join(unfilled, F.col("_source").eqNullSafe(F.col("source")))
    left = left.where((F.col("size") < F.col("below")) & ~_taken(F.col("size")))
    slices = stored(
        left.groupBy("source", "_slice").agg(
            F.sum("size").alias("words"), F.first("missing").alias("missing"), F.first("below").alias("below")
        ),
        "mix-slices",
    )
    if slices.isEmpty():
        return None
    upto = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full = F.col("upto") > F.col("missing")
    cut = stored(
        slices.withColumn("upto", F.sum("words").over(upto))
        .groupBy("source")
        .agg(
            F.coalesce(F.min(F.when(full, F.col("_slice"))), F.lit(SLICES + 1)).alias("cut_slice"),
            F.coalesce(F.sum(F.when(~full, F.col("words"))), F.lit(0)).alias("before"),
            F.first("below").alias("below"),
        )
        .withColumnRenamed("source", "cut_source"),
        "mix-cuts",
    )
    in_cut = F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("_slice") == F.col("cut_slice"))
    edge = left.join(cut.select("cut_source", "cut_slice", "before"), in_cut)
    earlier = Window.partitionBy("cut_source").orderBy("_rank", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    words_before = F.col("before") + F.coalesce(F.sum("size").over(earlier), F.lit(0))
    last = (
        edge.withColumn("words_before", words_before)
        .where(F.col("words_before") + F.col("size") / 2 <= F.col("missing"))
        .groupBy(F.col("cut_source").alias("last_source"))
        .agg(F.max("_rank").alias("cut_rank"), F.sum("size").alias("edge_words"))
    )
    steps = cut.join(last, cut["cut_source"].eqNullSafe(last["last_source"]), "left")
    step = F.struct(F.col("below").alias("size"), F.col("cut_slice").alias("slice"), F.coalesce("cut_rank", F.lit(-1.0)).alias("rank"))
    new = F.col("cut_slice").isNotNull()
    return plan.join(steps, plan["source"].eqNullSafe(steps["cut_source"]), "left").select(
        *[c for c in plan.columns if c not in ("missing", "steps")],
        (F.col("missing") - F.coalesce("before", F.lit(0)) - F.coalesce("edge_words", F.lit(0))).alias("missing"),
        F.when(new, F.array_append("steps", step)).otherwise(F.col("steps")).cast(STEPS).alias("steps"),
    )


def with_copies(
    df: DataFrame,
    plan: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    weight: Column | None = None,
    max_copies: int = 2,
    seed: int = 7,
    size: Column | None = None,
) -> DataFrame:
    """``df`` with ``_copies`` (how often the mix takes the row) and the source's ``_source_size``, ``_target``.

    ``size`` is the row's number of words, by default its column ``size``. Rows
    that repeat an id and a size are taken or left together.
    """
    plan = plan.withColumnRenamed("source", "_plan_source")
    for name in ("source_size", "target"):
        plan = plan.withColumnRenamed(name, f"_{name}")
    own = df.select(F.struct(*[df[c] for c in df.columns]).alias("_row"), df[id_col].alias("_id"), df[source_col].alias("_of"),
                    (F.lit(1.0) if weight is None else weight).alias("_weight"), (df["size"] if size is None else size).alias("_size"))
    ranked = _with_rank(
        own.join(plan, F.col("_of").eqNullSafe(F.col("_plan_source"))), "_id", F.col("_weight"), seed, max_copies
    )
    more = (F.col("_whole") < max_copies) & _taken(F.col("_size"))
    return ranked.withColumn("_copies", (F.col("_whole") + more.cast("int")).cast("int")).select(
        "_row.*", "_copies", "_source_size", "_target"
    )


def document_sizes(df: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                   weight: Column | None = None) -> DataFrame:
    """Stored narrow table ``id``, ``source``, ``size`` (words), ``weight``, so that texts are read once."""
    return stored(
        df.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            (F.lit(1.0) if weight is None else weight.cast("double")).alias("weight"),
        ),
        "mix-sizes",
    )


def mix_documents(df: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                  weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_copies: int = 2, seed: int = 7) -> DataFrame:
    """The mix itself: rows of ``df``, each as often as it is taken.

    A null text has no words; null sources form one source; a null id is ranked
    like any other value. An empty table gives an empty mix.
    """
    plan = mix_plan(document_sizes(df, id_col, source_col, text_col), weights, share, max_copies, seed)
    taken = with_copies(df, plan, id_col, source_col, None, max_copies, seed, word_count(F.col(text_col)))
    taken = taken.where("_copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*df.columns)
