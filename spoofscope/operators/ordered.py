"""Windows over long ordered series, split into chunks.

A window partitioned by the series key alone puts a whole series into one
task. A receiver log has only a handful of channels and one log may hold a
large share of all rows, so such a window would not scale. This module splits
every series into chunks of some hundred rows and keeps the results exact:

1. A narrow count per (series, time slice) cuts each log into chunks of about
   equally many rows, the same for all its series, and tells which slices hold
   the last ``lookback`` rows before each chunk. Both go by rows, so gaps in
   time neither leave chunks nearly empty nor lose rows.
2. Rows of these slices are copied into the chunk that looks back at them. One
   shuffle by (log, chunk), of the rows as they came, then computes every
   window, and the copies are dropped. The rows of an epoch lie together
   afterwards, so that grouping them needs no shuffle of the many new columns.
3. Fills that may reach arbitrarily far (back-fill from later rows, forward
   fill from earlier rows) need the nearest non-NULL value beyond the chunk. It
   comes as one further row per chunk, which is dropped with the copies.

Nothing is stored on the way. :func:`ordered_positions` numbers rows within
long groups by the same idea, :func:`global_positions` numbers a whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spoofscope.session import ensure_checkpoint_dir

# Ten minutes of a 1 Hz channel is 600 rows.
DEFAULT_CHUNK_MS = 600_000
# Rows are counted and copied by slices of three seconds, so that few more than needed are copied.
SLICES_PER_CHUNK = 200

_CH = "_chunk"
_SLICE = "_slice"
_OWN = "_own_chunk"
_POS = "_pos"
_BEYOND = "_beyond"


@dataclass(frozen=True)
class Fill:
    """``out`` is ``source`` with NULLs filled along the series.

    direction ``"back"``: from the first non-NULL ``source`` of a later row
    (the value itself when it is not NULL). ``"forward"``: the last non-NULL
    ``source`` at this row or before it.
    """

    out: str
    source: str
    direction: str


Compute = Callable[[DataFrame, WindowSpec], DataFrame]


def _within_fill(f: Fill, w: WindowSpec) -> Column:
    src = F.col(f.source)
    if f.direction == "back":
        return F.coalesce(src, F.expr(f"lead(`{f.source}`) IGNORE NULLS").over(w))
    return F.last(src, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))


def plain_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    compute: Compute,
    fills: Sequence[Fill] = (),
) -> DataFrame:
    """Whole-series windows: one task per series. Exact; use for small inputs and tests."""
    w = Window.partitionBy(*keys).orderBy(*order)
    out = compute(df, w)
    keep = [c for c in out.columns if c in df.columns or not c.startswith("_")]
    return out.select(*keep, *[_within_fill(f, w).alias(f.out) for f in fills])


def _slices(rows: DataFrame, keys: Sequence[str], per_chunk: int, lookback: int) -> DataFrame:
    """Per series and slice: its chunk, and the later chunks (``_copies``) that look back at its rows."""
    log = Window.partitionBy(keys[0]).orderBy(_SLICE)
    along = Window.partitionBy(*keys).orderBy(_SLICE)
    counts = rows.groupBy(*keys, _SLICE).agg(F.count(F.lit(1)).alias("_n"))
    # The mean rows per series of a slice, summed over slices in thousandths: whole numbers add up alike in every run.
    sized = counts.withColumn("_size", F.floor(1000 * F.col("_n") / F.count(F.lit(1)).over(log.rangeBetween(0, 0))))
    earlier = F.sum("_size").over(log.rangeBetween(Window.unboundedPreceding, -1))
    chunked = sized.withColumn(_OWN, F.floor(F.coalesce(earlier, F.lit(0)) / (1000 * per_chunk)))
    upto = chunked.withColumn("_upto", F.sum("_n").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    ahead = F.struct(F.col(_OWN).alias("chunk"), (F.col("_upto") - F.col("_n")).alias("before"))
    # Every slice listed has a row, so chunks further than `lookback` slices away can't look back here.
    listed = upto.withColumn("_ahead", F.collect_list(ahead).over(along.rowsBetween(1, lookback)))
    near = F.filter("_ahead", lambda a: (a["chunk"] > F.col(_OWN)) & (a["before"] - F.col("_upto") < lookback))
    return listed.select(*keys, _SLICE, _OWN, F.array_distinct(F.transform(near, lambda a: a["chunk"])).alias("_copies"))


def _dealt(df: DataFrame, keys: Sequence[str], lookback: int, chunk_ms: int, time_col: str) -> DataFrame:
    """The rows with their own chunk (``_OWN``), once for each chunk (``_CH``) that needs them."""
    slice_ms = max(1, chunk_ms // SLICES_PER_CHUNK)
    sliced = df.withColumn(_SLICE, F.floor(F.col(time_col) / slice_ms))
    slices = _slices(sliced, keys, max(1, chunk_ms // 1000), lookback)
    places = slices.toDF(*[f"_s_{c}" for c in (*keys, _SLICE)], _OWN, "_copies")
    same = F.col(_SLICE).eqNullSafe(F.col(f"_s_{_SLICE}"))
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_s_{k}"))
    chunks = F.explode(F.concat(F.array(_OWN), "_copies")).alias(_CH)
    return sliced.join(places, same).select(*df.columns, _OWN, chunks)


def chunked_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    compute: Compute,
    lookback: int,
    fills: Sequence[Fill] = (),
    chunk_ms: int | None = DEFAULT_CHUNK_MS,
    time_col: str = "time",
    chunk: str | None = None,
) -> DataFrame:
    """Apply ``compute`` over each series ordered by ``order``, split into chunks.

    ``compute(df, w)`` adds columns using window ``w`` only with frames that
    look back at most ``lookback`` rows (``lag`` up to ``lookback``, frames
    ``rowsBetween(-lookback, 0)`` or shorter) and never ahead, and with functions
    to which a row of NULLs is no row. ``order`` must
    start with ``time_col``. Rows with a NULL key belong to no series and get
    NULL in every added column. ``fills`` are completed along the whole series.
    A chunk holds about as many rows of a series as ``chunk_ms`` has seconds.
    With ``chunk_ms=None`` whole series are windowed at once
    (:func:`plain_windows`; keys must then not be NULL).

    ``chunk`` names a column to add that tells a row's chunk within the first
    key. Rows equal in the first key and ``time_col`` are equal in it, and
    grouping by all three needs no shuffle.
    """
    if chunk_ms is None:
        whole = plain_windows(df, keys, order, compute, fills)
        return whole.withColumn(chunk, F.lit(0).cast("long")) if chunk else whole

    keys = list(keys)
    dealt = _dealt(df, keys, lookback, chunk_ms, time_col)
    w = Window.partitionBy(*keys, _CH).orderBy(*order)
    is_own = F.col(_CH) == F.col(_OWN)
    if fills:
        ends = compute(dealt.repartition(keys[0], _CH), w).withColumn(_POS, F.row_number().over(w)).where(is_own)
        dealt = dealt.unionByName(_values_beyond(ends, keys, fills), allowMissingColumns=True)
    out = compute(dealt.repartition(keys[0], _CH), w)
    features = [c for c in out.columns if c not in df.columns and not c.startswith("_")]
    if fills:
        # The row of values beyond the chunk has no time, so it comes first.
        beyond = F.first(_BEYOND).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_nearest")
        out = out.select("*", *[_within_fill(f, w).alias(f.out) for f in fills], beyond)
    in_series = F.lit(True)
    for k in keys:
        in_series = in_series & F.col(k).isNotNull()
    return out.where(is_own).select(
        *df.columns,
        *[F.when(in_series, F.col(c)).alias(c) for c in features],
        *[F.when(in_series, F.coalesce(F.col(f.out), F.col("_nearest")[f.out])).alias(f.out) for f in fills],
        *([F.col(_CH).alias(chunk)] if chunk else []),
    )


def _values_beyond(rows: DataFrame, keys: Sequence[str], fills: Sequence[Fill]) -> DataFrame:
    """Per chunk: the nearest value of each fill beyond the chunk, in the fill's direction."""
    ends = []
    for f in fills:
        value = F.when(F.col(f.source).isNotNull(), F.struct(F.col(_POS), F.col(f.source).alias("v")))
        ends.append((F.min(value) if f.direction == "back" else F.max(value))["v"].alias(f"_end_{f.out}"))
    # No filter here, also not on the keys: rows that differ from those of the final windows would be read and dealt again.
    chunks = rows.groupBy(*keys, _CH).agg(*ends)
    later = Window.partitionBy(*keys).orderBy(F.desc(_CH)).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy(_CH).rowsBetween(Window.unboundedPreceding, -1)
    nearest = [
        F.last(f"_end_{f.out}", ignorenulls=True).over(later if f.direction == "back" else earlier).alias(f.out) for f in fills
    ]
    return chunks.select(*keys, _CH, *nearest).select(*keys, _CH, F.struct(*[f.out for f in fills]).alias(_BEYOND))


def global_positions(df: DataFrame, order: Sequence[str], position: str, total: str) -> DataFrame:
    """Add the 1-based position of each row of the whole table in ``order``, and the number of rows.

    Sampled ranges of ``order`` are numbered on their own and offset by the
    sizes of the ranges before them, so tasks stay even however the values of
    ``order`` crowd. The ranged rows are stored once, as a range is only known
    by the partition that holds it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_range")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(Window.partitionBy()).alias("_all"))
    )
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.withColumn("_at", local).join(offsets, "_range").select(
        *df.columns, (F.col("_before") + F.col("_at")).cast("long").alias(position), F.col("_all").cast("long").alias(total)
    )


def ordered_positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    counters: Sequence[tuple[str, Column]] = (),
    position: str = "position",
    total: str | None = None,
) -> DataFrame:
    """Add the exact 1-based position of each row within ``keys`` in ``order``.

    ``chunk`` must be monotone in ``order`` (e.g. a time bucket). Rows are
    numbered inside (keys, chunk) and offset by the row counts of earlier
    chunks, so no task ever orders a whole group. Each ``(name, condition)``
    counter adds the running count of rows meeting ``condition`` up to and
    including the row. With ``total`` the group's row count is added too.
    """
    keys = list(keys)
    d = df.withColumn(_CH, chunk)
    part = [*keys, _CH]
    w = Window.partitionBy(*part).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    local = d.select(
        "*",
        F.row_number().over(w).alias("_lpos"),
        *[F.count_if(cond).over(running).alias(f"_l_{name}") for name, cond in counters],
    )
    ct = d.groupBy(*part).agg(
        F.count(F.lit(1)).alias("_cnt"),
        *[F.count_if(cond).alias(f"_cnt_{name}") for name, cond in counters],
    )
    wc = Window.partitionBy(*keys).orderBy(_CH).rowsBetween(Window.unboundedPreceding, -1)
    offsets = ct.select(
        *part,
        F.coalesce(F.sum("_cnt").over(wc), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_cnt_{name}").over(wc), F.lit(0)).alias(f"_off_{name}") for name, _ in counters],
        F.sum("_cnt").over(Window.partitionBy(*keys)).alias("_total"),
    )
    out = local.join(offsets, on=part, how="inner")
    return out.select(
        *df.columns,
        (F.col("_off") + F.col("_lpos")).cast("long").alias(position),
        *[(F.col(f"_off_{name}") + F.col(f"_l_{name}")).cast("long").alias(name) for name, _ in counters],
        *([F.col("_total").cast("long").alias(total)] if total else []),
    )
