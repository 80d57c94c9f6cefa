"""Exact duplicates by content sort.

Sampled splitters cut the texts into ranges of their leading characters, each
range is sorted by whole text (Spark's sort spills to disk), and every text is
compared in full with its neighbour. Equal neighbours form a run, whose first
row has the id that stays.

Texts so frequent that they would fill a range are dealt over several pieces by
their id, so that many tasks sort them. Only their runs, one narrow row a piece,
meet again by the digest of their text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spoofscope.llm.storage import stored

#: Characters of a text that the range splitters see.
HEAD = 48


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    only_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(only_ascii, F.lower(text)).otherwise(translated)


def with_pieces(rows: DataFrame, pieces: int) -> DataFrame:
    """``rows`` with the ``piece`` that sorts them: 0, or for texts that would fill a range (``split``) one of ``pieces`` by id."""
    heads = rows.groupBy("head", "bytes").agg(F.count(F.lit(1)).alias("rows"))
    # Each has more than one row in ``pieces``, so there are fewer than ``pieces`` of them.
    frequent = heads.where(F.col("rows") > max(1, rows.count() // pieces)).select("head", "bytes", F.lit(True).alias("split"))
    piece = F.when(F.col("split"), F.pmod(F.xxhash64("id"), F.lit(pieces))).otherwise(0)
    return rows.join(F.broadcast(frequent), ["head", "bytes"], "left").withColumn("piece", piece)


def duplicate_groups(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """One row per input row: its id, the id that stays of its group, group size and content digest.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty. ``keep`` is ``smallest`` or ``largest`` id. Columns: ``id``,
    ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the normalised
    text) and ``raw_hash`` (XXH64 of the text as it came, to find the row
    again). Exactly one row of a group is kept: an id loses to any other when
    null, and of rows that repeat an id and a text one is kept. An empty table
    gives no rows; other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep}")
    pieces = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    raw = df.select(F.col(id_col).alias("id"), text.alias("raw")).select(
        "id", "raw", lower_ascii(F.substring("raw", 1, HEAD)).alias("head"), F.octet_length("raw").alias("bytes")
    )
    dealt = with_pieces(raw, pieces)
    ranges = dealt.repartitionByRange("head", "bytes", "piece").withColumn("text", lower_ascii(F.col("raw")))
    first_id = F.col("id").desc_nulls_last() if keep == "largest" else F.col("id").asc_nulls_last()
    in_piece = Window.partitionBy("head", "bytes", "piece").orderBy("text", first_id)
    compared = ranges.withColumn("opens", ~F.col("text").eqNullSafe(F.lag("text").over(in_piece)))
    # Only the first row of a run is digested; the others take over what it found.
    so_far = in_piece.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = compared.select(
        "id", "head", "bytes", "piece", "split", "opens", F.xxhash64("raw").alias("raw_hash"),
        F.last(F.when(F.col("opens"), F.sha2("text", 256)), ignorenulls=True).over(so_far).alias("text_sha256"),
        F.count_if("opens").over(so_far).alias("run"),
    )
    # The same ranges again, without the texts.
    in_run = Window.partitionBy("head", "bytes", "piece", "run")
    best = F.max("id") if keep == "largest" else F.min("id")
    rows = stored(
        runs.select(
            "id", "text_sha256", "raw_hash", "opens", "split",
            best.over(in_run).alias("run_best"), F.count(F.lit(1)).over(in_run).alias("run_size"),
        ),
        "content-sort",
    )
    met = rows.where("split and opens").groupBy(F.col("text_sha256").alias("_digest")).agg(
        (F.max("run_best") if keep == "largest" else F.min("run_best")).alias("best"), F.sum("run_size").alias("n")
    )
    whole = rows.where("split is null").select("*", F.col("run_best").alias("best"), F.col("run_size").alias("n"))
    # Frequent heads may still hold very many different texts, so this is an ordinary join.
    parts = rows.where("split").join(met, F.col("text_sha256") == F.col("_digest")).drop("_digest")
    return whole.unionByName(parts).select(
        "id",
        F.col("best").alias("keep_id"),
        F.col("n").cast("long").alias("group_size"),
        (F.col("opens") & F.col("id").eqNullSafe(F.col("best"))).alias("kept"),
        "text_sha256",
        "raw_hash",
    )


def drop_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows of ``df`` that :func:`duplicate_groups` keeps, with the columns of ``df``."""
    kept = duplicate_groups(df, id_col, text_col, keep).where("kept").select(
        F.col("id").alias("_kept_id"), F.col("raw_hash").alias("_kept_hash")
    )
    raw_hash = F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    marked = df.withColumn("_raw_hash", raw_hash)
    same_row = marked[id_col].eqNullSafe(kept["_kept_id"]) & (marked["_raw_hash"] == kept["_kept_hash"])
    return marked.join(kept, same_row, "left_semi").dropDuplicates([id_col, "_raw_hash"]).drop("_raw_hash")
