"""Which web pages may be used, judged by their address.

Two things decide. Rules are a few lines that somebody wrote: a host with all its
subdomains, the beginning of a path, and whether to allow or block it. For pages
that no rule fits, a list of blocked addresses counts, which may hold very many.

A blocked Bloom filter of the listed addresses meets every page first. It is a
table with one row of eight words for each block, never more than FILTER_BLOCKS
rows, so it can be sent to all tasks however long the list is. An address looks
at a single block. Only the possible hits are shuffled, to be joined with the
list itself, which removes the false ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of 512 bits: 4 MB in all, which pass one unlisted address in some thousands for two million listed ones.
FILTER_BLOCKS = 1 << 16
WORDS = 8
ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """Pages of ``host`` and its subdomains whose path starts with ``path`` get ``verdict``."""

    verdict: str
    host: str
    path: str


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; "" for other texts and null."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host and path as one key: the scheme, ``www.``, the query, the fragment and a closing slash make no difference."""
    return F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), r"/+$", ""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``rule`` (host and path) and ``verdict`` of the longest rule that fits, null when none does."""
    result = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        result = F.when(fits, found).otherwise(result)
    return result


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BLOCKS)).cast("int")


def _bits(key: Column) -> list[Column]:
    """One bit in each word of the block."""
    places = F.xxhash64(key, F.lit(1))
    one = F.lit(1).cast("long")
    return [F.call_function("shiftleft", one, F.shiftright(places, 6 * i).bitwiseAND(63).cast("int")) for i in range(WORDS)]


def bloom_filter(listed: DataFrame, key: str) -> DataFrame:
    """``block`` and ``words``: the blocked Bloom filter of column ``key``, at most FILTER_BLOCKS rows."""
    words = [F.bit_or(bit).alias(f"w{i}") for i, bit in enumerate(_bits(F.col(key)))]
    return listed.groupBy(_block(F.col(key)).alias("block")).agg(*words)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], listed: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    The longest fitting rule decides. Without one, a page is blocked if column
    ``url`` of ``listed`` holds its address (see :func:`canonical_url`), else
    allowed. Null and malformed addresses have no host, fit no rule and are
    allowed, as are all undecided pages when the list is empty. Repeated rows and null ids are judged like
    any other; repeats and nulls in the list don't matter.
    """
    url = F.col(url_col)
    read = pages.select(
        F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"), canonical_url(url).alias("key")
    ).withColumn("by_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    blocked = listed.select(canonical_url(F.col("url")).alias("key")).where("key <> ''").distinct()

    met = read.withColumn("block", F.when(F.col("by_rule").isNull(), _block(F.col("key")))).join(
        F.broadcast(bloom_filter(blocked, "key")), "block", "left"
    )
    in_filter = F.lit(True)
    for i, bit in enumerate(_bits(F.col("key"))):
        in_filter &= F.col(f"w{i}").bitwiseAND(bit) != 0
    met = met.withColumn("possible", F.coalesce(in_filter, F.lit(False))).select("id", "host", "path", "key", "by_rule", "possible")

    # Adaptive execution splits an address that very many pages share.
    hits = met.where("possible").join(blocked.withColumn("listed", F.lit(True)).hint("shuffle_hash"), "key", "left")
    judged = hits.unionByName(met.where("not possible").withColumn("listed", F.lit(None).cast("boolean")))
    by_list = F.when(F.col("listed"), F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return judged.select("id", "host", "path", "by_rule.rule", F.coalesce("by_rule.verdict", by_list).alias("verdict"))
