"""Byte-level BPE encoding and decoding with a local rank file.

The tiktoken library does the encoding. A long text is cut where the split
pattern always starts a new match, between a letter or digit and the white
space after it, so that the pieces give the same ids as the whole and no call
works on an unbounded string. Ids travel packed as little-endian unsigned
32-bit integers, four bytes a token.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: A text is cut at the first safe boundary after this many characters.
PIECE_CHARS = 20_000
SAFE_BOUNDARY = re.compile(r"(?<=[^\W_])(?=[ \n])")
#: Runs of white space that are handed to the encoder as one match, since its pattern search fails on very long ones.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


def read_rank_file(path: str | None = None) -> bytes:
    """The rank file's bytes; ``path`` defaults to the multilingual file in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str) -> Iterator[str]:
    """``text`` in pieces that end at safe boundaries; one without a boundary stays whole."""
    start = 0
    while len(text) - start > PIECE_CHARS:
        found = SAFE_BOUNDARY.search(text, start + PIECE_CHARS)
        if found is None:
            break
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


def encode_text(text: str | None, codec: tiktoken.Encoding) -> bytes:
    text, ids, start = text or "", array("I"), 0

    def add(stretch: str) -> None:
        for piece in pieces(stretch):
            ids.extend(codec.encode_ordinary(piece))

    for run in LONG_SPACE.finditer(text) if len(text) > PIECE_CHARS else ():
        # The split pattern matches white space up to its last character, which belongs to what follows.
        end = run.end() - (run.end() < len(text))
        add(text[start : run.start()])
        ids.extend(codec._encode_single_piece(text[run.start() : end]))
        start = end
    add(text[start:])
    return _little_endian(ids).tobytes()


def decode_ids(packed: bytes | None, codec: tiktoken.Encoding) -> bytes:
    ids = array("I")
    ids.frombytes(packed or b"")
    return codec.decode_bytes(_little_endian(ids).tolist())


def _little_endian(ids: array) -> array:
    if array("I", [1]).tobytes()[0] == 0:
        ids.byteswap()
    return ids


class ByteBpe:
    """Column functions that encode texts and decode ids with one rank file.

    The file (about 1 MB, fixed by the vocabulary) is read on the driver and
    broadcast, so executors need no copy of it.
    """

    def __init__(self, spark: SparkSession, rank_path: str | None = None):
        ranks = spark.sparkContext.broadcast(read_rank_file(rank_path))

        @F.pandas_udf("binary")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            codec = encoding(ranks.value)
            for texts in batches:
                yield texts.map(lambda t: encode_text(t, codec))

        @F.pandas_udf("binary")
        def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            codec = encoding(ranks.value)
            for ids in batches:
                yield ids.map(lambda i: decode_ids(i, codec))

        @F.pandas_udf("ids binary, decoded binary")
        def round_trip(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            codec = encoding(ranks.value)
            for texts in batches:
                ids = texts.map(lambda t: encode_text(t, codec))
                yield pd.DataFrame({"ids": ids, "decoded": ids.map(lambda i: decode_ids(i, codec))})

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def encode(self, text: Column) -> Column:
        """Packed ids of the whole text, special tokens as plain text; null gives no ids."""
        return self._encode(F.coalesce(text.cast("string"), F.lit("")))

    def decode(self, ids: Column) -> Column:
        """The raw bytes that packed ids stand for; null gives none."""
        return self._decode(F.coalesce(ids, F.lit(b"")))

    def round_trip(self, text: Column) -> Column:
        """Struct of ``ids`` and the bytes ``decoded`` from them, in one pass with one Python worker a task."""
        return self._round_trip(F.coalesce(text.cast("string"), F.lit("")))


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")
