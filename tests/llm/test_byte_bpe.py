import random

from pyspark.sql import functions as F
from rows import documents, odd_texts

from spoofscope.llm import byte_bpe


def test_pieces_give_the_ids_of_the_whole():
    codec = byte_bpe.encoding(byte_bpe.read_rank_file())
    rng = random.Random(14)
    alphabet = ["a", "Bc", "é", "漢", "1", "23", "'s", "'", " ", "  ", "\n", " \n ", "\t", "!", "_", " ", "\x1c", "́", "🙂"]
    for _ in range(30):
        text = "".join(rng.choices(alphabet, k=60_000))
        cut = list(byte_bpe.pieces(text))
        assert "".join(cut) == text and len(cut) > 1
        assert [i for p in cut for i in codec.encode_ordinary(p)] == codec.encode_ordinary(text)


def test_round_trip_and_ids(spark):
    df = documents(spark, odd_texts(random.Random(1)) + ["<|endoftext|>", " " * 30_000, "\u0000"])
    bpe = byte_bpe.ByteBpe(spark)
    codec = byte_bpe.encoding(byte_bpe.read_rank_file())
    got = df.withColumn("ids", bpe.encode(F.col("text"))).withColumn("back", bpe.decode(F.col("ids")))
    got = got.withColumn("both", bpe.round_trip(F.col("text")))
    for r in got.withColumn("n", byte_bpe.token_count(F.col("ids"))).collect():
        ids = codec.encode_ordinary(r.text or "")
        assert bytes(r.back).decode() == (r.text or "")
        assert r.n == len(ids) and (r.both.ids, r.both.decoded) == (r.ids, r.back)
        assert bytes(r.ids) == b"".join(i.to_bytes(4, "little") for i in ids)
    assert documents(spark, []).select(bpe.encode(F.col("text"))).count() == 0


def test_very_long_white_space():
    codec = byte_bpe.encoding(byte_bpe.read_rank_file())

    def ids(text):
        packed = byte_bpe.encode_text(text, codec)
        assert byte_bpe.decode_ids(packed, codec) == text.encode()
        return packed

    assert len(ids(" " * 2_000_000)) == 4 * 2_000_000
    for middle in (" " * 30_000, " \n\t\u3000" * 9_000, "\x1c" * 30_000):
        for text in (f"word{middle}next", f"!{middle}!", f"{middle}\n", f"a {middle}1{middle}b"):
            assert ids(text) == b"".join(i.to_bytes(4, "little") for i in codec.encode_ordinary(text))
