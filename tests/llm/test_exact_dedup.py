import hashlib
import random
import string
from collections import defaultdict

from rows import documents, odd_texts, sentences

from spoofscope.llm.exact_dedup import drop_duplicates, duplicate_groups, with_pieces

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_groups_equal_brute_force(spark):
    rng = random.Random(1)
    texts = odd_texts(rng) + [sentences(rng, 3) for _ in range(40)] + ["A hot copy."] * 150
    df = documents(spark, texts)
    rows = [(r.doc_id, r.text) for r in df.collect()]
    groups = defaultdict(list)
    for i, t in rows:
        groups[(t or "").translate(LOWER)].append(i)
    for keep, best in (("largest", max), ("smallest", min)):
        got = duplicate_groups(df, keep=keep).collect()
        assert len(got) == len(rows)
        by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
        kept = defaultdict(int)
        for r in got:
            ids = by_digest[r.text_sha256]
            known = [i for i in ids if i is not None]
            assert r.id in ids
            assert r.group_size == len(ids)
            assert r.keep_id == (best(known) if known else None)
            kept[r.text_sha256] += r.kept
            assert not r.kept or r.id == r.keep_id
        assert set(kept.values()) == {1} and len(kept) == len(groups)


def test_one_row_of_each_text_stays_with_its_columns(spark):
    df = documents(spark, odd_texts(random.Random(1)))
    got = drop_duplicates(df, keep="largest")
    assert got.columns == df.columns
    texts = [(r.text or "").translate(LOWER) for r in got.collect()]
    assert sorted(texts) == sorted({(r.text or "").translate(LOWER) for r in df.collect()})


def test_empty_table(spark):
    assert duplicate_groups(documents(spark, [])).count() == 0
    assert drop_duplicates(documents(spark, [])).count() == 0


def test_only_texts_that_would_fill_a_range_are_split(spark):
    # Made-up heads: 40 pairs of copies, and one text with a third of all rows.
    rows = [(i, f"head {i // 2}", 9) for i in range(80)] + [(i, "hot", 3) for i in range(80, 120)]
    got = with_pieces(spark.createDataFrame(rows, "id long, head string, bytes int"), 8).collect()
    assert len(got) == 120
    assert {r.piece for r in got if r.head != "hot"} == {0}
    assert len({r.piece for r in got if r.head == "hot"}) > 4
