import random
from collections import defaultdict

import xxhash
from pyspark.sql import functions as F
from rows import documents, odd_texts, words

from spoofscope.llm.components import component_roots
from spoofscope.llm.near_dedup import close_fingerprints, drop_near_duplicates, near_duplicate_groups, simhash


def plain_simhash(text):
    w = [x for x in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if x]
    shingles = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(bits, most=3):
    """Component label of every distinct fingerprint, by comparing all of them."""
    found = {}
    for start in bits:
        if start not in found:
            todo = [start]
            while todo:
                f = todo.pop()
                if f not in found:
                    found[f] = start
                    todo += [g for g in bits if g not in found and (f ^ g).bit_count() <= most]
    return found


def test_fingerprint_is_the_majority_of_shingle_hashes():
    rng = random.Random(11)
    texts = [None, "", "one", "One TWO", "a b c", "É a b"] + [" ".join(words(rng, n)) for n in (4, 100, 257, 258, 900)]
    assert [simhash(t) for t in texts] == [plain_simhash(t) for t in texts]


def test_hash_agrees_with_spark(spark):
    got = spark.range(1).select(F.xxhash64(F.lit("über uns hier"))).first()[0]
    assert got % (1 << 64) == xxhash.xxh64_intdigest("über uns hier".encode(), 42)


def test_all_close_pairs_are_found(spark):
    rng = random.Random(12)
    bits = {0, (1 << 64) - 1}
    for _ in range(150):
        f = rng.getrandbits(64)
        for _ in range(4):
            bits.add(f)
            for b in rng.sample(range(64), rng.randint(1, 5)):
                f ^= 1 << b
    signed = [(f - (1 << 64) if f >> 63 else f,) for f in bits]
    df = spark.createDataFrame(signed, "fingerprint long")
    for most in (1, 3, 5):
        want = {frozenset((a, b)) for a in bits for b in bits if a < b and (a ^ b).bit_count() <= most}
        got = {frozenset((r.a % (1 << 64), r.b % (1 << 64))) for r in close_fingerprints(df, most).collect()}
        assert got == want


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 230)] + [(230, 229), (5, 5)]
    got = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 231)}


def test_groups_equal_brute_force_and_one_row_of_each_stays(spark):
    rng = random.Random(13)
    texts = odd_texts(rng)
    for _ in range(25):
        base = words(rng, 300)
        for _ in range(5):
            texts.append(" ".join(base))
            base[rng.randrange(300)] = "changed"
    df = documents(spark, texts)
    rows = [(r.doc_id, simhash(r.text)) for r in df.collect()]
    component = components({f for _, f in rows})
    members = defaultdict(list)
    for i, f in rows:
        members[component[f]].append(i)
    lowest = {c: min((i for i in ids if i is not None), default=None) for c, ids in members.items()}
    got = near_duplicate_groups(df).collect()
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(((r.id, r.fingerprint % (1 << 64), r.component_id) for r in got), key=key) == sorted(
        ((i, f, lowest[component[f]]) for i, f in rows), key=key
    )
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(component[simhash(r.text)] for r in kept.collect()) == sorted(members)
    assert drop_near_duplicates(documents(spark, [])).count() == 0
