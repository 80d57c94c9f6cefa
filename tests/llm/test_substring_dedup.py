import random

from rows import documents, odd_texts, sentences, words

from spoofscope.llm.substring_dedup import remove_repeated_passages, sentences as split, spans


def test_sentences_cover_the_text():
    for text in ["One. Two!\nThree, four", "no mark", "", "\n\n", "a," * 50, "x " * 70 + ". End"]:
        parts = split(text)
        covered = "".join(text[s:e] for s, e, *_ in parts)
        assert covered.replace("\n", "").strip() == text.replace("\n", "").strip()


def test_every_sentence_of_a_repeated_passage_lies_in_a_span_within_it():
    rng = random.Random(5)
    for _ in range(50):
        passage = " ".join(sentences(rng, 1, rng.randint(1, 18)) for _ in range(12))
        before, after = sentences(rng, 3), sentences(rng, 3)
        text = f"{before} {passage} {after}"
        low, high = len(before) + 1, len(before) + 1 + len(passage) + 1
        alone = {h for h, *_ in spans(passage)}
        inside = [(s, e) for h, s, e in spans(text) if h in alone]
        assert inside and min(s for s, _ in inside) == low and max(e for _, e in inside) == high


def test_later_occurrences_go_and_the_rest_stays(spark):
    rng = random.Random(6)
    passage = sentences(rng, 6, 10)
    own, more = [sentences(rng, 5) for _ in range(12)], [sentences(rng, 5) for _ in range(13)]
    texts = [o if i % 3 else f"{o}\n{passage}\n{more[i]}" for i, o in enumerate(own)]
    texts += [f"{passage} {more[12]} {passage}"]
    got = {r.id: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert got[0].text == texts[0] and got[0].n_spans == 0
    for i in range(1, 12):
        assert got[i].text == (own[i] + "\n" + more[i] if i % 3 == 0 else texts[i])
    assert got[12].text.strip() == more[12] and got[12].removed_chars > 2 * len(passage)


def test_short_phrases_stay_and_odd_rows_have_a_result(spark):
    rng = random.Random(7)
    phrase = "Licensed under some terms. All rights kept. Thanks."
    texts = odd_texts(rng) + [f"{' '.join(words(rng, 30))}. {phrase}" for _ in range(20)]
    df = documents(spark, texts)
    got = remove_repeated_passages(df).collect()
    assert len(got) == df.count()
    assert sum(phrase in r.text for r in got) == 20
    assert all(r.text is not None for r in got)
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_passages_that_start_and_end_within_sentences_are_found():
    rng = random.Random(8)
    for length in (4, 12, 30, 200):
        for _ in range(100):
            passage = " ".join(sentences(rng, 60 // length + 2, length).split()[1:52])
            a, b = (" ".join([*words(rng, rng.randint(1, 30)), passage, *words(rng, rng.randint(1, 30))]) for _ in range(2))
            known = {h for h, *_ in spans(a)}
            found = [(s, e) for h, s, e in spans(b) if h in known]
            low = b.index(passage)
            assert found and min(s for s, _ in found) >= low and max(e for _, e in found) <= low + len(passage) + 1
            left = b[low : min(s for s, _ in found)] + " " + b[max(e for _, e in found) : low + len(passage)]
            assert len(left.split()) < 18


def test_a_passage_within_sentences_is_cut_out(spark):
    rng = random.Random(9)
    passage = " ".join(words(rng, 60))
    texts = [" ".join([*words(rng, 7 + i), passage, *words(rng, 12 - i)]) + "." for i in range(5)]
    got = {r.id: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert got[0].text == texts[0]
    for i in range(1, 5):
        own = texts[i].split(f" {passage} ")
        assert got[i].text.startswith(own[0]) and got[i].text.endswith(own[1])
        assert len(got[i].text.split()) < 19 + 18


def test_cuts_equal_a_search_of_all_earlier_texts(spark):
    rng = random.Random(10)
    passages = [sentences(rng, 4, rng.randint(7, 20)) for _ in range(6)]
    texts = []
    for _ in range(60):
        pieces = [sentences(rng, rng.randint(0, 3), rng.randint(3, 30)) for _ in range(4)] + rng.choices(passages, k=rng.randint(0, 3))
        texts.append(" ".join(rng.sample(pieces, len(pieces))))
    seen, want = set(), []
    for text in texts:
        covered, new = [False] * len(text), set()
        for h, start, end in spans(text):
            if h in seen or h in new:
                covered[start:end] = [True] * (end - start)
            new.add(h)
        seen |= new
        want.append("".join(c for c, gone in zip(text, covered) if not gone))
    got = {r.id: r.text for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert [got[i] for i in range(60)] == want and want != texts


def test_versions_of_one_document_and_rows_without_an_id(spark):
    rng = random.Random(11)
    shared, other = sentences(rng, 8), sentences(rng, 8)
    texts = [(1, f"{shared} Old."), (1, f"{shared} New."), (None, other), (5, other), (None, f"{other} End.")]
    got = sorted((r.id or 0, r.text) for r in remove_repeated_passages(documents(spark, texts)).collect())
    assert got == sorted([(1, f"{shared} Old."), (1, f"{shared} New."), (0, ""), (5, other), (0, "End.")])
