from spoofscope.llm.chat_format import rotate_perspectives

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def test_each_speaker_is_the_assistant_once(spark):
    # An invented talk of three people.
    rows = [(1, 3, "cy", "Maybe.", "x"), (1, 1, "ann", "Lunch?", "x"), (1, 2, "bob", "Yes!", "x"), (1, 0, "system", "At work.", "x")]
    got = {r.perspective: r for r in rotate_perspectives(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {"ann", "bob", "cy"}
    assert got["bob"].text == (
        "<|im_start|>system\nAt work.<|im_end|>\n<|im_start|>user name=ann\nLunch?<|im_end|>\n"
        "<|im_start|>assistant\nYes!<|im_end|>\n<|im_start|>user name=cy\nMaybe.<|im_end|>\n"
    )
    for who, said in (("ann", "Lunch?"), ("bob", "Yes!"), ("cy", "Maybe.")):
        at, trained = 0, ""
        for run in got[who].mask:
            trained += got[who].text[at : at + run.chars] if run.train else ""
            at += run.chars
        assert at == len(got[who].text) and trained == said + "<|im_end|>"


def test_odd_turns_and_long_conversations(spark):
    rows = [(None, 0, None, None, "x"), (2, None, "a", "late", "x"), (2, 0, "a", "first", "x"), (2, 0, "a", "first", "x"),
            (3, 0, "system", "alone", "x")] + [(4, t, "ab"[t % 2], str(t), "x") for t in range(600)]
    got = rotate_perspectives(spark.createDataFrame(rows, SCHEMA)).collect()
    by = {(r.conversation, r.perspective, r.part): r for r in got}
    assert by[(None, "unknown", 0)].text == "<|im_start|>assistant\n<|im_end|>\n"
    end = "<|im_end|>\n<|im_start|>assistant\n"
    assert by[(2, "a", 0)].text == f"<|im_start|>assistant\nfirst{end}first{end}late<|im_end|>\n"
    assert not any(r.conversation == 3 for r in got)
    assert [r.n_turns for r in got if r.conversation == 4] == [600, 600]
    assert rotate_perspectives(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_dialogue_too_long_for_a_row_goes_on_in_the_next(spark):
    turns = spark.createDataFrame([(4, t, "ab"[t % 2], str(t), "x") for t in range(2000)] + [(4, None, "a", "end", "x")], SCHEMA)
    whole = {r.perspective: r for r in rotate_perspectives(turns).collect()}
    parts = rotate_perspectives(turns, part_chars=3000).orderBy("part").collect()
    for who in "ab":
        own = [r for r in parts if r.perspective == who]
        assert len(own) == 3 and [r.part for r in own] == [0, 1, 2]
        assert "".join(r.text for r in own) == whole[who].text and sum((r.mask for r in own), []) == whole[who].mask
