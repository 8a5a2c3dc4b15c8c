from fieldspark.llm.chat import rotate_perspectives

# Dialogues made up for the tests.
TURNS = "conv_id long, turn long, role string, text string, speaker string"


def views(spark, rows):
    turns = spark.createDataFrame([(*r, "clash") for r in rows], TURNS)
    found = rotate_perspectives(turns).collect()
    assert len({(r.conv_id, r.speaker) for r in found}) == len(found)
    return {(r.conv_id, r.speaker): r for r in found}


def learnt(view):
    return [view.text[m.start : m.start + m.length] for m in view["mask"]]


def test_each_participant_is_the_assistant_once(spark):
    found = views(spark, [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Ho"), (1, 3, "ann", "Bye")])
    assert set(found) == {(1, "ann"), (1, "bob")}
    ann = found[1, "ann"]
    assert ann.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
                        "<|im_start|>user name=bob\nHo<|im_end|>\n<|im_start|>assistant\nBye<|im_end|>\n")
    assert learnt(ann) == ["Hi<|im_end|>", "Bye<|im_end|>"]
    assert learnt(found[1, "bob"]) == ["Ho<|im_end|>"]


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 0, "ann", "é💡"), (1, 0, "ann", "é💡"), (1, 0, "bob", ""), (2, 0, "system", "alone"), (None, 5, "ann", "x")]
    found = views(spark, rows)
    assert set(found) == {(1, "unknown"), (1, "ann"), (1, "bob"), (None, "ann")}
    assert found[1, "ann"].n_turns == 3
    assert views(spark, []) == {}


def test_long_dialogues_stay_whole(spark):
    rows = [(1, -1, "system", "Be kind.")] + [(1, n, "ann" if n % 2 else "bob", str(n)) for n in range(3000)]
    found = views(spark, rows)
    for speaker, first in (("bob", 0), ("ann", 1)):
        view = found[1, speaker]
        assert view.n_turns == 3001
        assert view.text.startswith("<|im_start|>system")
        assert learnt(view) == [f"{n}<|im_end|>" for n in range(first, 3000, 2)]
