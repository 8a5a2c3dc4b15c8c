import random

from corpus_pipeline import drop_similar


def test_near_copies_with_missing_and_repeated_ids(spark, documents):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=60)) for _ in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1] + " more"), (7, texts[2]), (7, texts[3]), (8, texts[3] + " more"),
            (-(2**63), texts[4]), (2**63 - 1, texts[4] + " more"), (None, None), (9, "")]
    found = [(r.doc_id, r.text) for r in drop_similar(spark, documents(rows), "").collect()]
    one_of_two = [row for row in found if row in rows[1:3]]
    assert len(one_of_two) == 1
    assert {row for row in found if row not in one_of_two} == {rows[n] for n in (0, 3, 4, 6, 8, 9)}
    assert len(found) == 7
