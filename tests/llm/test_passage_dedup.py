import random

import numpy as np
import pytest

from fieldspark.llm.passage_dedup import LENGTH, remove_repeated_passages
from tests.llm.conftest import ODD


def brute_force(rows):
    """Marks every string of LENGTH bytes that was seen before, in the order of the ids."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - LENGTH + 1):
            string = data[at : at + LENGTH]
            if string in seen:
                gone[at : at + LENGTH] = True
            seen.add(string)
        result[doc_id] = bytes(np.frombuffer(data, np.uint8)[~gone])
    return result


def texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    passages = [" ".join(rng.choices(words, k=60)) for _ in range(4)]
    rows = [(n, " ".join(rng.choices(words, k=rng.randint(0, 80)) + [rng.choice(passages)[rng.randint(0, 50):]]
                         + rng.choices(words, k=30) + [rng.choice(passages)])) for n in range(40)]
    return rows + [(50, "ab" * 400), (51, "ab" * 90), (52, "x" * 99), (53, "x" * 99), (54, rows[3][1]), (55, rows[3][1][:-1])]


@pytest.mark.parametrize("crowded", [20_000, 1])
def test_removes_what_stands_earlier(documents, crowded):
    rows = texts()
    result = remove_repeated_passages(documents(rows).repartition(3), crowded=crowded).collect()
    assert {r.doc_id: bytes(r.kept) for r in result} == brute_force(rows)
    for r in result:
        assert r.n_bytes - sum(s.length for s in r.spans) == len(r.kept)


def test_odd_rows_keep_their_texts(documents):
    result = remove_repeated_passages(documents(ODD)).collect()
    once = {(r.doc_id, bytes(r.kept)) for r in result}
    assert len(result) == len(ODD)
    assert {(i, (t or "").encode()) for i, t in ODD if i != 4} <= once
    assert remove_repeated_passages(documents([])).collect() == []
