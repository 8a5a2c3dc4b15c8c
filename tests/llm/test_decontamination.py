import random
import re

from fieldspark.llm.decontamination import find_benchmark_passages
from tests.llm.conftest import ODD

ITEM = "item_id long, text string"


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(docs, items, window):
    found = []
    for doc_id, text in docs:
        of_doc, hit, ids = words(text), set(), set()
        for item_id, item in items:
            of_item = words(item)
            size = min(window, len(of_item))
            runs = {tuple(of_item[at : at + size]) for at in range(len(of_item) - size + 1)} if size else set()
            for at in range(len(of_doc) - size + 1):
                if tuple(of_doc[at : at + size]) in runs:
                    hit |= set(range(at, at + size))
                    ids.add("" if item_id is None else str(item_id))
        found.append((doc_id, len(of_doc), len(hit), sorted(ids)))
    return sorted(found, key=str)


def result(frame):
    return sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in frame.collect()), key=str)


def test_equals_brute_force(spark, documents):
    rng = random.Random(11)
    def text(most):
        return rng.choice([" ", ", ", "\n"]).join(rng.choice(["a", "B", "c", "é", "7"]) for _ in range(rng.randint(0, most)))
    docs = [(n, text(60)) for n in range(60)]
    items = [(n, text(9)) for n in range(25)] + [(3, "a b"), (None, "c 7 c"), (99, None), (98, "é")]
    for window, shingle in ((4, 3), (5, 2), (3, 1)):
        found = find_benchmark_passages(documents(docs), spark.createDataFrame(items, ITEM), window, shingle)
        assert result(found) == brute_force(docs, items, window)


def test_finds_a_passage_between_other_words(spark, documents):
    item = " ".join(f"w{n}" for n in range(14))
    docs = [(1, f"before {item.upper()}! after"), (2, " ".join(item.split()[:9])), (3, " ".join(item.split()[3:13])), (4, "clean")]
    found = find_benchmark_passages(documents(docs), spark.createDataFrame([(12, item), (5, item)], ITEM))
    assert result(found) == [(1, 16, 14, ["12", "5"]), (2, 9, 0, []), (3, 10, 10, ["12", "5"]), (4, 1, 0, [])]


def test_odd_rows_and_empty_tables(spark, documents):
    items = [(1, "same row"), (1, "same row"), (2, "")]
    found = find_benchmark_passages(documents(ODD), spark.createDataFrame(items, ITEM))
    assert result(found) == brute_force(ODD, items, 10)
    assert result(find_benchmark_passages(documents(ODD), spark.createDataFrame([], ITEM))) == brute_force(ODD, [], 10)
    assert find_benchmark_passages(documents([]), spark.createDataFrame(items, ITEM)).collect() == []
