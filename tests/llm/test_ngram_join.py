import random

import pytest

from fieldspark.llm import ngram_join
from fieldspark.llm.ngram_join import similar_groups
from tests.llm.conftest import ODD


def brute_force(rows, words, similarity):
    sets, group = {}, {}
    for doc_id, text in rows:
        found = (text or "").lower().split()
        sets[doc_id] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
        group[doc_id] = doc_id
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= similarity * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


def near_copies():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefg", k=4)) for _ in range(400)]
    rows = []
    for base in range(8):
        text = rng.choices(words, k=rng.choice([2, 40, 120]))
        for _ in range(8):
            edited = list(text)
            for _ in range(rng.randint(0, 3)):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            rows.append((len(rows), " ".join(edited).title()))
    return rows


@pytest.mark.parametrize(("words", "similarity"), [(3, 90), (5, 80), (1, 50)])
def test_groups_what_is_linked(documents, words, similarity):
    rows = near_copies()
    found = similar_groups(documents(rows), words, similarity).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, words, similarity)


def test_odd_rows(documents):
    found = similar_groups(documents(ODD)).collect()
    assert len(found) == len(ODD)
    assert all(r.component_id == r.doc_id for r in found)
    assert {r.doc_id: r.n_shingles for r in found if r.doc_id in (1, 2, 3, 4)} == {1: 0, 2: 0, 3: 0, 4: 1}
    assert similar_groups(documents([])).collect() == []


def test_phrases_shared_by_chance_make_no_pairs(documents, monkeypatch):
    monkeypatch.setattr(ngram_join, "FREQUENT", 1)  # a large corpus repeats more n-grams than the table holds
    rows = [(i, " ".join([f"w{i}x{j}" for j in range(300)] + [f"p{i // 2}x{j}" for j in range(40)])) for i in range(40)]
    sets = ngram_join._sets(documents(rows).selectExpr("doc_id id", "text"), 3, 90)
    assert ngram_join._postings(sets.selectExpr("id gid", "n", "prefix"), 90).count() == 0


@pytest.mark.parametrize(("words", "similarity"), [(3, 90), (1, 50)])
def test_links_do_not_depend_on_the_table_of_frequent_ngrams(documents, monkeypatch, words, similarity):
    monkeypatch.setattr(ngram_join, "FREQUENT", 1)
    rows = near_copies()
    found = similar_groups(documents(rows), words, similarity).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, words, similarity)
