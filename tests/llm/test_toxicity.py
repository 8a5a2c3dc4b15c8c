import random

from fieldspark.llm import toxicity
from tests.llm.conftest import ODD


def made_up(spark, rows, seed):
    """Neutral syllables, with an insult in the toxic texts; made up for the test."""
    rng = random.Random(seed)
    syllables = ["lo", "ra", "mi", "ten", "sol", "der", "un", "pa"]
    texts, labels = [], []
    for n in range(rows):
        toxic = int(n % 5 == 0)
        words = ["".join(rng.choices(syllables, k=3)) for _ in range(rng.randint(5, 80))]
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["Idiot", "stupid.", "scum"]))
        texts.append((n, " ".join(words), n))
        labels.append((n, toxic))
    return spark.createDataFrame(texts, "doc_id long, text string, toxicity long"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_held_out_texts_are_told_apart(spark):
    model = toxicity.fit(*made_up(spark, 600, 1))
    docs, _ = made_up(spark, 200, 2)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model, score_column="score").collect()}
    assert sum((scores[n] >= 0.7) == (n % 5 == 0) for n in scores) >= 198


def test_odd_texts_and_labels(spark, documents):
    docs, labels = made_up(spark, 100, 3)
    odd_labels = labels.union(spark.createDataFrame([(None, 1), (3, None), (5, 0), (999, 1)], labels.schema))
    scored = toxicity.score(documents(ODD), toxicity.fit(docs, odd_labels)).collect()
    assert len(scored) == len(ODD)
    assert all(0 <= r.toxicity <= 1 for r in scored)
    one_class = toxicity.fit(docs, labels.filter("toxic = 0"))
    assert all(r.toxicity < 0.01 for r in toxicity.score(documents(ODD), one_class).collect())


def test_long_texts_are_hashed_whole(monkeypatch):
    text = "some words that go on " * 20
    whole = {int(g) for grams in toxicity.hashed_ngrams(text) for g in grams}
    monkeypatch.setattr(toxicity, "STRIDE", 7)
    assert {int(g) for grams in toxicity.hashed_ngrams(text) for g in grams} == whole
