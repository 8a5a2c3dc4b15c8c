import random
import re
from collections import Counter, defaultdict

from fieldspark.llm import collocations as module
from fieldspark.llm.collocations import collocations
from tests.llm.conftest import DOCUMENT, ODD


def brute_force(rows, least, top=2000):
    counts, result = defaultdict(Counter), []
    for _, text, lang, *_ in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[at : at + size]) for at in range(len(words) - size + 1))
    for lang, f in counts.items():
        n, found = sum(times for phrase, times in f.items() if len(phrase) == 1), []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            if any(len(p) == 3 and times >= least and phrase in (p[:2], p[1:]) and 100 * times >= 50 * a for p, times in f.items() if len(phrase) == 2):
                continue
            score, _, left, right = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                        for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        result += [(lang, rank, phrase.decode(), -a, left, right, n, -score)
                   for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(result)


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(13)
    parts = ["of", "the", "The", "new york", "New York City", "é", "日本", "a\x00b", " ", "x", "y z", "q"]

    def text(n):
        return "".join(rng.choice(parts) + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n"]) for _ in range(n))
    rows = [(n, text(rng.randint(0, 90)), rng.choice(["en", "de", None]), "web", 0) for n in range(150)]
    rows += rows[:40]
    monkeypatch.setattr(module, "CHUNK_WORDS", 5)
    monkeypatch.setattr(module, "BUCKET_WORDS", 1000)
    for least, top in ((10, 2000), (2, 7)):
        found = collocations(spark.createDataFrame(rows, DOCUMENT).repartition(5), least, top).collect()
        assert sorted(tuple(r) for r in found) == brute_force(rows, least, top)


def test_odd_rows_and_empty_tables(spark, documents):
    rows = [(*row, "en", "web", 0) for row in ODD * 10]
    assert sorted(tuple(r) for r in collocations(documents(ODD * 10)).collect()) == brute_force(rows, 10)
    assert collocations(documents([])).collect() == []
    assert collocations(documents([(1, None), (2, " . ")])).collect() == []
