import random

from fieldspark.llm.line_dedup import delete_repeated_lines
from tests.llm.conftest import ODD


def brute_force(rows, run, words=50):
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        gone = set()
        for size in range(1, run + 1):
            for at in range(len(lines) - size + 1):
                window = tuple(line.strip(" ") for line in lines[at : at + size])
                if size < run and len(" ".join(window).split()) < words:
                    continue
                if window in seen:
                    gone |= set(range(at, at + size))
                seen.add(window)
        result[doc_id] = "\n".join(line for n, line in enumerate(lines) if n not in gone)
    return result


def test_deletes_runs_that_stand_earlier(documents):
    rng = random.Random(4)
    rows = [(n, "\n".join(rng.choice(["a", "b", " c", "c", "d e", ""]) for _ in range(rng.randint(1, 14)))) for n in range(60)]
    for run in (2, 3):
        found = delete_repeated_lines(documents(rows), run).collect()
        assert {r.doc_id: r.text for r in found} == brute_force(rows, run)
        assert all(r.n_lines - r.n_removed == (len(r.text.split("\n")) if r.n_lines > r.n_removed else 0) for r in found)


def test_deletes_shorter_runs_of_many_words(documents):
    rng = random.Random(5)
    rows = [(n, "\n".join(rng.choice(["a", "b", "c d", "e f g", "h i j k", ""]) for _ in range(rng.randint(1, 9)))) for n in range(60)]
    found = delete_repeated_lines(documents(rows), words=4).collect()
    assert {r.doc_id: r.text for r in found} == brute_force(rows, 3, words=4)


def test_deletes_a_long_line_between_other_neighbours(documents):
    long, pair = " ".join(f"w{n}" for n in range(50)), [" ".join(f"{c}{n}" for n in range(25)) for c in "xy"]
    rows = [(1, long), (2, long), (3, f"a\n{long}\nb"), (4, f"c\n{long} \nd"), (5, "\n".join(pair)), (6, "\n".join(["e", *pair, "f"])),
            (7, f"g\n{pair[0]}\nh")]
    found = {r.doc_id: r.text for r in delete_repeated_lines(documents(rows)).collect()}
    assert found == dict(rows) | {2: "", 3: "a\nb", 4: "c\nd", 6: "e\nf"}


def test_odd_rows_keep_their_texts(documents):
    found = delete_repeated_lines(documents(ODD)).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in found) == sorted((str(i), str(t)) for i, t in ODD)
    assert delete_repeated_lines(documents([])).collect() == []
