import hashlib
import random
import re
from collections import defaultdict
from functools import cache

from fieldspark.llm.dialogue_repair import cheapest_edits, mark_faults, repair_dialogues, repair_report

TURN = "conv_id long, turn long, role string, text string"
STEPS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def brute_force(turns):
    """Searches from the end: what may follow depends on the last role alone."""
    @cache
    def best(at, last, inserted=0):
        ways = [(0, "")] if at == len(turns) and last in ("", "a") else []
        if inserted < 3:
            ways += [(2 + cost, "I" + rest) for role in "ua" if (last, role) in STEPS for cost, rest in [best(at, role, inserted + 1)]]
        if at < len(turns):
            initial, useless, cut_off = turns[at]
            options = [("D", 3, None)] + ([] if useless else [("K", cut_off, initial), ("R", 2 + cut_off, "u"), ("R", 2 + cut_off, "a")])
            for edit, price, role in options:
                if role is None or (last, role) in STEPS:
                    cost, rest = best(at + 1, last if role is None else role)
                    ways.append((price + cost, edit + rest))
        return min(ways, default=(10**9, ""))

    return best(0, "")


def test_edits_equal_an_exhaustive_search():
    rng = random.Random(7)
    for _ in range(3000):
        turns = tuple((rng.choice("uuaasxU") if rng.random() < 0.97 else "", rng.random() < 0.15, rng.random() < 0.2) for _ in range(rng.randint(0, 9)))
        assert cheapest_edits(iter(turns)) == brute_force(turns), turns


def test_a_very_long_dialogue_takes_linear_time():
    cost, edits = cheapest_edits((("ua"[n % 2], False, False) for n in range(100_000)))
    assert (cost, len(edits)) == (0, 100_000)


def report(rows):
    """The report of made-up dialogues, computed row by row."""
    dialogues, found = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        dialogues[conv_id].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    for conv_id, turns in dialogues.items():
        turns.sort()
        faults, seen, signs = [], set(), []
        for _, _, role, text in turns:
            end = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
            faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
            seen.add((role, text))
            signs.append((role[:1], faults[-1] in ("blank", "duplicate"), faults[-1] == "truncated"))
        cost, audit = brute_force(tuple(signs))
        standing, old, place = [], iter(turns), -((len(audit) - audit.count("D")) % 2)
        for edit in audit:
            role, text = (None, "") if edit == "I" else next(old)[2:]
            if edit != "D":
                standing.append(f"{('user', 'assistant')[place % 2] if edit in 'IR' else role}:{text}")
                place += 1
        numbers = {turn for known, turn, *_ in turns if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(signs, signs[1:], strict=False))
        found.append((conv_id, gaps, *[faults.count(name) for name in ("blank", "duplicate", "truncated")], illegal, cost, audit,
                      hashlib.sha256("\n".join(standing).encode()).hexdigest()))
    return sorted(found, key=str)


def test_report_equals_brute_force(spark):
    rng = random.Random(3)
    texts = ["Made up.", "Ask?", "cut off", "", " \t", None, "é!", "two\nlines. \n"]
    rows = [(rng.choice([1, 2, 3, 4, 5, 6, None]), rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", None, "", "tool"]),
             rng.choice(texts)) for _ in range(70)]
    rows += rows[:5]
    found = repair_report(spark.createDataFrame(rows, TURN)).collect()
    assert sorted((tuple(r) for r in found), key=str) == report(rows)
    assert repair_report(spark.createDataFrame([], TURN)).collect() == []


def test_returns_the_repaired_turns(spark):
    rows = [(1, 0, "system", "Made-up rules."), (1, 1, "assistant", "Hello."), (1, 2, "user", "Hi."), (1, 3, "user", "Hi.")]
    edits = repair_dialogues(mark_faults(spark.createDataFrame(rows, TURN))).orderBy("step").collect()
    assert [(r.edit, r.role, r.text) for r in edits] == [
        ("K", "system", "Made-up rules."), ("I", "user", ""), ("K", "assistant", "Hello."), ("K", "user", "Hi."), ("D", "user", "Hi."), ("I", "assistant", "")]
