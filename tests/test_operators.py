"""Generic operators checked against brute-force versions on small generated rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from fieldspark.operators.events import next_candidate_after
from fieldspark.operators.intervals import best_cover, merge_intervals
from fieldspark.operators.latest import latest_per_key


def _brute_islands(rows):
    out = {}
    by_key = {}
    for k, s, e in rows:
        by_key.setdefault(k, []).append((s, e))
    for k, iv in by_key.items():
        iv.sort()
        cur = None
        for s, e in iv:
            if cur is None or s > cur[1]:
                if cur:
                    out.setdefault(k, []).append(tuple(cur))
                cur = [s, e, 1]
            else:
                cur[1] = max(cur[1], e)
                cur[2] += 1
        out.setdefault(k, []).append(tuple(cur))
    return sorted((k, s, e, n) for k, v in out.items() for s, e, n in v)


def test_merge_intervals_matches_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for _ in range(400):
        k = rnd.choice(["A", "B", "C", "HOT", "HOT", "HOT"])
        s = base + dt.timedelta(hours=rnd.randint(0, 300))
        rows.append((k, s, s + dt.timedelta(hours=rnd.randint(0, 12))))
    rows.append(("T", base, base + dt.timedelta(hours=1)))
    rows.append(("T", base + dt.timedelta(hours=1), base + dt.timedelta(hours=2)))  # touching merges
    df = spark.createDataFrame(rows, "k string, s timestamp, e timestamp")
    for bucket_seconds in (7200, 86400, 86400 * 30):
        got = sorted(tuple(r) for r in merge_intervals(df, "k", "s", "e", bucket_seconds)
                     .select("k", "island_start", "island_end", "order_count").collect())
        assert got == _brute_islands(rows), bucket_seconds


def test_merge_intervals_carries_a_long_interval_over_later_buckets(spark):
    def at(hour):
        return dt.datetime(2025, 1, 1) + dt.timedelta(hours=hour)

    rows = [(None, at(0), at(100)), (None, at(30), at(31)), (None, at(99), at(101)), (None, at(102), at(103)), ("a", at(0), at(1))]
    found = merge_intervals(spark.createDataFrame(rows, "k string, s timestamp, e timestamp"), "k", "s", "e").collect()
    assert {(r.k, r.island_start, r.island_end, r.order_count) for r in found} == {
        (None, at(0), at(101), 3), (None, at(102), at(103), 1), ("a", at(0), at(1), 1)}


def test_best_cover_matches_brute_force(spark):
    rnd = random.Random(3)
    first = dt.date(1969, 11, 1)  # block numbers are negative before 1970
    terms = []
    for i in range(300):
        begin = first + dt.timedelta(days=rnd.randint(0, 400))
        terms.append((rnd.choice(["a", "b", "HOT", "HOT", "HOT"]), i, begin, begin + dt.timedelta(days=rnd.choice([0, 1, 7, 30, 90]))))
    terms += [("b", 300, first, dt.date(9999, 12, 31)), ("a", 301, None, first), (None, 302, first, dt.date(9999, 12, 31)),
              ("a", 303, first + dt.timedelta(days=9), first)]
    days = [(k, first + dt.timedelta(days=d)) for k in ("a", "b", "HOT", "none") for d in range(-3, 500, 7)] + [("b", None), (None, first)]
    found = best_cover(spark.createDataFrame(days + days[:5], "k string, day date"),
                       spark.createDataFrame(terms, "k string, id int, begin date, stop date"), "k", "day", "begin", "stop",
                       F.struct((-F.unix_date("begin")).alias("latest"), "id"))
    want = {}
    for key, day in days:
        covering = [(-b.toordinal(), i) for k, i, b, e in terms if key and day and k == key and b and b <= day <= e]
        if covering:
            want[key, day] = min(covering)[1]
    rows = found.collect()
    assert {(r.k, r.day): r.best.id for r in rows} == want and len(rows) == len(want)


def test_next_candidate_after_matches_brute_force(spark):
    rnd = random.Random(11)
    base = dt.datetime(2025, 1, 1)
    probes = [(i, rnd.choice("xyz"), base + dt.timedelta(days=rnd.randint(0, 60))) for i in range(150)]
    cands = [(rnd.choice("xyz"), base + dt.timedelta(days=rnd.randint(0, 60))) for _ in range(300)]
    p = spark.createDataFrame(probes, "id int, k string, t timestamp")
    c = spark.createDataFrame(cands, "k string, ct timestamp")
    got = {r.id: r.nxt for r in next_candidate_after(p, c, ["k"], "t", "ct", "nxt").collect()}
    for i, k, t in probes:
        later = [ct for ck, ct in cands if ck == k and ct > t]
        assert got[i] == (min(later) if later else None)


def test_latest_per_key_prefers_non_null_then_later(spark):
    rows = [("a", None, 1, "x"), ("a", "2025-01-01", 1, "y"), ("a", "2025-01-01", 2, "z"),
            ("b", None, 1, "p"), ("b", None, 3, "q")]
    df = spark.createDataFrame(rows, "k string, u string, pos int, v string").withColumn("u", F.col("u").cast("date"))
    out = latest_per_key(df, ["k"], [F.col("u").isNotNull(), F.col("u"), F.col("pos")], ["v"])
    assert {r.k: r.v for r in out.collect()} == {"a": "z", "b": "q"}


def test_next_candidate_after_crosses_buckets_and_hot_keys(spark):
    rnd = random.Random(5)
    base = dt.datetime(2025, 1, 1)
    probes = [(i, "HOT" if i % 3 else rnd.choice("ab"), base + dt.timedelta(hours=rnd.randint(0, 24 * 90)))
              for i in range(300)]
    cands = [("HOT" if j % 2 else rnd.choice("ab"), base + dt.timedelta(hours=rnd.randint(0, 24 * 90)))
             for j in range(60)]
    cands.append(("HOT", probes[1][2]))  # same instant as a probe: not strictly after it
    p = spark.createDataFrame(probes, "id int, k string, t timestamp")
    c = spark.createDataFrame(cands, "k string, ct timestamp")
    for bucket_seconds in (3600, 86400, 86400 * 30):
        got = {r.id: r.nxt for r in next_candidate_after(p, c, ["k"], "t", "ct", "nxt", bucket_seconds).collect()}
        for i, k, t in probes:
            later = [ct for ck, ct in cands if ck == k and ct > t]
            assert got[i] == (min(later) if later else None), (bucket_seconds, i)


def test_next_candidate_after_null_keys_form_one_group(spark):
    base = dt.datetime(2025, 1, 1)
    p = spark.createDataFrame([(1, None, base), (2, "a", base)], "id int, k string, t timestamp")
    c = spark.createDataFrame([(None, base + dt.timedelta(days=3)), ("a", base + dt.timedelta(hours=2))],
                              "k string, ct timestamp")
    got = sorted((r.id, r.nxt) for r in next_candidate_after(p, c, ["k"], "t", "ct", "nxt").collect())
    assert got == [(1, base + dt.timedelta(days=3)), (2, base + dt.timedelta(hours=2))]
