"""Note enrichment: triage rules, masking, TF-IDF weights and the grouped split laws.

Notes here are made up for the tests.
"""

import math
import unicodedata

from pyspark.sql import functions as F

from fieldspark.plans import enrichment as N


def test_triage_first_match_wins(spark):
    rows = [("CRITICAL", "INSPECTION", "INSPECTION", "OTHER", "CRITICAL"),
            ("LOW", "EMERGENCY_REPAIR", "INSPECTION", "OTHER", "CRITICAL"),
            ("LOW", "INSPECTION", "INSPECTION", "ELECTRICAL", "HIGH"),
            ("MEDIUM", "INSPECTION", "INSPECTION", "OTHER", "MEDIUM"),
            ("LOW", "INSPECTION", "REPAIR", "OTHER", "MEDIUM"),
            ("LOW", "INSPECTION", "COMPLETION", "SEAL", "LOW")]
    df = spark.createDataFrame(rows, "crit string, ot string, nt string, f string, want string")
    got = df.select(N.triage_priority(F.col("crit"), F.col("ot"), F.col("nt"), F.col("f")).alias("g"), "want")
    assert all(r.g == r.want for r in got.collect())


def test_masking_is_case_insensitive_and_longest_first(spark):
    df = spark.createDataFrame([("text=Control System fault near the CONTROL CABINET; control_system alarm",
                                 "CONTROL_SYSTEM")], "t string, f string")
    got = df.select(N.masked_text(F.col("t"), F.col("f")).alias("m")).first().m
    assert got == "text=[masked] fault near the [masked]; [masked] alarm"


def _tokens(text):
    import re
    t = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c)).lower()
    toks = re.findall(r"(?u)\b\w\w+\b", t)
    return toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]


def test_tfidf_matches_brute_force(spark):
    docs = {"n1": "Bearing noise, bearing hot. Lager geräusch", "n2": "Seal leak at the shaft seal",
            "n3": "Noise at bearing; seal ok", "n4": "a b"}
    texts = spark.createDataFrame(list(docs.items()), "note_id string, feature_text string")
    terms = N.note_terms(texts)
    vocab = N.fit_vocabulary(terms, len(docs), max_features=6)
    got = {(r.note_id, r.term): r.weight for r in N.tfidf_weights(terms, vocab).collect()}

    counts = {d: {} for d in docs}
    for d, t in docs.items():
        for tok in _tokens(t):
            counts[d][tok] = counts[d].get(tok, 0) + 1
    cf, df = {}, {}
    for c in counts.values():
        for k, v in c.items():
            cf[k] = cf.get(k, 0) + v
            df[k] = df.get(k, 0) + 1
    vocab_terms = sorted(cf, key=lambda k: (-cf[k], k))[:6]
    want = {}
    for d, c in counts.items():
        raw = {k: (1 + math.log(v)) * (math.log((1 + len(docs)) / (1 + df[k])) + 1) for k, v in c.items()
               if k in vocab_terms}
        norm = math.sqrt(sum(x * x for x in raw.values()))
        want.update({(d, k): x / norm for k, x in raw.items()})
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in got)


def test_grouped_split_keeps_orders_whole_and_labels_on_both_sides(spark):
    rows = []
    for o in range(60):
        for j in range(2):
            rows.append((f"N{o}-{j}", f"SO-{o:03d}", ["BEARING", "SEAL", "OTHER"][o % 3], ["LOW", "HIGH"][o % 2]))
    labeled = spark.createDataFrame(rows, "note_id string, service_order_id string, fault_label string, "
                                          "priority_label string")
    split = N.grouped_holdout_split(labeled).join(labeled, ["note_id", "service_order_id"])
    sides = split.groupBy("service_order_id").agg(F.count_distinct("split").alias("k"))
    assert sides.where(F.col("k") > 1).count() == 0
    test_orders = split.where(F.col("split") == "test").select("service_order_id").distinct().count()
    assert test_orders == 12
    for side in ("train", "test"):
        part = split.where(F.col("split") == side)
        assert part.select("fault_label").distinct().count() == 3
        assert part.select("priority_label").distinct().count() == 2
