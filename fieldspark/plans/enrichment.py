"""Technician-note enrichment: labels, text features, classifiers, scoring and publication.

Labels come from the data itself: a note's fault label is the fault category
of its order's case. Features are word unigram and bigram TF-IDF weights,
computed relationally (term counts, document frequencies and a vocabulary of
bounded size) and packed into sparse vectors only at the end. Two class-
balanced multinomial logistic regressions (fault, priority) are fitted with
MLlib, evaluated on a holdout of whole service orders, then refitted on all
notes to score every note.
"""

from __future__ import annotations

import math
import unicodedata

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldspark import catalog as C
from fieldspark.functions import columns as fc

MODEL_VERSION = "tfidf-logreg-v1"
SPLIT_SEED = 20260806
TEST_SHARE = 0.2
SPLIT_ATTEMPTS = 50
MAX_FEATURES = 12000
TOKEN_PATTERN = r"(?U)\b\w\w+\b"
PRIORITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")

# Component and owning team of each fault category, as published with the predictions.
COMPONENT_BY_FAULT = {
    "BEARING": "drive-end bearing",
    "VIBRATION": "rotor and bearing assembly",
    "OVERHEATING": "thermal protection circuit",
    "LUBRICATION": "lubrication system",
    "SEAL": "shaft seal",
    "ELECTRICAL": "motor terminal assembly",
    "CONTROL_SYSTEM": "control cabinet",
    "PRESSURE": "pressure regulation valve",
    "FLOW": "flow path and filter",
    "INSPECTION": "external casing and mounts",
    "OTHER": "serviceable assembly",
}
TEAM_BY_FAULT = {
    "BEARING": "MECHANICAL_SERVICE",
    "VIBRATION": "RELIABILITY_ENGINEERING",
    "OVERHEATING": "MECHANICAL_SERVICE",
    "LUBRICATION": "MECHANICAL_SERVICE",
    "SEAL": "MECHANICAL_SERVICE",
    "ELECTRICAL": "ELECTRICAL_SERVICE",
    "CONTROL_SYSTEM": "AUTOMATION_SERVICE",
    "PRESSURE": "MECHANICAL_SERVICE",
    "FLOW": "PROCESS_SERVICE",
    "INSPECTION": "FIELD_INSPECTION",
    "OTHER": "GENERAL_SERVICE",
}


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, key)


# -- labelled notes -----------------------------------------------------------
def triage_priority(criticality: Column, order_type: Column, note_type: Column, fault: Column) -> Column:
    """Rule-based triage priority; the first matching rule wins."""
    return (
        F.when((order_type == "EMERGENCY_REPAIR") | (criticality == "CRITICAL"), "CRITICAL")
        .when((criticality == "HIGH") | fault.isin("CONTROL_SYSTEM", "ELECTRICAL", "OVERHEATING"), "HIGH")
        .when((criticality == "MEDIUM") | note_type.isin("DIAGNOSIS", "REPAIR"), "MEDIUM")
        .otherwise("LOW")
    )


def _note_context(notes: DataFrame, orders: DataFrame, assets: DataFrame, cases: DataFrame) -> DataFrame:
    o = orders.select("service_order_id", "case_id", F.col("asset_id").alias("_asset"), "order_type",
                      F.lit(True).alias("_order_found"))
    a = assets.select(F.col("asset_id").alias("_asset"), "asset_type", "criticality", F.lit(True).alias("_asset_found"))
    c = cases.select("case_id", F.col("fault_category").alias("_case_fault"))
    return (
        notes.select("note_id", "service_order_id", "note_type", "note_text")
        .join(o, "service_order_id", "left").join(a, "_asset", "left").join(c, "case_id", "left")
    )


def labeling_errors(notes: DataFrame, orders: DataFrame, assets: DataFrame, cases: DataFrame) -> DataFrame:
    """Notes that cannot be labelled, with the reason."""
    ctx = _note_context(notes, orders, assets, cases)
    reason = (
        F.when(F.col("_order_found").isNull(), "UNKNOWN_SERVICE_ORDER")
        .when(F.col("_asset_found").isNull(), "UNKNOWN_ASSET")
        .when(fc.is_blank("note_text"), "BLANK_NOTE_TEXT")
    )
    return ctx.select("note_id", "service_order_id", reason.alias("error")).where(F.col("error").isNotNull())


def labeled_notes(notes: DataFrame, orders: DataFrame, assets: DataFrame, cases: DataFrame) -> DataFrame:
    ctx = _note_context(notes, orders, assets, cases).where(
        F.col("_order_found") & F.col("_asset_found") & ~fc.is_blank("note_text")
    )
    fault = F.when(F.col("case_id").isNull(), "INSPECTION").otherwise(F.coalesce(F.col("_case_fault"), F.lit("OTHER")))
    df = ctx.withColumn("fault_label", fault).withColumn("note_text", fc.strip("note_text"))
    return df.select(
        "note_id", "service_order_id", "case_id", "note_type", "asset_type", "criticality", "order_type", "note_text",
        "fault_label",
        triage_priority(F.col("criticality"), F.col("order_type"), F.col("note_type"), F.col("fault_label"))
        .alias("priority_label"),
    )


# -- feature text ---------------------------------------------------------------
def feature_text() -> Column:
    parts = [F.concat(F.lit(f"{n}="), F.coalesce(F.col(c), F.lit(""))) for n, c in (
        ("note_type", "note_type"), ("asset_type", "asset_type"), ("criticality", "criticality"),
        ("order_type", "order_type"), ("text", "note_text"))]
    return F.concat_ws(" ", *parts)


def _regex_quote(c: Column) -> Column:
    return F.concat(F.lit(r"\Q"), F.replace(c, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def masked_text(text: Column, fault: Column) -> Column:
    """Replace the fault name (underscore and space forms) and its component, longest first, case-insensitively."""
    component = F.lower(_lookup(COMPONENT_BY_FAULT, fault))
    phrases = F.array_distinct(F.array(F.lower(fault), F.lower(F.regexp_replace(fault, "_", " ")), component))
    phrases = F.array_sort(F.array_compact(phrases), lambda a, b: F.when(F.length(a) > F.length(b), -1)
                           .when(F.length(a) < F.length(b), 1).otherwise(0))
    return F.aggregate(phrases, text, lambda acc, p: F.regexp_replace(acc, F.concat(F.lit("(?i)"), _regex_quote(p)),
                                                                       F.lit("[masked]")))


def note_feature_text(labeled: DataFrame) -> DataFrame:
    return labeled.select("note_id", feature_text().alias("feature_text"), "fault_label").select(
        "note_id", "feature_text", masked_text(F.col("feature_text"), F.col("fault_label")).alias("masked_text"))


# -- grouped holdout -------------------------------------------------------------
def _order_hash(seed: int, attempt: int) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(str(attempt)), F.col("service_order_id")))
    return F.conv(F.substring(h, 1, 15), 16, 10).cast("bigint")


def _kth_smallest(values: DataFrame, col: str, k: int) -> int:
    """Exact k-th smallest value (1-based) of a large column: a radix pass over the top bits, then
    an ordered pass over the one bucket that holds it. Only bucket counts reach the driver."""
    bucket = F.shiftright(F.col(col), 44)
    counts = sorted((r[0], r[1]) for r in values.groupBy(bucket.alias("b")).count().collect())
    seen = 0
    for b, n in counts:
        if seen + n >= k:
            inside = values.where(bucket == b).orderBy(col).limit(k - seen).agg(F.max(col)).first()[0]
            return int(inside)
        seen += n
    raise ValueError("k exceeds the number of values")


def grouped_holdout_split(labeled: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE,
                          attempts: int = SPLIT_ATTEMPTS) -> DataFrame:
    """Whole service orders go to test or train; the first of up to `attempts` candidate splits
    that has every fault and priority label on both sides wins."""
    orders = labeled.select("service_order_id").distinct().cache()
    n = orders.count()
    k = int(math.floor(n * test_share + 0.5))
    need_f = labeled.select("fault_label").distinct().count()
    need_p = labeled.select("priority_label").distinct().count()
    try:
        for attempt in range(attempts):
            hashed = orders.withColumn("_h", _order_hash(seed, attempt))
            threshold = _kth_smallest(hashed, "_h", k) if k > 0 else None
            side = F.when(F.col("_h") <= threshold, "test").otherwise("train") if threshold is not None \
                else F.lit("train")
            split = labeled.join(hashed.withColumn("split", side).select("service_order_id", "split"),
                                 "service_order_id")
            cover = split.groupBy("split").agg(F.count_distinct("fault_label").alias("f"),
                                               F.count_distinct("priority_label").alias("p")).collect()
            sides = {r["split"]: (r["f"], r["p"]) for r in cover}
            if sides.get("train") == (need_f, need_p) and sides.get("test") == (need_f, need_p):
                return split.select("note_id", "service_order_id", "split")
    finally:
        orders.unpersist()
    raise RuntimeError("no grouped split has every label on both sides")


# -- TF-IDF ---------------------------------------------------------------------
@F.pandas_udf(T.StringType())
def strip_accents(s: pd.Series) -> pd.Series:
    """Unicode accent stripping (decompose, drop combining marks); not available as a Spark built-in."""
    def one(t):
        if t is None:
            return None
        return "".join(ch for ch in unicodedata.normalize("NFKD", t) if not unicodedata.combining(ch))
    return s.map(one)


def note_terms(texts: DataFrame, text_col: str = "feature_text") -> DataFrame:
    """(note_id, term, tf): word tokens of 2+ characters and adjacent token pairs."""
    toks = F.regexp_extract_all(F.lower(strip_accents(F.col(text_col))), F.lit(TOKEN_PATTERN), 0)
    df = texts.select("note_id", toks.alias("t"))
    pairs = F.zip_with(F.col("t"), F.slice(F.col("t"), 2, 1 << 30), lambda a, b: F.concat_ws(" ", a, b))
    terms = F.concat(F.col("t"), F.filter(pairs, lambda x: x.contains(" ")))
    return df.select("note_id", F.explode(terms).alias("term")).groupBy("note_id", "term").agg(
        F.count(F.lit(1)).alias("tf"))


def fit_vocabulary(terms: DataFrame, n_docs: int, max_features: int = MAX_FEATURES) -> DataFrame:
    """The `max_features` most frequent terms (ties by term) with their index and idf.

    The vocabulary is bounded by `max_features`, so it is safe to broadcast.
    """
    stats = terms.groupBy("term").agg(F.sum("tf").alias("cf"), F.count(F.lit(1)).alias("df"))
    top = stats.orderBy(F.desc("cf"), F.asc("term")).limit(max_features)
    idf = F.log(F.lit(1.0 + n_docs) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return top.withColumn("index", (F.row_number().over(Window.orderBy("term")) - 1).cast("int")).select(
        "term", "index", idf.alias("idf"))


def tfidf_weights(terms: DataFrame, vocab: DataFrame) -> DataFrame:
    """(note_id, term, index, weight): sublinear tf times idf, scaled to unit length per note."""
    w = terms.join(F.broadcast(vocab), "term").withColumn(
        "raw", (F.lit(1.0) + F.log(F.col("tf").cast("double"))) * F.col("idf"))
    norms = w.groupBy("note_id").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("_norm"))
    return w.join(norms, "note_id").select("note_id", "term", "index", (F.col("raw") / F.col("_norm")).alias("weight"))


def _pack(size: int):
    @F.udf(VectorUDT())
    def pack(idx, val):
        pairs = sorted(zip(idx or [], val or []))
        return SparseVector(size, [i for i, _ in pairs], [v for _, v in pairs])
    return pack


def feature_vectors(notes: DataFrame, weights: DataFrame, size: int) -> DataFrame:
    """One sparse vector per note (notes without a vocabulary term get an empty vector)."""
    packed = weights.groupBy("note_id").agg(F.collect_list("index").alias("_i"), F.collect_list("weight").alias("_v"))
    return notes.join(packed, "note_id", "left").withColumn("features", _pack(size)("_i", "_v")).drop("_i", "_v")


# -- classifiers ------------------------------------------------------------------
def _balanced(df: DataFrame, label: str) -> DataFrame:
    """Class weights n / (classes * class size), so every class weighs the same in total."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    n, k = df.count(), counts.count()
    return df.join(F.broadcast(counts), label).withColumn("weight", F.lit(float(n)) / (F.lit(float(k)) * F.col("_c")))


def fit_classifier(train: DataFrame, label: str, classes: list[str], max_iter: int = 2000):
    """Multinomial logistic regression equivalent to an L2 penalty with C = 1 on balanced weights."""
    if train.count() < 20 or train.select(label).distinct().count() < 2:
        raise ValueError(f"{label}: at least 20 rows and 2 labels are needed to train")
    index = {c: i for i, c in enumerate(classes)}
    lab = _lookup({k: str(v) for k, v in index.items()}, F.col(label)).cast("double")
    data = _balanced(train, label).withColumn("label", lab)
    n = data.count()
    lr = LogisticRegression(family="multinomial", weightCol="weight", regParam=1.0 / n, elasticNetParam=0.0,
                            standardization=False, maxIter=max_iter, tol=1e-6)
    return lr.fit(data.select("features", "label", "weight"))


def _top_probability(margins: Column, top: Column) -> Column:
    return 1.0 / F.aggregate(margins, F.lit(0.0), lambda total, margin: total + F.exp(margin - top))


def predict(models: dict, notes: DataFrame, weights: DataFrame) -> DataFrame:
    """The likeliest class of each note and its probability, for every kind of label at once.

    `models` maps a kind to its logistic regression and class names. Term weights meet the coefficients of
    their term and are summed per note and class, so no vectors are built. The coefficients, one row a term of
    the vocabulary, are as bounded as that is. A note without a known term is scored by the intercepts alone.
    """
    spark = notes.sparkSession
    matrices = [model.coefficientMatrix.toArray().T.tolist() for model, _ in models.values()]
    terms = spark.createDataFrame(
        [(i, *rows) for i, rows in enumerate(zip(*matrices))],
        "index int, " + ", ".join(f"{kind} array<double>" for kind in models))
    names = {kind: [f"_{kind}_{i}" for i in range(len(model.interceptVector))] for kind, (model, _) in models.items()}
    sums = [F.sum(F.col("weight") * F.col(kind)[i]).alias(name) for kind in models for i, name in enumerate(names[kind])]
    totals = weights.join(F.broadcast(terms), "index").groupBy("note_id").agg(*sums)
    out = notes.select("note_id").join(totals, "note_id", "left")
    for kind, (model, _) in models.items():
        margins = [F.coalesce(name, F.lit(0.0)) + F.lit(float(base)) for name, base in zip(names[kind], model.interceptVector)]
        out = out.withColumn(f"_{kind}", F.array(*margins))
    shown = []
    for kind, (_, classes) in models.items():
        margins, top = F.col(f"_{kind}"), F.array_max(f"_{kind}")
        shown += [F.element_at(F.array(*[F.lit(c) for c in classes]), F.array_position(margins, top).cast("int")).alias(f"predicted_{kind}"),
                  F.round(_top_probability(margins, top), 6).alias(f"{kind}_confidence")]
    return out.select("note_id", *shown)


def classification_quality(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """rows, accuracy and macro F1 (a class with no predictions scores 0)."""
    per_class = df.select(F.col(actual).alias("c"), F.lit(1).alias("support"), F.lit(0).alias("pred"),
                          (F.col(actual) == F.col(predicted)).cast("int").alias("tp")).unionByName(
        df.select(F.col(predicted).alias("c"), F.lit(0).alias("support"), F.lit(1).alias("pred"),
                  F.lit(0).alias("tp"))
    ).groupBy("c").agg(F.sum("support").alias("s"), F.sum("pred").alias("p"), F.sum("tp").alias("tp"))
    f1 = F.coalesce(F.try_divide(2.0 * F.col("tp"), F.col("s") + F.col("p")), F.lit(0.0))
    macro = per_class.agg(F.avg(f1).alias("macro_f1"))
    acc = df.agg(F.count(F.lit(1)).alias("rows"),
                 fc.safe_divide(fc.count_if(F.col(actual) == F.col(predicted)), F.count(F.lit(1))).alias("accuracy"))
    return acc.crossJoin(macro)


def enrichment_quality(pred: DataFrame) -> DataFrame:
    """One row of quality measures of structured output that carries `fault_label` and `priority_label`."""
    fault = classification_quality(pred, "fault_label", "predicted_fault")
    prio = classification_quality(pred, "priority_label", "predicted_priority")
    comp, team = _lookup(COMPONENT_BY_FAULT, F.col("fault_label")), _lookup(TEAM_BY_FAULT, F.col("fault_label"))
    rest = pred.agg(
        F.avg((F.col("component") == comp).cast("double")).alias("component_accuracy"),
        F.avg((F.col("team") == team).cast("double")).alias("team_accuracy"),
        F.avg(F.col("output_valid").cast("double")).alias("validity_rate"),
    ).withColumn("failure_rate", F.lit(1.0) - F.col("validity_rate"))
    return fault.select(F.col("rows").alias("holdout_rows"), F.col("macro_f1").alias("fault_macro_f1"),
                        F.col("accuracy").alias("fault_accuracy")).crossJoin(
        prio.select(F.col("macro_f1").alias("priority_macro_f1"), F.col("accuracy").alias("priority_accuracy"))
    ).crossJoin(rest)


# -- structured output --------------------------------------------------------------
def structured_enrichment(scored: DataFrame, scored_at: Column, model_version: str = MODEL_VERSION) -> DataFrame:
    fault, prio = F.col("predicted_fault"), F.col("predicted_priority")
    component, team = _lookup(COMPONENT_BY_FAULT, fault), _lookup(TEAM_BY_FAULT, fault)
    summary = F.format_string(
        "%s note indicates %s at the %s. Route to %s with %s priority.",
        F.initcap(F.col("note_type")), F.lower(F.regexp_replace(fault, "_", " ")), component,
        F.lower(F.regexp_replace(team, "_", " ")), F.lower(prio),
    )
    return scored.select(
        "note_id", F.lit(model_version).alias("model_version"), "predicted_fault", "fault_confidence",
        "predicted_priority", "priority_confidence", component.alias("component"), team.alias("team"),
        summary.alias("summary"), scored_at.alias("scored_at"),
    )


def output_valid() -> Column:
    """Ids, version, summary and time present; labels known; component and team match; confidences in [0, 1]."""
    fault = F.col("predicted_fault")
    ok = (
        (F.coalesce(F.col("note_id"), F.lit("")) != "") & (F.coalesce(F.col("model_version"), F.lit("")) != "")
        & fault.isin(*C.FAULT_CATEGORIES) & F.col("predicted_priority").isin(*PRIORITIES)
        & (F.col("component") == _lookup(COMPONENT_BY_FAULT, fault))
        & (F.col("team") == _lookup(TEAM_BY_FAULT, fault))
        & ~fc.is_blank("summary") & F.col("scored_at").isNotNull()
        & F.col("fault_confidence").between(0.0, 1.0) & F.col("priority_confidence").between(0.0, 1.0)
    )
    return F.coalesce(ok, F.lit(False))


def validate_predictions(pred: DataFrame) -> DataFrame:
    return pred.withColumn("output_valid", output_valid())


def upsert_predictions(target: DataFrame | None, batch: DataFrame, keys: tuple[str, ...] = ("note_id", "model_version")
                       ) -> DataFrame:
    """Rows of `batch` replace matching rows of `target`; the rest are inserted. An empty batch is an error."""
    if batch.isEmpty():
        raise ValueError("refusing to publish an empty prediction batch")
    if target is None:
        return batch
    return target.join(batch.select(*keys), list(keys), "left_anti").unionByName(batch)
