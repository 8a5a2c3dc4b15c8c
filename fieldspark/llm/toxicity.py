"""Score documents for toxicity by their character n-grams.

The features are the distinct n-grams of three to five characters of a lower-cased text, hashed.
Each is scaled by its naive Bayes log-count ratio between toxic and other texts, and a logistic
regression over the scaled features gives the score. Only the n-grams that tell the classes apart
best enter the model, so a long text does not gather weight by its length alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldspark.llm.rows import arrow_map
from fieldspark.session import cut, discard

HASH_BITS = 20
SIZES = (3, 4, 5)
STRIDE = 1_000_000  # characters of a text that are hashed at once


@dataclass(frozen=True)
class ToxicityModel:
    """`weights` has one weight for each hashed n-gram, zero for those left out."""

    weights: np.ndarray
    bias: float



def hashed_ngrams(text: str):
    """Hashes of a text's n-grams, with repeats, as arrays of bounded size."""
    text = f" {text.lower()} "
    for at in range(0, len(text), STRIDE):
        part = text[at : at + STRIDE + SIZES[-1] - 1]
        chars = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        grams = chars
        for n in range(2, SIZES[-1] + 1):
            if len(chars) < n:
                break
            grams = grams[:-1] * np.uint32(0x01000193) + chars[n - 1 :]
            if n in SIZES:
                yield (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS)
    yield np.zeros(0, np.uint32)


def text_score(text: str | None, weights: np.ndarray, bias: float) -> float:
    """The probability that a text is toxic; a null text counts as empty."""
    hits = [grams[weights[grams] != 0] for grams in hashed_ngrams(text or "")]
    total = bias + float(weights[np.unique(np.concatenate(hits))].sum())
    return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def fit(docs: DataFrame, labels: DataFrame, label_column: str = "toxic", max_rows: int = 12_000,
        max_features: int = 2_000, steps: int = 300) -> ToxicityModel:
    """Fit on documents with a label of 0 or 1.

    At most `max_rows` labelled ids, drawn by hash, are used; a third of them may be toxic. Null ids
    and labels are left out, and an id with several labels counts as toxic if one says so. Without
    examples of both classes every text gets the share of toxic labels as its score, or 0.
    """
    known = (labels.filter(F.col("doc_id").isNotNull() & F.col(label_column).isNotNull())
             .groupBy("doc_id").agg((F.max(label_column) > 0).cast("int").alias("toxic")))
    order = F.xxhash64("doc_id", F.lit("toxicity"))
    drawn = (known.filter("toxic = 1").orderBy(order).limit(max_rows // 3)
             .union(known.filter("toxic = 0").orderBy(order).limit(max_rows - max_rows // 3)))
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("toxic", "text")

    def features():
        return lambda batch: {"toxic": batch.column(0), "grams": [
            np.unique(np.concatenate(list(hashed_ngrams(t or "")))).astype("<u4").tobytes() for t in batch.column(1).to_pylist()]}

    examples = cut(arrow_map(texts, features, "toxic int, grams binary"))
    size = 1 << HASH_BITS

    def totals(batches):
        counts = np.zeros((2, size), np.int32)
        rows = [0, 0]
        for batch in batches:
            for toxic, grams in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[toxic][np.frombuffer(grams, "<u4")] += 1
                rows[toxic] += 1
        yield pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), pa.array(rows, pa.int64()),
                                          pa.array([c.tobytes() for c in counts], pa.binary())], ["toxic", "n", "counts"])

    number, counts = np.zeros(2), np.zeros((2, size))
    for row in examples.coalesce(4).mapInArrow(totals, "toxic int, n long, counts binary").toLocalIterator():
        number[row.toxic] += row.n
        counts[row.toxic] += np.frombuffer(row.counts, np.int32)
    weights = np.zeros(size, np.float32)
    if not number.all():
        discard(examples)
        share = np.clip(number[1] / max(1, number.sum()), 1e-12, 1 - 1e-12)
        return ToxicityModel(weights, float(np.log(share / (1 - share))))

    ratio = np.log((counts[1] + 0.5) / (number[1] + 1)) - np.log((counts[0] + 0.5) / (number[0] + 1))
    seen, share = counts.sum(0), number[1] / number.sum()
    surprise = np.abs(counts[1] - seen * share) / np.sqrt(seen * share * (1 - share) + 1e-9)
    chosen = np.sort(np.argsort(-surprise, kind="stable")[:max_features])

    def columns():
        return lambda batch: {"toxic": batch.column(0), "used": [
            np.flatnonzero(np.isin(chosen, np.frombuffer(g, "<u4"), kind="table")).astype("<u2").tobytes()
            for g in batch.column(1).to_pylist()]}

    table = arrow_map(examples, columns, "toxic int, used binary").toArrow()
    discard(examples)
    used = [np.frombuffer(g, "<u2") for g in table["used"].to_pylist()]
    coefficients, bias = _logistic(used, table["toxic"].to_numpy(), ratio[chosen], steps)
    weights[chosen] = coefficients * ratio[chosen]
    return ToxicityModel(weights, bias)


def _logistic(used: list[np.ndarray], toxic: np.ndarray, ratio: np.ndarray, steps: int) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient steps of adaptive length; toxic rows weigh more the rarer they are."""
    column = np.concatenate(used)
    row = np.repeat(np.arange(len(used)), [len(u) for u in used])
    value = ratio[column]
    weight = np.where(toxic == 1, ((toxic == 0).sum() / toxic.sum()) ** 0.5, 1.0) / len(toxic)
    w, b, w_sum, b_sum = np.zeros(len(ratio)), 0.0, np.full(len(ratio), 1e-8), 1e-8
    for _ in range(steps):
        total = np.bincount(row, w[column] * value, len(toxic)) + b
        error = (1 / (1 + np.exp(-np.clip(total, -50, 50))) - toxic) * weight
        slope = np.bincount(column, error[row] * value, len(ratio)) + 1e-5 * w
        w_sum += slope**2
        b_sum += error.sum() ** 2
        w -= 0.1 * slope / np.sqrt(w_sum)
        b -= 0.1 * error.sum() / np.sqrt(b_sum)
    return w, float(b)


def score(docs: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "toxicity") -> DataFrame:
    """Add the score, from 0 to 1, of every whole text. Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: text_score(text, *shared.value))

    return docs.withColumn(score_column, scored(F.col(text_column)))
