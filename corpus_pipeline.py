"""From raw documents to packed training sequences.

Five stages, each applied to all that the stage before it kept:

1. leave out documents that score as toxic;
2. keep one document of those with equal texts;
3. keep one document of each group of near copies;
4. mix the sources so that rare ones weigh more, repeating documents within a limit;
5. cut and pack the documents into training sequences.

Stages return the columns of `documents`; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldspark.llm import exact_dedup, mixing, ngram_join, packing, toxicity
from fieldspark.llm.rows import keep_rows
from fieldspark.session import cut, discard

TOXIC_FROM = 0.7
MAX_REPEATS = 1.25


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the limit, by a model fitted on the labelled documents."""
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    whole = docs.select(F.struct("*").alias("row"), F.col("text"))
    return toxicity.score(whole, model).filter(F.col("toxicity") < TOXIC_FROM).select("row.*")


def drop_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each text."""
    kept = exact_dedup.equal_texts(docs).filter("kept").select("doc_id", "text_sha256")
    text = exact_dedup.sha256(exact_dedup.normalised(F.col("text")))
    return keep_rows(docs, kept, {"doc_id": F.col("doc_id"), "text_sha256": text})


def row_key() -> Column:
    """A number for each pair of id and text, in the order of the ids; without an id, hashes of the text alone.

    Ids may be missing or repeated, and then they do not tell documents apart.
    """
    number = "decimal(19,0)"
    high = F.coalesce(F.col("doc_id"), F.xxhash64(F.lit(1), F.col("text"))).cast(number)
    low = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).cast(number)
    return (high * F.lit(1 << 62).cast(number) + low).cast("decimal(38,0)")


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each group linked by near-equal sets of five-word shingles."""
    groups = ngram_join.similar_groups(docs.select(row_key().alias("key"), "text"), words=5, similarity=80, id_column="key")
    kept = groups.filter(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("key"))
    return keep_rows(docs, kept, {"key": row_key()})


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mixture; one that is passed twice has two rows."""
    return mixing.mix(docs, max_repeats=MAX_REPEATS).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents with their places in sequences."""
    return packing.pack_documents(docs, packing.tokenizer_json())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_equal),
    ("near_dedup", drop_similar),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over `documents.parquet`; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = None
    for name, stage in STAGES[:-1]:
        docs = cut(stage(spark, docs, folder))
        if written is not None:
            discard(written)
        written = docs
    return STAGES[-1][1](spark, docs, folder)
