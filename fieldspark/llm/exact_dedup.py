"""Find documents with equal texts and keep the one with the smallest id.

Copies are combined in three steps, and each compares the full texts, not their digests alone. A
task combines its own copies, then the copies of some tasks meet under a salted key, then one row
per salt meets in the end. However many copies a text has, a task sees no more than one row for each
task or salt before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldspark.session import cut

SALTS = 16


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def equal_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", digest=sha256) -> DataFrame:
    """One row per document: `doc_id, keep_id, group_size, kept, text_sha256`.

    Null texts equal empty ones. `keep_id` is the smallest id of the group, null only if all its ids
    are null. Repeated rows count each and share a group; rows that repeat the kept id are all marked
    kept. `digest` only speeds up the search: texts that share a digest but differ stay apart.
    """
    text = normalised(F.col(text_column))
    keyed = docs.select(F.col(id_column).alias("doc_id"), text.alias("norm"), digest(text).alias("digest"))
    salted = keyed.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(SALTS)))
    merged = salted.groupBy("digest", "norm", "salt").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("n"))
    groups = merged.groupBy("digest", "norm").agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    shared = cut(groups.select("digest", "keep_id", "group_size", sha256(F.col("norm")).alias("text_sha256")))

    same_digest = shared.groupBy("digest").count().filter("count > 1")
    if same_digest.isEmpty():
        found = keyed.select("doc_id", "digest").join(shared, "digest")
    else:  # different texts with one digest: tell them apart by the texts themselves
        found = keyed.select("doc_id", "norm").join(
            groups.select("norm", "keep_id", "group_size", sha256(F.col("norm")).alias("text_sha256")), "norm")
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        "text_sha256")
