"""Telling rows with a repeated key from the rest without moving the rows.

Rules about repeated keys concern few rows of a table. Only an 8-byte hash of each
key is shuffled to find them, so a wide table stays where it is and the rule itself
runs on the rows that share a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldspark.session import cut


def split_repeated(df: DataFrame, key: list[Column]) -> tuple[DataFrame, DataFrame]:
    """The rows whose key no other row has, and all others.

    Rows with equal keys are always together in the second frame. A key whose hash
    another key shares goes there as well, so the second frame still has to be grouped by key.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*key))
    repeated = cut(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash"))
    return (hashed.join(repeated, "_hash", "left_anti").drop("_hash"),
            hashed.join(repeated, "_hash", "left_semi").drop("_hash"))
