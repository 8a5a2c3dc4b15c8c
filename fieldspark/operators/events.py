"""Next-event lookups without band joins, split so that a hot key spreads over many tasks.

"Does another event of the same key fall in (t, t + window]?" is answered by
the earliest candidate strictly after t. Time is cut into buckets (days by
default). Within a (key, bucket) probes and candidates are sorted together and
a running minimum over the following rows gives the next candidate in the same
bucket. Otherwise the answer is the earliest candidate of any later bucket of
the key, read from a small per-(key, bucket) aggregate (combined map-side, one
row per key and bucket). The result is exact, costs n log n within each
bucket instead of the n squared of a band self-join, and a key holding a third
of all rows is split across its buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 86400


def next_candidate_after(probes: DataFrame, candidates: DataFrame, keys: list[str], probe_time: str,
                         candidate_time: str, out: str = "next_candidate_at",
                         bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Probes with the earliest candidate time strictly after their probe time (NULL if none).

    `probes` keeps all its columns; `candidates` needs only the keys and its time.
    """
    def bucket(c: str):
        return F.floor(F.unix_seconds(F.col(c)) / F.lit(bucket_seconds)).cast("bigint")

    p = probes.withColumn("_t", F.col(probe_time)).withColumn("_kind", F.lit(1)).withColumn("_b", bucket("_t"))
    c = candidates.select(*keys, F.col(candidate_time).alias("_t")).where(F.col("_t").isNotNull()) \
        .withColumn("_kind", F.lit(0)).withColumn("_b", bucket("_t"))
    both = p.unionByName(c, allowMissingColumns=True)
    # Candidates at the same instant sort before the probe, so only strictly later ones follow it.
    after = Window.partitionBy(*keys, "_b").orderBy("_t", "_kind").rowsBetween(1, Window.unboundedFollowing)
    in_bucket = both.withColumn("_in", F.min(F.when(F.col("_kind") == 0, F.col("_t"))).over(after)) \
        .where(F.col("_kind") == 1)

    # One row per (key, bucket) that holds a probe or a candidate; a window over a key's buckets gives
    # the earliest candidate of any later bucket. The table is small: keys times buckets.
    cells = p.select(*keys, "_b", F.lit(None).cast("timestamp").alias("_first")).unionByName(
        c.select(*keys, "_b", F.col("_t").alias("_first"))).groupBy(*keys, "_b").agg(F.min("_first").alias("_first"))
    later = Window.partitionBy(*keys).orderBy("_b").rowsBetween(1, Window.unboundedFollowing)
    nxt = cells.withColumn("_later", F.min("_first").over(later)).select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_b").alias("_kb"), "_later")
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)] + [F.col("_b") == F.col("_kb")]
    joined = in_bucket.join(nxt, cond, "left")
    return joined.withColumn(out, F.coalesce(F.col("_in"), F.col("_later"))).drop(
        "_t", "_kind", "_b", "_in", "_later", "_kb", *[f"_k{i}" for i in range(len(keys))])
