"""Insert-only loading of validated extracts: record hashes, stored versions, quarantine and audit.

Batches (extract weeks) load in date order. An accepted row is stored when no
earlier row, in this or an earlier batch, carried the same record hash; so a
replay or an in-batch repeat loads nothing, a changed row becomes a new
version, and a row that reverts to older content is skipped. All of this is
one aggregation per dataset over every batch at once: the first row of each
hash in delivery order is the stored one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldspark import catalog as C
from fieldspark.functions import columns as fc
from fieldspark.operators.repeats import split_repeated
from fieldspark.plans.validation import ValidationResult
from fieldspark.sources import extracts as X

RECORD_HASH = "record_hash"
BUSINESS_IDENTIFIER = "business_identifier"


def record_hashes(raw: DataFrame, name: str) -> DataFrame:
    """Content hash and business identifier of every distinct source record."""
    return (
        raw.dropDuplicates(list(C.LINEAGE))
        .select(C.SOURCE_FILE, C.SOURCE_ROW,
                X.business_identifier(name).alias(BUSINESS_IDENTIFIER),
                X.record_hash(name).alias(RECORD_HASH))
    )


def stored_versions(accepted: DataFrame, name: str) -> DataFrame:
    """The rows an insert-only merge on the record hash stores, loading batches in order.

    Per hash only the first delivered row survives. Rows whose content is not
    repeated stay where they are. For the others the reduction is a plain
    aggregate (min over the delivery position), so a hash repeated millions of
    times is combined map-side before the shuffle.
    """
    ds = C.dataset(name)
    alone, repeated = split_repeated(accepted, [fc.text(f) for f in ds.field_names])
    columns = (*ds.field_names, *C.LINEAGE, X.BATCH_DATE)
    hashed = repeated.withColumn(RECORD_HASH, X.record_hash(name))
    first = F.min(F.struct(X.BATCH_DATE, C.SOURCE_FILE, C.SOURCE_ROW, *ds.field_names)).alias("_first")
    return alone.select(X.record_hash(name).alias(RECORD_HASH), *columns).unionByName(
        hashed.groupBy(RECORD_HASH).agg(first).select(RECORD_HASH, *[F.col(f"_first.{c}").alias(c) for c in columns]))


def quarantine(result: ValidationResult) -> DataFrame:
    """One row per issue of each rejected record, with the record as received (sorted-key JSON)."""
    parts = []
    for name in result.rows:
        rec = result.rows[name].select(*C.dataset(name).field_names, *C.LINEAGE)
        rejected = result.rejections(name).select("dataset", X.BATCH_DATE, *C.LINEAGE, "issues")
        parts.append(rejected.join(rec, list(C.LINEAGE)).select(
            "dataset", X.BATCH_DATE, C.SOURCE_FILE, C.SOURCE_ROW,
            F.nullif(X.business_identifier(name), F.lit("")).alias(BUSINESS_IDENTIFIER),
            X.record_json(name).alias("record_json"), F.explode("issues").alias("issue"),
        ).select("dataset", X.BATCH_DATE, C.SOURCE_FILE, C.SOURCE_ROW, "issue.field", "issue.code",
                 BUSINESS_IDENTIFIER, "record_json"))
    return reduce(DataFrame.unionByName, parts)


def load_status(rejected: str, skipped: str):
    """COMPLETED, suffixed by what happened to the rows that were not loaded."""
    r, s = F.col(rejected) > 0, F.col(skipped) > 0
    return (
        F.when(r & s, "COMPLETED_WITH_REJECTIONS_AND_SKIPS")
        .when(r, "COMPLETED_WITH_REJECTIONS")
        .when(s, "COMPLETED_WITH_SKIPS")
        .otherwise("COMPLETED")
    )


def dataset_load_audit(result: ValidationResult, stored: dict[str, DataFrame]) -> DataFrame:
    """Per batch and dataset: received, rejected, loaded and skipped rows with the load status."""
    parts = []
    for name in C.DATASET_NAMES:
        received = result.received(name).groupBy(X.BATCH_DATE).agg(F.count(F.lit(1)).alias("received"))
        rejected = result.rejections(name).groupBy(X.BATCH_DATE).agg(F.count(F.lit(1)).alias("rejected"))
        loaded = stored[name].groupBy(X.BATCH_DATE).agg(F.count(F.lit(1)).alias("loaded"))
        parts.append(
            received.join(rejected, X.BATCH_DATE, "left").join(loaded, X.BATCH_DATE, "left")
            .select(X.BATCH_DATE, F.lit(name).alias("dataset"), "received",
                    F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
                    F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"))
        )
    audit = reduce(DataFrame.unionByName, parts)
    audit = audit.withColumn("skipped", F.col("received") - F.col("rejected") - F.col("loaded"))
    return audit.withColumn("status", load_status("rejected", "skipped")).select(
        X.BATCH_DATE, "dataset", F.col("received").cast("bigint").alias("received"), "rejected", "loaded",
        F.col("skipped").cast("bigint").alias("skipped"), "status",
    )


def batch_summary(audit: DataFrame) -> DataFrame:
    """One run summary row per batch; skips never change the status."""
    s = audit.groupBy(X.BATCH_DATE).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("received", "rejected", "loaded", "skipped")]
    )
    return s.withColumn(
        "status", F.when(F.col("rejected") > 0, "COMPLETED_WITH_REJECTIONS").otherwise("COMPLETED")
    ).select(X.BATCH_DATE, "received", "rejected", "loaded", "skipped", "status")
