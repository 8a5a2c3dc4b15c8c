"""Type-2 history of assets, as if a timestamp snapshot ran after every batch.

After each batch the staged asset set is the latest version per key among the
versions stored so far. A snapshot opens a version for a new key at its
`updated_at`, closes the open version of a key whose staged `updated_at` moved
strictly later and opens the next one at that instant, ignores changes without
a later timestamp, and would close keys that vanished (which cannot happen, as
stored versions are never removed). Keys whose `updated_at` never parses never
open.

Replaying every snapshot is unnecessary: the staged `updated_at` per key can
only grow from batch to batch, so a version opens exactly in the batches whose
best row beats everything stored in earlier batches. That is one aggregate per
(key, batch) and one window per key over those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldspark import catalog as C
from fieldspark.functions import columns as fc
from fieldspark.plans.staging import typed_fields
from fieldspark.sources import extracts as X

HISTORY_COLUMNS = (
    "asset_id", "site_id", "asset_type", "criticality", "asset_status", "serial_number",
    "updated_at", "valid_from", "valid_to",
)


def asset_history(stored_assets: DataFrame) -> DataFrame:
    """One row per asset version with its validity interval (open version: `valid_to` NULL)."""
    ds = C.dataset("assets")
    upd = fc.parse("updated_at", C.TIMESTAMP)
    rows = stored_assets.withColumn("_upd", upd).where(F.col("_upd").isNotNull())
    payload = [c for c in (*ds.field_names, *C.LINEAGE) if c != "asset_id"]
    best = F.max(F.struct(F.col("_upd"), F.col(C.SOURCE_FILE).alias("_f"), F.col(C.SOURCE_ROW).alias("_r"),
                          *[F.col(c) for c in payload])).alias("_b")
    per_batch = rows.groupBy("asset_id", X.BATCH_DATE).agg(best)
    earlier = Window.partitionBy("asset_id").orderBy(X.BATCH_DATE).rowsBetween(Window.unboundedPreceding, -1)
    opened = per_batch.withColumn("_prev", F.max("_b._upd").over(earlier)).where(
        F.col("_prev").isNull() | (F.col("_b._upd") > F.col("_prev"))
    )
    versions = opened.select("asset_id", X.BATCH_DATE, *[F.col(f"_b.{c}").alias(c) for c in payload],
                             F.col("_b._upd").alias("valid_from"))
    typed = typed_fields(versions, "assets").withColumn("valid_from", F.col("updated_at"))
    nxt = Window.partitionBy("asset_id").orderBy("valid_from")
    return typed.withColumn("valid_to", F.lead("valid_from").over(nxt)).select(*HISTORY_COLUMNS)


def snapshot_summary(history: DataFrame) -> DataFrame:
    return history.agg(
        F.count(F.lit(1)).alias("total_rows"),
        fc.count_if(F.col("valid_to").isNull()).alias("current_rows"),
    ).select("total_rows", "current_rows", (F.col("total_rows") - F.col("current_rows")).alias("historical_rows"))
