"""Latest row per key as a plain aggregate.

`max(struct(order..., payload...))` picks the winning row per key with partial
(map-side) aggregation, so a key holding a third of all rows is combined
before the shuffle instead of being sorted in one task as a window would be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column], payload: list[str] | None = None) -> DataFrame:
    """One row per key: the row that is greatest by `order` (struct comparison, NULL lowest).

    `order` columns are compared left to right; put a not-null flag before a
    nullable column to sort NULLs last in descending sense.
    """
    payload = payload if payload is not None else [c for c in df.columns if c not in keys]
    order_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.max(F.struct(*order_fields, *[F.col(c).alias(c) for c in payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])
