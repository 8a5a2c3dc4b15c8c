"""CSV and JSON sinks for tables handed to other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def csv_ready(df: DataFrame, order_by: list[str] | None = None, sample: int | None = None) -> DataFrame:
    """Columns in declared order as text: NULL as empty, UTC timestamps ending in Z.

    With `sample`, only the first N rows by `order_by` are kept (a sampling
    feature, so the limit is the point).
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = F.date_format(c, TIMESTAMP_TEXT)
        elif not isinstance(f.dataType, T.StringType):
            c = c.cast("string")
        cols.append(F.coalesce(c, F.lit("")).alias(f.name))
    out = df.select(*cols)
    if sample is not None:
        if not order_by:
            raise ValueError("a sample needs an order")
        out = out.orderBy(*order_by).limit(sample)
    return out


def write_csv(df: DataFrame, path: str, order_by: list[str] | None = None, sample: int | None = None) -> None:
    """Write a table as CSV with a header; empty text stays empty, never quoted NULL."""
    (
        csv_ready(df, order_by, sample)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .csv(path)
    )


def write_json(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)
