"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_rows(docs: DataFrame, kept: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """The rows of `docs` whose keys stand in `kept`, one row per key, with the columns of `docs`.

    `keys` maps each column of `kept` to an expression over `docs`. Nulls match nulls. The whole
    row travels as one struct, so its column names cannot clash with the keys.
    """
    left = docs.select(F.struct("*").alias("row"), *[e.alias(f"key_{k}") for k, e in keys.items()])
    right = kept.select(*[F.col(k).alias(f"kept_{k}") for k in keys]).distinct()
    same = [F.col(f"key_{k}").eqNullSafe(F.col(f"kept_{k}")) for k in keys]
    names = [f"key_{k}" for k in keys]
    nth = F.row_number().over(Window.partitionBy(*names).orderBy(*names))
    return left.join(right, same, "left_semi").withColumn("nth", nth).filter("nth = 1").select("row.*")


def release_memory() -> None:
    """Give back what Arrow keeps for later batches: Spark holds on to the Python worker for other tasks."""
    pa.default_memory_pool().release_unused()


def arrow_map(df: DataFrame, convert: Callable[[], Callable[[pa.RecordBatch], dict]], schema: str) -> DataFrame:
    """Apply a function to every Arrow batch. `convert` runs once per task and returns that function,
    which returns the columns of the result by name."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = convert()
        for batch in batches:
            columns = apply(batch)
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in target], schema=target)
        release_memory()

    return df.mapInArrow(run, schema)
