"""Exact percentiles of large groups without holding a group in one task.

Equal values are counted first, so a value that half of a group shares is one row. The counts of value
ranges then tell which range holds the wanted rank, and only that range is put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentile(df: DataFrame, group: str, value: str, p: float, out: str, width: float = 1.0) -> DataFrame:
    """`group` and its linearly interpolated percentile, at rank `p * (n - 1)`. Null values are left out.

    `width` is the length of the value ranges: a few thousand distinct values should fit into one.
    """
    values = (df.where(F.col(value).isNotNull()).groupBy(group, F.col(value).cast("double").alias("_v"))
              .agg(F.count(F.lit(1)).alias("_n")).withColumn("_range", F.floor(F.col("_v") / F.lit(width))))
    ranges = values.groupBy(group, "_range").agg(F.sum("_n").alias("_size"))
    upto = Window.partitionBy(group).orderBy("_range")
    rank = F.lit(p) * (F.sum("_size").over(Window.partitionBy(group)) - 1)
    wanted = ranges.select(F.col(group).alias("_group"), F.col("_range").alias("_wanted"), rank.alias("_rank"),
                           (F.sum("_size").over(upto) - F.col("_size")).alias("_before"), "_size").where(
        (F.col("_before") <= F.ceil("_rank")) & (F.col("_before") + F.col("_size") > F.floor("_rank")))
    inside = values.join(wanted, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_wanted")))
    order = Window.partitionBy(group, "_range").orderBy("_v")
    last = F.col("_before") + F.sum("_n").over(order) - 1

    def at(position):
        return F.max(F.when((position <= F.col("_last")) & (position > F.col("_last") - F.col("_n")), F.col("_v")))

    found = inside.withColumn("_last", last).groupBy(group).agg(
        at(F.floor("_rank")).alias("_low"), at(F.ceil("_rank")).alias("_high"), F.first("_rank").alias("_rank"))
    share = F.col("_rank") - F.floor("_rank")
    return found.select(group, F.when(F.col("_low") == F.col("_high"), F.col("_low")).otherwise(
        (1 - share) * F.col("_low") + share * F.col("_high")).alias(out))
