"""Merging overlapping or touching intervals into islands, per key, and the best interval that covers a day.

Both split a hot key. Merging works within buckets of start times first. What
passes between the buckets of a key is one row for each of them: the greatest
end so far, and the start of the island that is still open.

Finding the best cover cuts every interval into aligned blocks of 1, 2, 4, ...
days, at most two of each length. Each block keeps its best interval, and a day
looks only at the blocks that hold it, one for each length. So days never meet
the many intervals of their key, and no list of these is held anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 86400
LONGEST = 14  # the longest blocks have 2 ** 14 days, 45 years; longer intervals have several of them


def merge_intervals(df: DataFrame, key: str, start: str, end: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """One row per island: key, island_start, island_end and the number of intervals merged."""
    bucket = F.floor(F.unix_seconds(F.col(start)) / F.lit(bucket_seconds)).cast("bigint")
    order = Window.partitionBy(key, "_bucket").orderBy(start, end)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.col(start) > F.col("_reach"), F.lit(True)).cast("int")
    pieces = (
        df.select(key, start, end, bucket.alias("_bucket"))
        .withColumn("_reach", F.max(end).over(earlier))
        .withColumn("_nth", F.sum(begins).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(key, "_bucket", "_nth")
        .agg(F.min(start).alias("_start"), F.max(end).alias("_end"), F.count(F.lit(1)).alias("_count"))
    )
    # Pieces of a bucket lie apart, so those that start within the reach of earlier buckets come first and
    # belong to the island open there; each later one opens an island.
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    opened = F.when(F.coalesce(F.col("_last") > F.col("_carried"), F.lit(True)), F.col("_last"))
    carried = (
        pieces.groupBy(key, "_bucket").agg(F.max("_end").alias("_max"), F.max("_start").alias("_last"))
        .withColumn("_carried", F.max("_max").over(before))
        .withColumn("_open", F.max(opened).over(before))
        .select(F.col(key).alias("_key"), F.col("_bucket").alias("_of"), "_carried", "_open")
    )
    joined = pieces.join(carried, F.col(key).eqNullSafe(F.col("_key")) & F.col("_bucket").eqNullSafe(F.col("_of")))
    island = F.when(F.col("_start") <= F.col("_carried"), F.col("_open")).otherwise(F.col("_start"))
    return joined.groupBy(key, island.alias("island_start")).agg(
        F.max("_end").alias("island_end"), F.sum("_count").alias("order_count"))


def _blocks(first: Column, stop: Column) -> Column:
    """The fewest aligned blocks that make up the days from `first` to before `stop`, as (length, block) pairs."""
    found = []
    for length in range(LONGEST + 1):
        low, high = -F.shiftright(-first, length), F.shiftright(stop, length)
        if length == LONGEST:
            inside = F.when(low < high, F.sequence(low, high - 1))
        else:  # the others are halves of a longer block that lies inside as well
            inside = F.when(low < high, F.array_compact(F.array(
                F.when(low.bitwiseAND(1) == 1, low), F.when(high.bitwiseAND(1) == 1, high - 1))))
        found.append(F.struct(F.lit(length).alias("_length"), F.coalesce(inside, F.array().cast("array<int>")).alias("_blocks")))
    return F.flatten(F.transform(F.array(*found), lambda level: F.transform(
        level["_blocks"], lambda block: F.struct(level["_length"].alias("_length"), block.alias("_block")))))


def best_cover(days: DataFrame, intervals: DataFrame, key: str, day: str, start: str, end: str, best: Column) -> DataFrame:
    """For each key and day of `days`, the least `best` of the key's intervals that cover the day, as `best`.

    Intervals run from the date `start` to the date `end`, both included. `best` is a struct that begins with
    the order of preference. Days that no interval covers, and null keys or dates, have no row.
    """
    kept = (
        intervals.select(key, best.alias("_best"), F.inline(_blocks(F.unix_date(start), F.unix_date(end) + 1)))
        .groupBy(key, "_length", "_block").agg(F.min("_best").alias("_best"))
    )
    lengths = F.array(*[F.struct(F.lit(n).alias("_length"), F.shiftright(F.unix_date(day), n).alias("_block"))
                        for n in range(LONGEST + 1)])
    asked = days.select(key, day).where(F.col(day).isNotNull()).distinct().select(key, day, F.inline(lengths))
    return asked.join(kept, [key, "_length", "_block"]).groupBy(key, day).agg(F.min("_best").alias("best"))
