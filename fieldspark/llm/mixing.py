"""Mix sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 (all sources alike) and 1 (as
they are), and the shares are normalised to weights. The exponent is found by bisection: the
smallest one that repeats no source more often than allowed, or the one whose weights have a wanted
entropy. The weights are then met by repeating or leaving out documents: every source is dealt into
blocks of bounded size, and each block gives its full passes plus the first part of one more
permutation, up to its share of the token budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldspark.session import cut

GRID = 32  # exponents tried in one pass over the sources
PASSES = 4


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null counts as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _bisect(sources: DataFrame, accepted) -> float:
    """The smallest exponent in 0 to 1 that is accepted; 1 if none is. The sources are summed by Spark."""
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * i / GRID for i in range(GRID + 1)]
        power = [F.exp(F.lit(a) * F.log("share")) for a in tried]
        sums = sources.agg(*[F.sum(p).alias(f"z{i}") for i, p in enumerate(power)],
                           *[F.sum(p * F.log("share")).alias(f"l{i}") for i, p in enumerate(power)],
                           F.min("share").alias("least")).first()
        good = next((i for i, a in enumerate(tried) if accepted(a, sums[f"z{i}"], sums[f"l{i}"], sums["least"])), GRID)
        if good == 0:
            return tried[0]
        low, high = tried[good - 1], tried[good]
    return high


def source_weights(totals: DataFrame, budget: float = 1.0, max_repeats: float | None = None,
                   entropy: float | None = None) -> DataFrame:
    """Weights of the sources in `totals` (`source`, `tokens`): adds `share`, `weight` and `repeats`.

    `repeats` is how often a source is passed over to yield its weight of `budget` times all tokens.
    Give either `max_repeats` or `entropy`, a share of the largest possible entropy. If even the
    sources' own shares break the limit, they are used as they are. Sources without tokens get none.
    """
    import math

    if (max_repeats is None) == (entropy is None):
        raise ValueError("give either max_repeats or entropy")
    filled = totals.filter("tokens > 0")
    every = filled.agg(F.sum("tokens").alias("all_tokens"), F.count("*").alias("sources"))
    shares = cut(filled.crossJoin(F.broadcast(every)).withColumn("share", F.col("tokens") / F.col("all_tokens")))
    first = shares.select("sources").first()
    if first is None:
        return shares.select(*totals.columns, "share", F.lit(0.0).alias("weight"), F.lit(0.0).alias("repeats"))
    if max_repeats is not None:
        def accepted(a, z, logs, least):
            return budget * math.exp((a - 1) * math.log(least)) / z <= max_repeats
    else:
        wanted = entropy * math.log(first["sources"])

        def accepted(a, z, logs, least):
            return math.log(z) - a * logs / z <= wanted
    exponent = _bisect(shares, accepted)
    power = F.exp(F.lit(exponent) * F.log("share"))
    total = shares.agg(F.sum(power)).first()[0]
    return shares.select(*totals.columns, "share", (power / total).alias("weight"),
                         (F.lit(budget) * power / total / F.col("share")).alias("repeats"))


def mix(docs: DataFrame, budget: float = 1.0, max_repeats: float | None = None, entropy: float | None = None,
        block_tokens: int = 2_000_000, seed: int = 0, source_column: str = "source", text_column: str = "text") -> DataFrame:
    """Documents of a mixture: `row` (the document), `source_weight`, `pass` (from 0) and `place`.

    A document appears once for each pass it takes part in; ordering by `pass` and `place` shuffles
    the mixture, each pass in another order. A null source is a source of its own. Documents without
    words have no tokens to weigh: they appear once. Each block meets its budget to within half a
    document. The order and the blocks are drawn from whole rows, so missing or repeated ids do no
    harm and the mixture is the same however the rows are partitioned.
    """
    tokens = word_count(F.col(text_column))
    hashed = [F.to_json(f.name) if "map<" in f.dataType.simpleString() else F.col(f"`{f.name}`") for f in docs.schema]
    rows = docs.select(F.struct("*").alias("row"), F.col(source_column).alias("source"), tokens.alias("tokens"),
                       F.xxhash64(F.lit(seed), *hashed).alias("draw"))
    totals = docs.groupBy(F.col(source_column).alias("source")).agg(F.sum(tokens).alias("tokens"))
    weights = source_weights(totals, budget, max_repeats, entropy).select(
        F.col("source").alias("of"), F.ceil(F.col("tokens") / block_tokens).alias("blocks"), "weight", "repeats")
    dealt = rows.join(weights, F.col("source").eqNullSafe(F.col("of")), "left").withColumn(
        "block", F.pmod("draw", F.coalesce("blocks", F.lit(1))))

    block = Window.partitionBy("source", "block")
    order = F.xxhash64("draw", F.lit("order"))
    so_far = F.sum("tokens").over(block.orderBy(order, "draw").rowsBetween(Window.unboundedPreceding, 0))
    full = F.floor("repeats")
    more = (so_far - F.col("tokens") / 2 <= (F.col("repeats") - full) * F.sum("tokens").over(block)).cast("long")
    passes = F.when(F.col("tokens") > 0, full + more).otherwise(1)
    return (dealt.withColumn("passes", passes).filter("passes > 0")
            .select("row", F.col("weight").alias("source_weight"), "draw",
                    F.explode(F.sequence(F.lit(0).cast("long"), F.col("passes") - 1)).alias("pass"))
            .select("row", "source_weight", "pass", F.xxhash64("draw", "pass").alias("place")))
