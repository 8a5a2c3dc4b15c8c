"""Find documents that hold passages of benchmark items.

An item's windows are its runs of `window` words. A window can only stand in a document that holds all its
shingles, so one of them is enough to find it: the one that is rarest among the documents. Documents meet
windows at that shingle alone; its place tells where the window would begin, places where the window would
not fit into the document go, and the words themselves decide about the rest.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldspark.session import cut, discard

WINDOW = 10
SHINGLE = 3
BROADCAST_ROWS = 1 << 20  # rows of a few numbers each
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A to Z in lower case; none for null."""
    small = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(small, F.lit("")), GAPS), "")


def _shingles(frame: DataFrame, sizes: list[int], *columns: str) -> DataFrame:
    """The columns, `n_words`, and `at, shingle` for every place of `words`: hashes of as many words as `sizes` say.

    Shingles that begin within the last words are shorter. The outer explode keeps Spark from deriving a filter that
    would hash the words again.
    """
    def hashes(size: int) -> Column:
        return F.transform("words", lambda word, at: F.xxhash64(word, *[F.get("words", at + n) for n in range(1, size)]))

    hashed = frame.select(*columns, F.size("words").alias("n_words"), F.concat(*[hashes(size) for size in sizes]).alias("hashes"))
    return hashed.select(*columns, "n_words", F.posexplode_outer("hashes").alias("nth", "shingle")).select(
        *columns, "n_words", F.try_mod("nth", "n_words").alias("at"), "shingle")


def _windows(items: DataFrame, window: int) -> DataFrame:
    """`item_id, window, size` for each different run of words of each item; the window's words stand in one string."""
    split = items.select("item_id", words_of(F.col("text")).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1)))
    runs = split.select("item_id", F.explode(F.transform(starts, lambda at: F.slice("words", at, window))).alias("run"))
    return runs.select("item_id", F.array_join("run", " ").alias("window"), F.size("run").alias("size")).distinct()


def _sized(frame: DataFrame) -> DataFrame:
    """A written frame of few bytes a row, to be broadcast if it has few rows."""
    return F.broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame


def _rarest_shingles(docs: DataFrame, windows: DataFrame, sizes: list[int]) -> DataFrame:
    """`window_id, at, size, shingle` for each window whose shingles all occur in `docs`: its rarest one and its place."""
    split = windows.withColumn("words", F.split("window", " "))
    parts = [_shingles(split.filter(F.col("size") == size if size < max(sizes) else F.col("size") >= size), [size], "window_id", "size")
             .filter(F.col("at") <= F.col("size") - size) for size in sizes]
    parts = cut(reduce(DataFrame.union, parts))
    known = cut(parts.select("shingle").distinct())
    counts = _shingles(docs, sizes).join(_sized(known), "shingle").groupBy("shingle").count()
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "at", "shingle"))
    found = cut(parts.join(counts, "shingle", "left").groupBy("window_id", "size").agg(rarest.alias("rarest"))
                .filter("rarest.n > 0").select("window_id", "size", "rarest.at", "rarest.shingle"))
    discard(parts, known)
    return found


def _covered(spans: Column) -> Column:
    """How many words the spans (`start`, `size`), sorted by their start, cover together."""
    nothing = F.struct(F.lit(0).alias("words"), F.lit(0).alias("stop"))
    return F.aggregate(spans, nothing, lambda done, s: F.struct(
        (done["words"] + F.greatest(s["start"] + s["size"] - F.greatest(s["start"], done["stop"]), F.lit(0))).alias("words"),
        F.greatest(done["stop"], s["start"] + s["size"]).alias("stop")), lambda done: done["words"])


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """One row per row of `docs` (`doc_id, text`): `doc_id, n_words, n_hit, item_ids`.

    A word is hit if it lies in a run of words that equals a window of an item (`item_id, text`): `window`
    words in a row, or the whole item if it has fewer. `item_ids` lists the items with such runs, sorted as
    strings; items without an id count as one with an empty id. Null and empty texts have no words and no
    windows. Repeated rows of `docs` give equal rows; repeated items count once. `docs` is read three times; only
    texts that hold a rarest shingle at a fitting place are moved between tasks.
    """
    split = docs.select("doc_id", F.xxhash64("text").alias("version"), words_of(F.col("text")).alias("words"))
    of_items = _windows(items, window)
    windows = cut(of_items.select("window", "size").distinct().withColumn("window_id", F.monotonically_increasing_id()))
    sizes = sorted(row.n for row in windows.select(F.least("size", F.lit(shingle)).alias("n")).distinct().collect())
    if not sizes:
        return split.select("doc_id", F.size("words").cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                            F.array().cast("array<string>").alias("item_ids"))
    rarest = _rarest_shingles(split, windows, sizes)

    start = F.col("place") - F.col("at")
    met = (_shingles(split, sizes, "doc_id", "version").withColumnRenamed("at", "place").join(_sized(rarest), "shingle")
           .filter((start >= 0) & (start + F.col("size") <= F.col("n_words"))))
    places = cut(met.select(F.col("doc_id").alias("of"), F.col("version").alias("of_version"), start.alias("start"), "size", "window_id").distinct())
    here = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version"))
    touched = cut(places.select("of", "of_version").distinct())
    read = cut(split.join(_sized(touched), here, "left").select(
        "doc_id", "version", F.size("words").alias("n_words"), F.when(F.col("of_version").isNotNull(), F.col("words")).alias("words")))

    of_doc = places.join(windows.select("window_id", "window"), "window_id").groupBy("of", "of_version").agg(
        F.collect_list(F.struct("start", "size", "window")).alias("places"))
    equal = F.filter("places", lambda p: F.array_join(F.slice("words", p["start"] + 1, p["size"]), " ") == p["window"])
    hits = cut(read.filter("words is not null").dropDuplicates(["doc_id", "version"]).join(of_doc, here).select(
        "of", "of_version", F.array_sort(equal).alias("hits")).filter(F.size("hits") > 0))
    ids = F.sort_array(F.collect_set(F.coalesce(F.col("item_id").cast("string"), F.lit(""))))
    found = (hits.select("of", "of_version", F.explode(F.array_distinct("hits.window")).alias("window"))
             .join(of_items, "window").groupBy("of", "of_version").agg(ids.alias("item_ids")))
    found = found.join(hits.select(F.col("of").alias("hit"), F.col("of_version").alias("hit_version"), _covered(F.col("hits")).alias("n_hit")),
                       F.col("of").eqNullSafe(F.col("hit")) & (F.col("of_version") == F.col("hit_version")))
    discard(rarest, touched, places, windows)
    return read.select("doc_id", "version", "n_words").join(found, here, "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
