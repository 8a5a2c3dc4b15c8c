"""Delete runs of lines that an earlier document, or the same one, already has.

A run counts from a number of lines on, or with fewer lines from a number of words on, so that a long
paragraph is found between any neighbours. Every such run of up to `run` lines is a window, and the line
with the least hash in a window is its fingerprint. Equal windows have equal fingerprints, so only lines that
are a fingerprint in two places can lie in a repeated run.

The places of each such line are joined, and the match is extended before and after it as far as its windows
reach. This does not compare places in pairs, whose number would grow with the square of a common line's:
every window around the line looks up its first place. All later ones are deleted, and those that touch merge
into maximal runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN = 3
WORDS = 50


def _fingerprints(docs: DataFrame, run: int, words: int) -> DataFrame:
    """Lines that are the fingerprint of a window: the document, the line's hash, and those windows with their
    first line, their number of lines and a hash of them."""
    hashes = F.transform("lines", lambda line: F.xxhash64(F.trim(line)))
    counts = F.transform("lines", lambda line: F.regexp_count(line, F.lit(r"\S+")))

    def window(at: Column, before: int, size: int) -> Column:
        """The window that begins `before` lines above this one, if this line is the first with its least hash."""
        start = at - before
        lines = F.array(*[F.get("hashes", start + n) for n in range(size)])
        counts_here = (start >= 0) & (start + size <= F.size("hashes"))
        if size < run:
            counts_here &= sum((F.get("counts", start + n) for n in range(size)), F.lit(0)) >= words
        return F.when(counts_here & (F.array_position(lines, F.array_min(lines)) == before + 1), F.struct(
            start.alias("line"), F.lit(size).alias("size"), F.struct(F.xxhash64(lines), F.hash(lines)).alias("window")))

    def around(line_hash: Column, at: Column) -> Column:
        windows = [window(at, before, size) for size in range(1, run + 1) for before in range(size)]
        return F.struct(line_hash.alias("fingerprint"), F.array_compact(F.array(*windows)).alias("windows"))

    return (docs.select("doc_id", "version", hashes.alias("hashes"), counts.alias("counts"))
            .select("doc_id", "version", F.inline(F.filter(F.transform("hashes", around), lambda line: F.size(line["windows"]) > 0))))


def delete_repeated_lines(docs: DataFrame, run: int = RUN, id_column: str = "doc_id", text_column: str = "text",
                          words: int = WORDS) -> DataFrame:
    """One row per document: `doc_id, text, n_lines, n_removed`, with the repeated lines gone from `text`.

    A line goes if it belongs to `run` consecutive lines, or to fewer with at least `words` words, that
    also start earlier, equal but for outer spaces: in a smaller id or further up in the same document. Documents are judged as they came,
    not on what is left. Null texts stay null and have no lines. Repeated rows stay alike: a row does
    not delete its own copy. Null ids count as the smallest.
    """
    split = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).withColumns({
        "version": F.xxhash64("text"), "lines": F.coalesce(F.split("text", "\n", -1), F.array().cast("array<string>"))})
    marked = _fingerprints(split, run, words)
    shared = marked.groupBy("fingerprint").count().filter("count > 1")
    windows = marked.join(shared, "fingerprint", "left_semi").select("doc_id", "version", F.inline("windows"))

    place = F.struct("doc_id", "version", "line")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1")
    later = (windows.join(first.drop("n"), "window").filter(~place.eqNullSafe(F.col("first")))
             .groupBy("doc_id", "version", "line").agg((F.col("line") + F.max("size")).alias("stop")))

    order = Window.partitionBy("doc_id", "version").orderBy("line")
    before = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("line") > before, F.lit(True)).cast("int")
    runs = (later.withColumn("begins", begins).withColumn("nth", F.sum("begins").over(order))
            .groupBy("doc_id", "version", "nth").agg(F.min("line").alias("start"), F.max("stop").alias("stop"))
            .groupBy(F.col("doc_id").alias("of"), F.col("version").alias("of_version"))
            .agg(F.collect_list(F.struct("start", "stop")).alias("runs")))

    here = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version"))
    kept = F.filter("lines", lambda line, i: ~F.exists("runs", lambda r: (i >= r["start"]) & (i < r["stop"])))
    removed = F.aggregate("runs", F.lit(0), lambda n, r: n + r["stop"] - r["start"])
    return split.join(runs, here, "left").select(
        "doc_id", F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size("lines").alias("n_lines"), F.coalesce(removed, F.lit(0)).alias("n_removed"))
