"""Find word pairs and triples that stand together more often than their words alone would.

Texts are parsed into chunks that begin where the words themselves say so, so that repeated passages give equal
chunks wherever they stand. Each chunk repeats the first words of the next one; phrases are counted in the different
chunks only, times the chunk's frequency, and belong to the chunk that holds their first word alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldspark.llm.rows import release_memory
from fieldspark.session import cut, discard

LONGEST = 3
CHUNK_WORDS = 48  # mean length of a chunk
PARSE_BYTES = 4 << 20  # texts that a task parses at once, at least one
COUNT_BYTES = 16 << 20  # chunks that a task counts at once
BUCKET_WORDS = 1 << 20  # words of the corpus for each group in which counts are added up

SPACE, BREAK = 32, 10


def _classes() -> np.ndarray:
    """For each byte: its lower case, a space for space and tab, or a line feed for what ends a piece."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[ord("\t")] = SPACE
    table[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = BREAK
    return table


def _concatenated(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, each with a line feed after it, and where each text begins."""
    ended = pc.binary_join_element_wise(texts.cast(pa.large_binary()), pa.scalar(b"", pa.large_binary()), pa.scalar(b"\n", pa.large_binary()))
    offsets = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset : ended.offset + len(ended) + 1]
    return np.frombuffer(ended.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """The words of some texts: numbers into a sorted vocabulary, and whether a piece or text ends after each."""

    def __init__(self, texts: pa.Array):
        raw, offsets = _concatenated(texts)
        data = _classes()[raw]
        inside = (data != SPACE) & (data != BREAK)
        before = np.concatenate([[False], inside[:-1]])
        starts, self.stops = np.flatnonzero(inside & ~before), np.flatnonzero(~inside & before)
        breaks = np.searchsorted(np.flatnonzero(data == BREAK), starts)
        self.text = np.searchsorted(offsets, starts, "right") - 1
        self.ends = np.concatenate([breaks[1:] != breaks[:-1], [True]]) if len(starts) else np.zeros(0, bool)
        length = np.concatenate([[0], np.cumsum(self.stops - starts)])
        letters = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(length), pa.py_buffer(data[inside])])
        found = letters.dictionary_encode()
        order = pc.array_sort_indices(found.dictionary).to_numpy()
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.vocabulary = found.dictionary.take(pa.array(order))
        self.ids = rank[found.indices.to_numpy()]
        self.hashes = pd.util.hash_array(np.array(self.vocabulary.to_pylist(), dtype=object), categorize=False) if len(order) else np.zeros(0, np.uint64)


def _mixed(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for each row of hashes."""
    total = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        total = (total ^ part) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def _chunks(texts: pa.Array) -> tuple[np.ndarray, list[bytes]]:
    """The chunks of each text, and the number of the text that each one comes from.

    Words are separated by a space, or by a line feed where a piece ends. The last chunk of a text ends with a line
    feed; each other one ends with the first two words of the next chunk.
    """
    words = Words(texts)
    n = len(words.ids)
    if not n:
        return np.zeros(0, int), []
    joined = pc.binary_join_element_wise(words.vocabulary.take(pa.array(words.ids)), pa.array(np.where(words.ends, b"\n", b" ")).cast(pa.large_binary()),
                                         pa.scalar(b"", pa.large_binary()))
    offsets = np.frombuffer(joined.buffers()[1], np.int64)
    data = memoryview(joined.buffers()[2])
    first = np.concatenate([[True], words.text[1:] != words.text[:-1]])
    hashes = words.hashes[words.ids]
    follows = np.zeros(n, bool)
    follows[:-1] = words.text[1:] == words.text[:-1]
    trigger = np.zeros(n, bool)
    trigger[:-1] = _mixed([hashes[:-1], hashes[1:]]) % np.uint64(CHUNK_WORDS) == 0
    starts = np.flatnonzero(first | (trigger & follows))
    last = np.concatenate([first[starts[1:]], [True]])
    stops = np.concatenate([starts[1:], [n]]) + np.where(last, 0, LONGEST - 1)
    ends = offsets[stops] - np.where(last, 0, 1)
    return words.text[starts], [bytes(data[a:b]) for a, b in zip(offsets[starts].tolist(), ends.tolist(), strict=True)]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chunks of `lang, text`."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False)) // PARSE_BYTES
        firsts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(batch)]
        for first, stop in pairwise(firsts):
            part = batch.slice(first, stop - first)
            of, chunks = _chunks(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("lang").take(pa.array(of)), pa.array(chunks, pa.binary())], ["lang", "chunk"])
    release_memory()


def _phrases(chunks: pa.Array, times: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For each length: the different phrases of some chunks, their counts and a hash of each."""
    words = Words(chunks)
    n = len(words.ids)
    whole = pc.ends_with(chunks.cast(pa.large_binary()), b"\n").to_numpy(zero_copy_only=False)[words.text]
    sizes = np.bincount(words.text, minlength=len(chunks))
    place = np.arange(n) - (np.cumsum(sizes) - sizes)[words.text]
    counted = whole | (place < sizes[words.text] - (LONGEST - 1))
    key = np.zeros(n, np.int64)
    for length in range(1, min(LONGEST, n) + 1):
        reach = n - length + 1
        if length > 1:  # the phrase goes on only where no piece ends before its last word
            counted = counted[:reach] & ~words.ends[length - 2 : length - 2 + reach]
        at = np.flatnonzero(counted)
        longer = key[at] * len(words.vocabulary) + words.ids[at + length - 1]
        found, first, inverse = np.unique(longer, return_index=True, return_inverse=True)
        key = np.zeros(n, np.int64)
        key[at] = inverse  # numbers the phrases, so that the next keys stay small
        ids = [words.ids[at[first] + offset] for offset in range(length)]
        phrases = pc.binary_join_element_wise(*[words.vocabulary.take(pa.array(i)) for i in ids], pa.scalar(b" ", pa.large_binary()))
        counts = np.bincount(inverse, weights=times[words.text[at]], minlength=len(found)).astype(np.int64)
        yield phrases, counts, _mixed([words.hashes[i] for i in ids])


def _packed(lang: str, chunks: pa.Array, times: np.ndarray, buckets: int) -> Iterator[dict]:
    """The phrase counts of some chunks as one compressed table per bucket of phrases."""
    phrases, counts, hashes = zip(*_phrases(chunks, times), strict=True)
    bucket = np.concatenate(hashes) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    table = pa.table({"phrase": pa.concat_arrays(phrases), "f": np.concatenate(counts)}).take(pa.array(order))
    found, first = np.unique(bucket[order], return_index=True)
    for number, start, stop in zip(found.tolist(), first.tolist(), [*first[1:].tolist(), len(order)], strict=True):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(table.slice(start, stop - start))
        yield {"lang": lang, "bucket": number, "counts": sink.getvalue().to_pybytes()}


def _counter(buckets: int):
    """Counts the phrases of `lang, chunk, times`, some chunks at once."""
    schema = pa.schema({"lang": pa.string(), "bucket": pa.int64(), "counts": pa.binary()})

    def counted(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        for lang in pc.unique(table["lang"]).to_pylist():
            part = table.filter(pc.equal(table["lang"], lang)).combine_chunks()
            packed = _packed(lang, part["chunk"].combine_chunks(), part["times"].to_numpy(), buckets)
            yield pa.RecordBatch.from_pylist(list(packed), schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size > COUNT_BYTES:
                yield from counted(held)
                held, size = [], 0
        if size:
            yield from counted(held)
        release_memory()

    return run


def _summed(least: int):
    """Adds up the packed counts of one language and bucket and keeps phrases that are frequent enough."""
    def run(key: tuple, packed: pa.Table) -> pa.Table:
        tables = [pa.ipc.open_stream(blob.as_buffer()).read_all() for blob in packed["counts"]]
        total = pa.concat_tables(tables).group_by("phrase").aggregate([("f", "sum")])
        total = total.filter(pc.greater_equal(total["f_sum"], least))
        return pa.table({"lang": pa.array([key[0].as_py()] * len(total), pa.string()),
                         "phrase": total["phrase"].cast(pa.binary()).cast(pa.string()), "f": total["f_sum"]})

    return run


def count_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """`lang, phrase, f` for phrases of one to three words that occur `least` times, and `lang, n`, the number of words."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    parsed = texts.mapInArrow(_parse, "lang string, chunk binary")
    chunks = cut(parsed.groupBy("lang", "chunk").agg(F.count("*").alias("times")))
    own = F.regexp_count(F.col("chunk").cast("string"), F.lit(r"[^ \n]+")) - F.when(F.endswith("chunk", F.lit(b"\n")), 0).otherwise(LONGEST - 1)
    words = cut(chunks.groupBy("lang").agg(F.sum(own * F.col("times")).alias("n")))
    buckets = 1 + (words.agg(F.sum("n")).first()[0] or 0) // BUCKET_WORDS
    packed = chunks.mapInArrow(_counter(buckets), "lang string, bucket long, counts binary")
    phrases = cut(packed.groupBy("lang", "bucket").applyInArrow(_summed(least), "lang string, phrase string, f long"))
    discard(chunks)
    return phrases, words


def collocations(docs: DataFrame, least: int = 10, top: int = 2000) -> DataFrame:
    """The `top` phrases of each language: `lang, rank, phrase, a, l, r, n, score`.

    Phrases are two or three words in a row within a piece of text between punctuation or line ends; A to Z count in
    lower case. `a` is how often the phrase occurs, `n` how many words the language has. Each phrase is judged at its
    weakest cut into a first part and a rest, which occur `l` and `r` times: `score` is a million times a*a / (l*r),
    rounded down. Phrases that occur fewer than `least` times are left out, and so are those that stand within one
    longer phrase at half of their places or more. Null texts are empty, a null language is `und`; repeated rows count
    each. Equal scores go by `a`, then by phrase.
    """
    phrases, words = count_phrases(docs, least)
    length = F.size(F.split("phrase", " "))
    cuts = F.transform(F.sequence(F.lit(1), length - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice(F.split("phrase", " "), 1, k), " ").alias("left"),
        F.array_join(F.slice(F.split("phrase", " "), k + 1, LONGEST), " ").alias("right")))
    found = phrases.filter(length > 1).select("lang", "phrase", F.col("f").alias("a"), F.inline(cuts))
    left = phrases.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    big = {name: F.col(name).cast("decimal(15,0)") for name in ("a", "l", "r")}
    found = found.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("aa", big["a"] * big["a"] * 1000000).withColumn(
        "lr", big["l"] * big["r"]).withColumn("score", F.expr("aa div lr"))
    scored = found.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("weakest"))

    split = F.split("phrase", " ")
    inner = F.array(F.array_join(F.slice(split, 1, 2), " "), F.array_join(F.slice(split, 2, 2), " "))
    within = phrases.filter(length == LONGEST).select("lang", F.explode(inner).alias("phrase"), "f").groupBy("lang", "phrase").agg(
        F.max("f").alias("longer"))
    kept = scored.join(within, ["lang", "phrase"], "left").filter(F.coalesce(F.col("longer") * 100 < F.col("a") * 50, F.lit(True)))

    best = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n",
                                             "weakest.score")
