"""Remove passages that already stand earlier in the corpus, byte by byte.

A byte goes if it lies in a string of `LENGTH` bytes that also starts earlier. Such strings are the
suffixes of all texts cut to that length, and equal ones are found by sorting them block by block:

* A cover sample is taken of every text: of each `LENGTH` bytes, the place whose next `SEED` bytes
  hash lowest. Like a difference cover, it meets any two equal strings at the same distance from
  their start; chosen by content instead of by residue, it needs 3 percent of the places.
* The strings around one sampled place form a stretch, and the seed decides its bucket. Buckets are
  sorted one at a time, by the hash of the whole stretch. A stretch that repeats an earlier one is
  settled by that rank alone, however long the repeated passage is.
* Only stretches that share their seed with others but differ from them are compared string by
  string, again one bucket at a time.

Rows arrive sorted by Spark, which can spill, and a task keeps one block of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldspark.llm.rows import arrow_map
from fieldspark.session import cut, discard

LENGTH = 100
SEED = 32
STRETCH = LENGTH - SEED + 1  # strings that can share a sampled place
CHUNK = 1 << 20  # bytes of a text that are hashed at once
CROWDED = 20_000  # differing stretches around one seed that a task compares at once
BLOCK = 1_000_000  # strings that a task sorts at once
NO_ID = -(2**63)

# A place is one number: 24 bits that tell texts with the same id apart, the start, and how many
# strings start there in a row.
VERSIONS, START, COUNT = 1 << 24, 7, 127


def _place(version: int, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    return (np.int64(version) << 39) | (start.astype(np.int64) << START) | count


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = (a ^ (a >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


def string_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the seeds and of the strings of `LENGTH` bytes that start at each byte."""
    h = {1: _mix(data.astype(np.uint64) + np.uint64(1), np.full(len(data), 7, np.uint64))}
    size = 1
    while size < 64:
        h[2 * size] = _mix(h[size][:-size], h[size][size:])
        size *= 2
    n = len(data) - LENGTH + 1
    return h[SEED], _mix(_mix(h[64][:n], h[32][64 : 64 + n]), h[4][96 : 96 + n])


def stretches(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The cover sample of a text: hashes of seed and whole stretch, first string and number of strings."""
    seeds, strings = string_hashes(data)
    low = np.uint64(CHUNK * 2 - 1)
    least = (seeds & ~low) | np.arange(len(seeds), dtype=np.uint64)  # the first of equal ones wins
    width = 1
    while 2 * width <= STRETCH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    n = len(strings)
    sampled = (np.minimum(least[:n], least[STRETCH - width : STRETCH - width + n]) & low).astype(np.int64)
    first = np.flatnonzero(np.diff(sampled, prepend=-1))
    last = np.append(first[1:], n) - 1
    shape = ((last - first) * 128 + sampled[first] - first).astype(np.uint64)
    return seeds[sampled[first]], _mix(_mix(strings[first], strings[last]), shape), first, last - first + 1


def _sampled(docs: DataFrame) -> DataFrame:
    """One row per stretch of every text."""
    def convert():
        def sample(batch: pa.RecordBatch) -> dict:
            found = []
            for row, (version, text) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                data = np.frombuffer(text, np.uint8)
                for at in range(0, max(0, len(data) - LENGTH + 1), CHUNK):
                    seed, whole, first, count = stretches(data[at : at + CHUNK + LENGTH - 1])
                    found.append((np.full(len(seed), row), seed, whole, _place(version, first + at, count)))
            rows, seed, whole, place = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 4
            return {"seed": seed.view(np.int64), "whole": whole.view(np.int64), "doc": batch.column(0).take(pa.array(rows)), "place": place}

        return sample

    return arrow_map(docs, convert, "seed long, whole long, doc long, place long")


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From stretches sorted by seed, whole, document and place: all that repeat an earlier one
    (`repeats`), and the first of each kind where a seed has several kinds."""
    held, given = None, False  # the first stretch of the last kind, and whether it has been returned
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy() for i in range(4)]
        if held is not None:
            columns = [np.append(before, column) for before, column in zip(held, columns)]
        seed, whole, doc, place = columns
        kinds = np.flatnonzero(np.append(True, (np.diff(seed) != 0) | (np.diff(whole) != 0)))
        first = np.repeat(kinds, np.diff(np.append(kinds, len(seed))))
        repeats = (doc != doc[first]) | (place != place[first])
        same_seed = seed[kinds][1:] == seed[kinds][:-1]
        in_company = np.append(False, same_seed) | np.append(same_seed, False)
        out = repeats.copy()
        out[kinds] = in_company
        if held is not None:
            out[0] = in_company[0] and not given
        yield pa.RecordBatch.from_arrays([pa.array(column[out]) for column in (seed, doc, place, repeats)],
                                         ["seed", "doc", "place", "repeats"])
        given = bool(in_company[-1]) if len(kinds) > 1 else given
        held = [column[kinds[-1]] for column in columns]


def _settle(rows: DataFrame) -> DataFrame:
    order = ["seed", "whole", "doc", "place"]
    return rows.repartition("seed").sortWithinPartitions(*order).select(*order).mapInArrow(
        _settled, "seed long, doc long, place long, repeats boolean")


def _pieces(docs: DataFrame, compared: DataFrame, crowded: int) -> DataFrame:
    """The texts of stretches to compare. Those of crowded seeds are cut into their single strings,
    each with its own hash as the seed, so that no task has to hold them all."""
    many = compared.groupBy("seed").count().filter(F.col("count") > crowded).select("seed", F.lit(True).alias("crowded"))
    version = F.shiftright("place", 39).alias("version")
    wanted = compared.join(many, "seed", "left").groupBy("doc", version).agg(
        F.collect_list(F.struct("seed", "place", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("wanted"))

    def convert():
        def cut_out(batch: pa.RecordBatch) -> dict:
            out = {"seed": [], "doc": [], "place": [], "piece": []}
            for doc, text, items in zip(*(batch.column(i).to_pylist() for i in range(3))):
                for item in items:
                    start, count = (item["place"] >> START) & (2**32 - 1), item["place"] & COUNT
                    piece = text[start : start + count + LENGTH - 1]
                    if item["crowded"]:
                        strings = string_hashes(np.frombuffer(piece, np.uint8))[1].view(np.int64)
                        one = item["place"] - count + 1
                        out["seed"] += strings.tolist()
                        out["place"] += [one + (n << START) for n in range(count)]
                        out["piece"] += [None] * count
                        out["doc"] += [doc] * count
                    else:
                        out["seed"].append(item["seed"])
                        out["place"].append(item["place"])
                        out["piece"].append(piece)
                        out["doc"].append(doc)
            return out

        return cut_out

    texts = docs.join(wanted, ["doc", "version"]).select("doc", "text", "wanted")
    return arrow_map(texts, convert, "seed long, doc long, place long, piece binary")


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From pieces sorted by seed: the strings that also start earlier, as places."""
    held: list[pa.RecordBatch] = []
    size = 0

    def compare(table: pa.Table) -> pa.RecordBatch:
        doc, place = table["doc"].to_numpy(), table["place"].to_numpy()
        pieces = table["piece"].to_pylist()
        count = place & COUNT
        _, strings = string_hashes(np.frombuffer(b"".join(pieces), np.uint8))
        begins = np.cumsum(np.append(0, count[:-1] + LENGTH - 1))
        row = np.repeat(np.arange(len(place)), count)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        string = strings[begins[row] + nth]
        own = (place[row] - count[row] + 1) + (nth << START)
        order = np.lexsort((own, doc[row], string))
        new = np.append(True, np.diff(string[order].view(np.int64)) != 0)
        first = order[np.repeat(np.flatnonzero(new), np.diff(np.append(np.flatnonzero(new), len(order))))]
        repeats = np.zeros(len(row), bool)
        repeats[order] = (doc[row][order] != doc[row][first]) | (own[order] != own[first])
        # Neighbouring strings of one piece become one place again.
        starts = repeats & ~(np.append(False, repeats[:-1]) & (nth > 0))
        ends = repeats & ~(np.append(repeats[1:], False) & (np.append(nth[1:], 0) > 0))
        begin, end = np.flatnonzero(starts), np.flatnonzero(ends)
        return pa.RecordBatch.from_arrays([pa.array(doc[row][begin]), pa.array(own[begin] + end - begin)], ["doc", "place"])

    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size * STRETCH // 2 < BLOCK:
            continue
        table = pa.Table.from_batches(held)
        seeds = table["seed"].to_numpy()
        whole_seeds = int(np.searchsorted(seeds, seeds[-1]))  # the last seed may go on
        if whole_seeds:
            yield compare(table.slice(0, whole_seeds))
        held = table.slice(whole_seeds).to_batches()
        size = len(seeds) - whole_seeds
    if size:
        yield compare(pa.Table.from_batches(held))


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             crowded: int = CROWDED) -> DataFrame:
    """One row per document: `doc_id, n_bytes, spans, kept`.

    Texts count as UTF-8 bytes, null as empty. `spans` lists the `start` and `length` of the maximal
    removed runs, and `kept` is the rest, as bytes, since a run may end inside a character. Strings
    are judged on the texts as given. Earlier means a smaller id, or further up in the same text; a
    row does not repeat its own copy with the same id, and null ids count as the smallest.
    """
    version = F.pmod(F.xxhash64("text"), F.lit(VERSIONS))
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc"),
                        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text")).select("doc", version.alias("version"), "text")
    settled = cut(_settle(_sampled(texts)))
    pieces = cut(_pieces(texts, settled.filter("not repeats"), crowded))
    strings = pieces.filter("piece is null").select("seed", F.lit(0).cast("long").alias("whole"), "doc", "place")
    order = ["seed", "doc", "place"]
    compared = (pieces.filter("piece is not null").repartition("seed").sortWithinPartitions(*order)
                .mapInArrow(_compared, "doc long, place long"))
    found = cut(compared.union(_settle(strings).filter("repeats").select("doc", "place")))
    discard(pieces)
    removed = (settled.filter("repeats").select("doc", "place").union(found)
               .groupBy("doc", F.shiftright("place", 39).alias("version")).agg(F.collect_list("place").alias("places")))

    def convert():
        def take_out(batch: pa.RecordBatch) -> dict:
            out = {"doc": batch.column(0), "n_bytes": [], "spans": [], "kept": []}
            for text, places in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                places = np.array(places or [], np.int64)
                start = (places >> START) & (2**32 - 1)
                change = np.bincount(start, minlength=len(text) + 1) - np.bincount(
                    start + (places & COUNT) + LENGTH - 1, minlength=len(text) + 1)
                gone = np.cumsum(change)[:-1] > 0
                edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
                out["n_bytes"].append(len(text))
                out["spans"].append([{"start": a, "length": b - a} for a, b in edges.reshape(-1, 2).tolist()])
                out["kept"].append(np.frombuffer(text, np.uint8)[~gone].tobytes() if len(edges) else text)
            return out

        return take_out

    rest = arrow_map(texts.join(removed, ["doc", "version"], "left").select("doc", "text", "places"), convert,
                     "doc long, n_bytes long, spans array<struct<start: long, length: long>>, kept binary")
    return rest.select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "n_bytes", "spans", "kept")
