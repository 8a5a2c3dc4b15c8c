"""Link documents whose sets of word n-grams are nearly equal, and group what is linked.

Two sets with a Jaccard similarity of at least t share one of their rarest elements: if each set is
sorted in one common order, it is enough to compare the first (1 - t) of it, its prefix. Documents
with equal sets are taken as one, and those with equal rare elements and sizes form a group. Groups that
share a prefix element and whose sizes fit make a pair, the pair is expanded to its members, and these
are verified against their whole sets. Pairs with the most central document of each prefix element
come first; what they connect needs no further pairs, so a large group of near copies costs about as
many pairs as it has members.

The common order puts frequent n-grams last, so that boilerplate does not bring documents together.
Any order gives the same links, so the counts behind it may be rough: each task counts its own
texts and reports what it saw more than once, and only the `FREQUENT` highest sums are kept. Of the
others a fixed share, chosen by hash, comes first and is counted exactly. A text without near copies has
enough elements there that no other text has, so phrases that texts share by chance do not make pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldspark.llm.components import connected_components
from fieldspark.llm.rows import arrow_map, release_memory
from fieldspark.session import cut, discard

FREQUENT = 500_000  # n-grams in the table that every task holds: 6 MB
COUNTED = 4_000_000  # n-grams that a task counts at once
EXACT = np.uint64((1 << 64) // 5)  # n-grams with lower hashes are counted exactly, unless they are frequent
SKETCH_WORDS = 32  # 2,048 bits tell sets of a few thousand n-grams apart
LARGE_SKETCH = 4096  # bits
BROADCAST_IDS = 1_000_000  # 8 MB


class WordHashes(dict):
    LIMIT = 250_000

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= self.LIMIT:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def ngrams(text: str | None, words: int, hashes: WordHashes) -> np.ndarray:
    """64-bit hashes of a text's n-grams of words, with A-Z in lower case.

    A text with fewer words is one n-gram as a whole; one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    size = min(words, len(found))
    total = np.full(len(found) - size + 1, size, np.uint64)
    for n in range(size):
        total = (total ^ values[n : n + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
    return total


def _frequent(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams, sorted, with their counts."""
    def count(batches):
        hashes, held, size = WordHashes(), [], 0

        def repeated():
            grams, times = np.unique(np.concatenate(held), return_counts=True)
            often = times > 1
            return pa.RecordBatch.from_arrays([pa.array(grams[often].view(np.int64)), pa.array(times[often])], ["gram", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.append(ngrams(text, words, hashes))
                size += len(held[-1])
                if size >= COUNTED:
                    yield repeated()
                    held, size = [], 0
        if held:
            yield repeated()
        release_memory()

    counts = texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "gram").limit(FREQUENT).toArrow()
    grams, times = top["gram"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(grams)
    return grams[order], times[order]


def _sets(docs: DataFrame, words: int, similarity: int) -> DataFrame:
    """For each document the size of its set, a 128-bit hash and a sketch of it, and the elements its prefix is chosen from.

    The sketch has a bit for each residue of the hashes, set if an odd number of elements have it.
    The bits in which two sketches differ are no more than the elements in which the sets differ.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(docs.select("text"), words))

    def convert():
        hashes = WordHashes()
        grams, times = frequent.value
        low = np.uint64((1 << 22) - 1)
        listed = np.zeros(1 << 22, bool)  # most n-grams are not in the table, and this tells faster
        listed[(grams & low).astype(np.int64)] = True

        def describe(batch: pa.RecordBatch) -> dict:
            out = {"id": batch.column(0), "n": [], "h1": [], "h2": [], "prefix": []}
            sketches = []
            for text in batch.column(1).to_pylist():
                own = np.unique(ngrams(text, words, hashes))
                size = len(own)
                length = size - -(-similarity * size // 100) + 1 if size else 0
                looked_up = np.flatnonzero(listed[(own & low).astype(np.int64)])
                at = np.minimum(np.searchsorted(grams, own[looked_up]), max(0, len(grams) - 1))
                weight = np.zeros(size, np.int64)
                weight[looked_up] = np.where(grams[at] == own[looked_up], times[at], 0) if len(grams) else 0
                rare = own[weight == 0]
                prefix = rare[:max(length, int(np.searchsorted(rare, EXACT)))]
                if len(prefix) < length:
                    prefix = own[np.lexsort((own, weight))[:length]]
                sketches.append(_odd_residues(own, 64 * SKETCH_WORDS).view(np.int64))
                out["n"].append(size)
                out["h1"].append(int((own * np.uint64(0xFF51AFD7ED558CCD)).sum().view(np.int64)))
                out["h2"].append(int(((own ^ (own >> np.uint64(29))) * (own | np.uint64(1))).sum().view(np.int64)))
                out["prefix"].append(np.sort(prefix).view(np.int64))
            bits = np.array(sketches).reshape(-1, SKETCH_WORDS)
            return out | {f"s{i}": bits[:, i] for i in range(SKETCH_WORDS)}

        return describe

    sketch = ", ".join(f"s{i} long" for i in range(SKETCH_WORDS))
    kind = docs.schema["id"].dataType.simpleString()
    return arrow_map(docs, convert, f"id {kind}, n long, h1 long, h2 long, prefix array<long>, {sketch}")


def _postings(groups: DataFrame, similarity: int) -> DataFrame:
    """`gram, gid, n, weight`: the prefix elements that several groups have.

    A group with more elements than its prefix needs takes those that the fewest groups have. What it has alone is
    counted but not kept.

    Copies share many elements, and elements of exactly the same groups would bring the same pairs again and again. One
    of them stands for all; `weight` is their number.
    """
    gram, group = Window.partitionBy("gram"), Window.partitionBy("gid")
    length = F.expr(f"n - (n * {similarity} + 99) div 100 + 1")
    met = (groups.select(F.explode("prefix").alias("gram"), "gid", "n", (F.size("prefix") - length).alias("spare"))
           .withColumn("met", F.count("*").over(gram)).filter("met > 1"))
    shared = cut(met.withColumns({"place": F.row_number().over(group.orderBy("met", "gram")), "held": F.count("*").over(group)})
                 .filter("place <= held - spare").select("gram", "gid", "n"))
    of_gram = shared.groupBy("gram").agg(F.count("*").alias("met"), F.bit_xor(F.xxhash64("gid")).alias("g1"),
                                         F.bit_xor(F.xxhash64(F.lit(1), "gid")).alias("g2")).filter("met > 1")
    chosen = of_gram.groupBy("met", "g1", "g2").agg(F.min("gram").alias("gram"), F.count("*").alias("weight"))
    postings = cut(shared.join(chosen.select("gram", "weight"), "gram"))
    discard(shared)
    return postings


def _fits(a: str, b: str, similarity: int) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * similarity


def _near(similarity: int, a: str = "a_", b: str = "b_") -> Column:
    """Whether two members may be similar enough, by their sizes and sketches."""
    share = similarity / 100
    differ = sum((F.bit_count(F.col(f"{a}s{i}").bitwiseXOR(F.col(f"{b}s{i}"))) for i in range(SKETCH_WORDS)), F.lit(0))
    return differ * (1 + share) <= (F.col(f"{a}n") + F.col(f"{b}n")) * (1 - share) + 1e-6


def _side(members: DataFrame, name: str) -> DataFrame:
    return members.select([F.col(c).alias(f"{name}_{c}") for c in members.columns])


def _central_pairs(members: DataFrame, postings: DataFrame, similarity: int) -> DataFrame:
    """For each shared element, the most central group's first member with every other member.

    An original shares more of its prefix than its edited copies do, so most copies are linked by
    these pairs, whose number follows that of the postings.
    """
    shared = postings.groupBy("gid").agg(F.sum("weight").alias("shared"))
    central = (postings.join(shared, "gid").groupBy("gram")
               .agg(F.max(F.struct("shared", "gid", "n")).alias("top")).select("gram", "top.gid", "top.n"))
    a, b = central.alias("a"), postings.alias("b")
    pairs = (a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.gid") != F.col("b.gid")) & _fits("a.n", "b.n", similarity))
             .select(F.col("a.gid").alias("ga"), F.col("b.gid").alias("gb")).distinct()
             .union(members.filter("id <> gid").select(F.col("gid").alias("ga"), F.col("gid").alias("gb")).distinct()))
    return (pairs.join(_side(members.filter("id = gid"), "a"), F.col("ga") == F.col("a_gid"))
            .join(_side(members, "b"), (F.col("gb") == F.col("b_gid")) & (F.col("a_id") != F.col("b_id")) & _near(similarity))
            .select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))


def _other_pairs(members: DataFrame, postings: DataFrame, similarity: int) -> DataFrame:
    """All other pairs of members that may be similar enough and whose `component` still differs.
    Groups of one member are compared by their sketches before they are expanded."""
    spread = members.groupBy("gid").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.first("n").alias("n"),
                                        (F.count("*") == 1).alias("single"), *[F.first(f"s{i}").alias(f"s{i}") for i in range(SKETCH_WORDS)])
    known = postings.drop("n", "weight").join(spread, "gid")
    open_grams = known.groupBy("gram").agg(F.min("low").alias("low"), F.max("high").alias("high")).filter("low <> high").select("gram")
    known = known.join(open_grams, "gram", "left_semi")
    a, b = known.alias("a"), known.alias("b")
    apart = (F.least("a.low", "b.low") != F.greatest("a.high", "b.high")) & (
        ~(F.col("a.single") & F.col("b.single")) | _near(similarity, "a.", "b."))
    pairs = (a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.gid") < F.col("b.gid")) & apart & _fits("a.n", "b.n", similarity))
             .select(F.col("a.gid").alias("ga"), F.col("b.gid").alias("gb")).distinct()
             .union(spread.filter("low <> high").select(F.col("gid").alias("ga"), F.col("gid").alias("gb"))))
    once = (F.col("ga") < F.col("gb")) | (F.col("a_id") < F.col("b_id"))
    return (pairs.join(_side(members, "a"), F.col("ga") == F.col("a_gid"))
            .join(_side(members, "b"), (F.col("gb") == F.col("b_gid")) & (F.col("a_component") != F.col("b_component")) & once & _near(similarity))
            .select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))


def _odd_residues(own: np.ndarray, bits: int) -> np.ndarray:
    """A bit for each residue of the hashes, set if an odd number of them have it."""
    odd = np.bincount((own >> np.uint64(3)).astype(np.int64) % bits, minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8))


def _verified(docs: DataFrame, pairs: DataFrame, words: int, similarity: int) -> DataFrame:
    """The pairs whose whole sets are similar enough. Larger sketches sort out most of the others
    before whole sets are brought together."""
    ids = cut(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())

    def convert():
        hashes = WordHashes()

        def describe(batch: pa.RecordBatch) -> dict:
            sets = [np.unique(ngrams(t, words, hashes)) for t in batch.column(1).to_pylist()]
            return {"id": batch.column(0), "n": [len(s) for s in sets], "grams": [s.tobytes() for s in sets],
                    "bits": [_odd_residues(s, LARGE_SKETCH).tobytes() for s in sets]}

        return describe

    kind = docs.schema["id"].dataType.simpleString()
    few = ids.count() <= BROADCAST_IDS  # else Spark joins by a shuffle of the texts
    known = cut(arrow_map(docs.join(F.broadcast(ids) if few else ids, "id", "left_semi"), convert,
                          f"id {kind}, n long, grams binary, bits binary"))

    def sides(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(known.select(F.col("id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
        return pairs.select("a", "b", *[f"{c}_{side}" for c in columns for side in "ab"])

    def sketched():
        def near(batch: pa.RecordBatch) -> dict:
            bits = [np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint64).reshape(batch.num_rows, -1) for i in (4, 5)]
            differ = np.bitwise_count(bits[0] ^ bits[1]).sum(axis=1, dtype=np.int64)
            sizes = batch.column(2).to_numpy() + batch.column(3).to_numpy()
            return {"a": batch.column(0), "b": batch.column(1), "fits": differ * (100 + similarity) <= sizes * (100 - similarity)}

        return near

    def compare():
        def linked(batch: pa.RecordBatch) -> dict:
            answers = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                answers.append(100 * both >= similarity * (len(x) + len(y) - both))
            return {"a": batch.column(0), "b": batch.column(1), "fits": answers}

        return linked

    answer = f"a {kind}, b {kind}, fits boolean"
    near = cut(arrow_map(sides(pairs, "n", "bits"), sketched, answer).filter("fits").select("a", "b"))
    found = cut(arrow_map(sides(near, "grams"), compare, answer).filter("fits").select("a", "b"))
    discard(known, ids, near)
    return found


def similar_groups(docs: DataFrame, words: int = 5, similarity: int = 80, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per document: `doc_id, n_shingles, component_id`.

    Documents are linked if the Jaccard similarity of their sets of `words`-word n-grams is at least
    `similarity` percent; the component is the smallest id that can be reached by links. Documents
    without words, null texts among them, are linked with nothing. Rows that repeat an id count as
    one document that is linked by any of its texts. Rows with a null id are not linked.
    """
    if not 0 < similarity <= 100:
        raise ValueError("similarity is a percentage above 0")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sets = cut(_sets(texts, words, similarity))
    same = ["n", "h1", "h2"]
    filled = sets.filter("n > 0 and id is not null")
    distinct = cut(filled.groupBy(*same).agg(F.min("id").alias("id"), *[
        F.first(c).alias(c) for c in ("prefix", *(f"s{i}" for i in range(SKETCH_WORDS)))]))
    keyed = distinct.withColumn("key", F.xxhash64("prefix"))
    groups = keyed.groupBy("n", "key").agg(F.min("id").alias("gid"), F.first("prefix").alias("prefix"))
    members = cut(keyed.drop("prefix", "h1", "h2").join(groups.drop("prefix"), ["n", "key"]).drop("key"))
    postings = _postings(groups, similarity)

    # Only components are wanted, so pairs that the central documents already connect need no check.
    central = cut(_central_pairs(members, postings, similarity))
    links = _verified(texts, central, words, similarity)
    labelled = cut(members.join(connected_components(links), "id", "left").withColumn("component", F.coalesce("component", "id")))
    others = cut(_other_pairs(labelled, postings, similarity))
    links = links.union(_verified(texts, others, words, similarity))
    discard(members, postings, central, labelled, others)

    copies = filled.join(distinct.select(*same, F.col("id").alias("first")), same).select("id", "first")
    repeated = copies.filter("id <> first")
    groups = connected_components(links.union(repeated.select(F.col("id").alias("a"), F.col("first").alias("b"))))
    return sets.select("id", "n").join(groups, "id", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
