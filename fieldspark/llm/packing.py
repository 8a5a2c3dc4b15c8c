"""Pack tokenised documents into fixed-length training sequences.

Documents become pieces of at most `capacity` tokens. Each task packs the pieces it holds by best
fit, fullest bins first. Bins that are nearly full are final. The others are passed up a tree as
single items, and each node packs the bins of a few children by best fit again, until one node is
left. After a best-fit pass at most one bin of a node is half empty or more, and only such a bin can
still fit into a bin of another node, so a node passes on no more than `carry` of its emptiest bins
and the input of every node stays bounded.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldspark.llm.rows import arrow_map
from fieldspark.session import cut

CAPACITY = 4096
END_OF_DOCUMENT = 1
PIECE = "piece int, start long, length long, ids_crc32 long"


# How a tokenizer file splits texts if its ids can be looked up word by word.
WORD_STEPS = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]
WORD_UNITS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def splits_into_words(tokenizer_json: str) -> bool:
    """Whether the tokenizer lower-cases, drops white space and never joins across it, as `WordIds` needs."""
    file = json.loads(tokenizer_json)
    steps = (file["normalizer"] or {}).get("normalizers", []) + (file["pre_tokenizer"] or {}).get("pretokenizers", [])
    return [s["type"] for s in steps] == WORD_STEPS and steps[3]["pattern"] == {"Regex": WORD_UNITS}


class WordIds(dict):
    """Token ids, as little-endian 32-bit bytes, of the words between blanks.

    The tokenizer drops white space and never joins across it, so a text's ids are those of its
    words in a row. It lower-cases, takes a run of letters as one unit, and a full stop or comma after
    letters as another. So `Word,` is looked up as `word` and `,`, and only units that are new are
    encoded, when they are first looked up. The first `LIMIT` words stay, frequent ones among them;
    of later ones at most `LATER` are held at a time.
    """

    LIMIT = 400_000
    LATER = 100_000

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.stops = {stop: self.encoded(stop) for stop in ".,"}
        self.rare: dict[str, bytes] = {}
        byte_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

        class Letters(dict):  # how the vocabulary writes the bytes of a letter
            def __missing__(self, letter: int) -> str:
                self[letter] = written = byte_letters.pre_tokenize_str(chr(letter))[0][0]
                return written

        self.letters = Letters()

    def encoded(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, word: str, into: dict[str, bytes]) -> bytes:
        unit = word[:-1] if word[-1] in self.stops else word
        lower = unit.lower()
        if not lower.isalpha() or "Σ" in unit or not unicodedata.is_normalized("NFC", lower):
            into[word] = ids = self.encoded(word)
            return ids
        ids = self.get(lower) or self.rare.get(lower)
        if ids is None:
            tokens = self.tokenizer.model.tokenize(lower.translate(self.letters))
            ids = into[lower] = array("I", [t.id for t in tokens]).tobytes()
        if unit is not word:
            ids += self.stops[word[-1]]
        if word != lower:
            into[word] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        if len(self) < self.LIMIT:
            return self._learn(word, self)
        ids = self.rare.get(word)
        if ids is None:
            if len(self.rare) >= self.LATER:
                self.rare.clear()
            ids = self._learn(word, self.rare)
        return ids

    def learn(self, words: set[str]) -> None:
        """Encode words before they are looked up."""
        for word in words:
            self[word]

    def of_texts(self, texts: list[str | None]) -> Iterator[bytes]:
        return (b"".join(map(self.__getitem__, (t or "").replace("\n", " ").split(" "))) for t in texts)


class TextIds:
    """Token ids of whole texts, for tokenizers of any kind."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    def of_texts(self, texts: list[str | None]) -> Iterator[bytes]:
        return (np.array(self.tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts)


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's file as text; by default the word tokenizer in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per piece of each document: its place in the document's ids, length and the ids' CRC-32.

    A null or empty text holds the end-of-document id only. Every row of `docs` counts as a document.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def convert():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        ids = (WordIds if splits_into_words(shared.value) else TextIds)(shared.value)

        def pieces(batch: pa.RecordBatch) -> dict:
            rows, piece, start, length, crc = [], [], [], [], []
            for first in range(0, batch.num_rows, 100):
                for row, data in enumerate(ids.of_texts(batch.column(1).slice(first, 100).to_pylist()), first):
                    data += end
                    for n, at in enumerate(range(0, len(data), 4 * capacity)):
                        part = data[at : at + 4 * capacity]
                        rows.append(row)
                        piece.append(n)
                        start.append(at // 4)
                        length.append(len(part) // 4)
                        crc.append(zlib.crc32(part))
            return {"id": batch.column(0).take(pa.array(rows, pa.int64())), "piece": piece, "start": start,
                    "length": length, "ids_crc32": crc}

        return pieces

    kind = docs.schema[id_column].dataType.simpleString()
    picked = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return arrow_map(picked, convert, f"id {kind}, {PIECE}").withColumnRenamed("id", id_column)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing. For each item its bin and offset; for each bin its fill."""
    bins, offsets, fills = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    by_room: dict[int, list[int]] = {}  # the open bins with so much room
    rooms: list[int] = []  # the keys of by_room, in order
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            chosen = by_room[room].pop()
            if not by_room[room]:
                del by_room[room]
                rooms.pop(at)
        else:
            room, chosen = capacity, len(fills)
            fills.append(0)
        bins[item], offsets[item] = chosen, fills[chosen]
        fills[chosen] += size
        left = room - size
        if left:
            if left not in by_room:
                by_room[left] = []
                insort(rooms, left)
            by_room[left].append(chosen)
    return bins, offsets, np.array(fills, np.int64)


def pack(pieces: DataFrame, capacity: int = CAPACITY, nearly_full: float = 0.995, fan_in: int = 8,
         carry: int = 5_000, node_rows: int = 200_000) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` of at most `capacity`.

    Sequences have no gaps, and every row gets a place. A task packs up to `node_rows` rows at a time.
    """
    enough = int(capacity * nearly_full)
    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, node, held = TaskContext.get().partitionId(), 0, []

        def packed() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).combine_chunks()
            bins, offsets, fills = best_fit(table["length"].to_numpy(), capacity)
            for name, values in (("bin", ((task << 16 | node) << 24) + bins), ("at", offsets), ("fill", fills[bins])):
                table = table.append_column(name, pa.array(values, pa.int64()))
            yield from table.to_batches()

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= node_rows:
                yield from packed()
                node, held = node + 1, []
        if held:
            yield from packed()

    placed = cut(pieces.mapInArrow(local, f"{kind}, bin long, at long, fill long"))

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["fill", "bin"]).head(carry)
        bins, offsets, fills = best_fit(group["fill"].to_numpy(), capacity)
        first = np.zeros(len(fills), np.int64)
        first[bins[::-1]] = group["bin"].to_numpy()[::-1]
        return pd.DataFrame({"bin": group["bin"], "into": first[bins], "base": offsets, "fill": fills[bins],
                             "node": group["node"]})

    # Nodes are numbered anew in each round: those of `fan_in` neighbours meet in one.
    open_bins = placed.filter((F.col("at") == 0) & (F.col("fill") < enough)).select(
        "bin", "fill", F.shiftright("bin", 24).alias("node"))
    spread = max(1, -(-open_bins.select("node").distinct().count() // fan_in))
    items = open_bins.withColumn("node", F.pmod(F.xxhash64("node"), F.lit(spread)))
    moved = None
    while True:
        step = cut(items.groupBy("node").applyInPandas(merge, "bin long, into long, base long, fill long, node long"))
        if moved is None:
            moved = step.select("bin", "into", "base")
        else:
            later = step.select(F.col("bin").alias("into"), F.col("into").alias("next"), F.col("base").alias("more"))
            moved = moved.join(later, "into", "left").select(
                "bin", F.coalesce("next", "into").alias("into"), (F.col("base") + F.coalesce("more", F.lit(0))).alias("base"))
        if spread == 1:
            break
        spread = -(-spread // fan_in)
        items = (step.filter((F.col("base") == 0) & (F.col("fill") < enough))
                 .select(F.col("into").alias("bin"), "fill", F.pmod("node", F.lit(spread)).alias("node")))
    return placed.join(moved, "bin", "left").select(
        *pieces.columns, F.coalesce("into", "bin").alias("sequence_id"),
        (F.col("at") + F.coalesce("base", F.lit(0))).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise documents and pack them: one row per piece with its sequence and offset.

    Documents of more than `capacity` tokens are cut into full pieces and a rest; no other is cut.
    """
    pieces = cut(token_pieces(docs, tokenizer, capacity))
    return pack(pieces, capacity)
