"""Repair the order of roles in dialogues at the least cost.

A dialogue should be an optional system turn followed by pairs of a user's and an assistant's turn. A generalised LR
parser reads the turns of a dialogue and keeps all ways of reading them that can still be the cheapest: each turn may be
kept, given the other role or deleted, and missing turns may be inserted. The parser's stacks share what they have in
common, and of two with the same top only the cheaper one lives on, since both can go on alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
RETYPE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

# The grammar: dialogue = nothing | pairs | s pairs; pairs = u a | pairs u a.
# States: 0 start, 1 after s, 2 after a first u, 3 after its a, 4 pairs, 5 s and pairs, 6 after a later u, 7 after its a.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (4, "u"): 6, (5, "u"): 6, (6, "a"): 7}
REDUCED = {3: 2, 7: 3}  # how many symbols become pairs
PAIRS = {0: 4, 1: 5}
COMPLETE = (0, 4, 5)


class Top(NamedTuple):
    """The best way to a stack top. `order` ranks its edits up to the last turn, `new` holds the edits since then."""

    cost: int
    order: int
    new: str
    stack: tuple
    log: tuple


def _pushed(stack: tuple, initial: str) -> tuple | None:
    """The stack `(state, stack below)` after one more role, with whole pairs reduced; None if the role can't follow."""
    state = SHIFT.get((stack[0], initial))
    if state is None:
        return None
    stack = (state, stack)
    if state in REDUCED:
        for _ in range(REDUCED[state]):
            stack = stack[1]
        stack = (PAIRS[stack[0]], stack)
    return stack


def _offer(tops: dict[int, Top], top: Top) -> bool:
    """Merge a stack into the tops: the least cost and then the least edits stay."""
    known = tops.get(top.stack[0])
    if known is None or top[:3] < known[:3]:
        tops[top.stack[0]] = top
        return True
    return False


def _with_inserts(tops: dict[int, Top]) -> dict[int, Top]:
    waiting = list(tops.values())
    while waiting:
        top = waiting.pop()
        for initial in ROLES:
            stack = _pushed(top.stack, initial)
            if stack:
                longer = Top(top.cost + INSERT, top.order, top.new + "I", stack, top.log)
                if _offer(tops, longer):
                    waiting.append(longer)
    return tops


def _after_turn(tops: dict[int, Top], initial: str, useless: bool, cut_off: bool) -> dict[int, Top]:
    after: dict[int, Top] = {}
    for top in _with_inserts(tops).values():
        _offer(after, top._replace(cost=top.cost + DELETE, new=top.new + "D"))
        if useless:
            continue
        for edit, cost, role in (("K", 0, initial), *(("R", RETYPE, other) for other in ROLES)):
            stack = _pushed(top.stack, role)
            if stack:
                _offer(after, Top(top.cost + cost + (CUT_OFF if cut_off else 0), top.order, top.new + edit, stack, top.log))
    # Two edit lists that end with the same turn are equal or differ before either ends, so their order is final.
    ranks = {key: n for n, key in enumerate(sorted({(top.order, top.new) for top in after.values()}))}
    return {state: top._replace(order=ranks[top.order, top.new], new="", log=_logged(top.log, top.new)) for state, top in after.items()}


def _logged(log: tuple, new: str) -> tuple:
    """Edit lists share their older blocks: `(older blocks, latest letters)`."""
    older, latest = log
    return (older, latest + new) if len(latest) < 1024 else ((older, latest), new)


def cheapest_edits(turns: Iterator[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits (K keep, R give another role, D delete, I insert) of a dialogue.

    A turn is the initial of its role, whether it must go, and whether its text is cut off. Of equal costs the edits
    that come first in the alphabet win.
    """
    tops = {0: Top(0, 0, "", (0, None), (None, ""))}
    for turn in turns:
        tops = _after_turn(tops, *turn)
    tops = _with_inserts(tops)
    best = min((tops[state] for state in COMPLETE if state in tops), key=lambda top: top[:3])
    blocks, log = [best.new], best.log
    while log:
        log, letters = log
        blocks.append(letters)
    return best.cost, "".join(reversed(blocks))


def _roles(edits: str) -> Iterator[tuple[str, str | None]]:
    """Each edit with the role that it gives to a turn; None for turns that keep theirs or go."""
    standing = len(edits) - edits.count("D")
    place = -(standing % 2)  # an odd number of turns begins with a system turn
    for edit in edits:
        yield edit, (ROLES["ua"[place % 2]] if edit in "IR" else None)
        place += edit != "D"


def _in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Each dialogue in one task with its rows in order; Spark sorts them on disk where memory does not suffice."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _dialogues(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return groupby(rows, key=lambda row: row["conv_id"])


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"conv_id": pa.int64(), "step": pa.int64(), "place": pa.int32(), "edit": pa.string(), "new_role": pa.string()})

    def edits() -> Iterator[dict]:
        for conv_id, turns in _dialogues(batches):
            _, letters = cheapest_edits((turn["initial"], turn["useless"], turn["cut_off"]) for turn in turns)
            place = 0
            for step, (edit, role) in enumerate(_roles(letters)):
                place += edit != "I"
                yield {"conv_id": conv_id, "step": step, "place": None if edit == "I" else place, "edit": edit, "new_role": role}

    return _batches(edits(), schema)


def mark_faults(turns: DataFrame) -> DataFrame:
    """`conv_id, turn, role, text, place, fault, illegal` for each row of `conv_id, turn, role, text`.

    `place` counts the turns of a dialogue from 1, by their number (null first), role and text. `fault` is the first
    that holds: `blank` (white space only), `duplicate` (the dialogue had this role and text before) or `truncated`
    (the text does not end with a full stop, exclamation or question mark). `illegal` tells that the role can't follow
    the one before. Null roles and texts count as one space.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    pair = F.concat(F.left(F.lag("role").over(order), F.lit(1)), F.left("role", F.lit(1)))
    placed = said.withColumns({"place": F.row_number().over(order), "illegal": F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False))})
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    return placed.withColumn("nth", nth).withColumn("fault", F.when(end == "", "blank").when(F.col("nth") > 1, "duplicate").when(
        ~end.isin(".", "!", "?"), "truncated")).drop("nth")


def repair_dialogues(marked: DataFrame) -> DataFrame:
    """The edits that repair each dialogue of `mark_faults`, in order: `conv_id, step, edit, role, text, fault`.

    `edit` is K (keep), R (the turn gets `role`), D (delete) or I (insert an empty turn); all rows but deleted ones make
    up the repaired dialogue. Blank and repeated turns always go. Inserting and changing a role cost 2, deleting 3, and
    each cut-off turn that stays 1.
    """
    signs = marked.select("conv_id", "place", F.left("role", F.lit(1)).alias("initial"), F.coalesce(
        F.col("fault").isin("blank", "duplicate"), F.lit(False)).alias("useless"), F.coalesce(F.col("fault") == "truncated", F.lit(False)).alias("cut_off"))
    edits = _in_order(signs, "place").mapInArrow(_plan, "conv_id long, step long, place int, edit string, new_role string")
    turns = marked.select(F.col("conv_id").alias("of"), F.col("place").alias("of_place"), "role", "text", "fault")
    return edits.join(turns, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("place") == F.col("of_place")), "left").select(
        "conv_id", "step", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "fault")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"conv_id": pa.int64(), "cost": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string()})

    def digests() -> Iterator[dict]:
        for conv_id, edits in _dialogues(batches):
            cost, audit, digest, before = 0, [], hashlib.sha256(), b""
            for row in edits:
                cost += row["price"]
                audit.append(row["edit"])
                if row["edit"] != "D":
                    digest.update(before + f"{row['role']}:{row['text']}".encode())
                    before = b"\n"
            yield {"conv_id": conv_id, "cost": cost, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

    return _batches(digests(), schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per dialogue: its faults, the cost and letters of its repair, and a digest of the repaired turns.

    `conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256`; `gaps` counts the numbers that
    are missing between the first and the last turn, and `illegal` the turns whose role can't follow the one before.
    """
    marked = mark_faults(turns)
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = marked.groupBy("conv_id").agg(
        F.coalesce(missing, F.lit(0)).alias("gaps"), *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"))
    edit, cut_off = F.col("edit"), F.when(F.col("fault") == "truncated", CUT_OFF).otherwise(0)
    price = F.when(edit == "D", DELETE).when(edit == "I", INSERT).when(edit == "R", RETYPE + cut_off).otherwise(cut_off)
    priced = repair_dialogues(marked).select("conv_id", "step", "edit", "role", "text", price.alias("price"))
    digests = _in_order(priced, "step").mapInArrow(_digest, "conv_id long, cost long, audit string, repaired_sha256 string")
    return faults.join(digests.withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
