"""Repairing conversations: the cheapest edits that restore their order of speakers.

A well-formed conversation is empty, or an optional system turn followed by pairs of
user and assistant turns. Turns that are blank or said before must go, others may stay,
be given to another speaker or be deleted, and empty turns may be inserted.

The edits are found by dynamic programming over the speaker due next. A conversation is
cut into blocks of about the square root of its length. One pass goes back over the
blocks and stores the cost of finishing from every state at the ends of blocks only. A
second pass goes forward, works out the costs inside one block at a time and walks
through it. So a conversation of any length needs the memory of one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What each edit costs; keeping a turn that breaks off costs CUT_OFF on top.
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
# States: nothing said yet, after the system, after the user, after the assistant.
_DUE = ("u", "u", "a", "u")
_AFTER_DUE = (2, 2, 3, 2)
_NAMES = {"u": "user", "a": "assistant"}
_NEVER = 1 << 40
# Blocks are at least this long, so that a usual conversation is one block.
_LEAST_BLOCK = 64
# Turns that one part of a long conversation spans when its rows are put in order.
_PART_TURNS = 4096

Costs = tuple[int, int, int, int]


def _with_inserts(costs: list[int]) -> Costs:
    for _ in range(3):
        costs = [min(c, INSERT + costs[_AFTER_DUE[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


END = _with_inserts([0, _NEVER, _NEVER, 0])


def _edits(mark: str, state: int) -> list[tuple[str, int, int]]:
    """Letter, cost and next state of every edit of a turn, in the order that ties prefer."""
    edits = [("D", DELETE, state)]
    if mark != "x":
        cut_off = CUT_OFF if mark.isupper() else 0
        role = mark.lower()
        if role == "s" and state == 0:
            edits.append(("K", cut_off, 1))
        if role == _DUE[state]:
            edits.append(("K", cut_off, _AFTER_DUE[state]))
        edits.append(("R", REROLE + cut_off, _AFTER_DUE[state]))
    return edits


@lru_cache(maxsize=1 << 16)
def costs_before(mark: str, after: Costs) -> Costs:
    """Cost of finishing from each state before a turn, less the lowest of them."""
    costs = _with_inserts([min(cost + after[to] for _, cost, to in _edits(mark, state)) for state in range(4)])
    lowest = min(costs)
    return tuple(min(c - lowest, _NEVER) for c in costs)


@lru_cache(maxsize=1 << 16)
def _walk(mark: str, after: Costs, state: int) -> tuple[str, int]:
    """The letters that deal with one turn, inserts before it included, and the state behind it."""
    costs = _with_inserts([min(cost + after[to] for _, cost, to in _edits(mark, s)) for s in range(4)])
    letters = ""
    while True:
        tight = {letter: to for letter, cost, to in _edits(mark, state) if cost + after[to] == costs[state]}
        if "D" in tight or (tight and INSERT + costs[_AFTER_DUE[state]] != costs[state]):
            letter = min(tight)
            return letters + letter, tight[letter]
        letters, state = letters + "I", _AFTER_DUE[state]


def _costs_at_block_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go back over the blocks of each conversation, which come last block first."""
    conv, costs = object(), END
    for batch in batches:
        ends = []
        for conv_id, marks in zip(batch.column("conv_id").to_pylist(), batch.column("marks").to_pylist()):
            if conv_id != conv:
                conv, costs = conv_id, END
            ends.append(list(costs))
            for mark in reversed(marks):
                costs = costs_before(mark, costs)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ends, pa.list_(pa.int64()))], [*batch.schema.names, "costs"])


def _edits_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk forward through the blocks of each conversation, one letter or more for every turn."""
    conv, state = object(), 0
    for batch in batches:
        out = []
        columns = ("conv_id", "first", "marks", "last_block", "costs")
        for conv_id, first, marks, last, ends in zip(*(batch.column(c).to_pylist() for c in columns)):
            if conv_id != conv:
                conv, state = conv_id, 0
            after = [tuple(ends)]
            for mark in reversed(marks[1:]):
                after.append(costs_before(mark, after[-1]))
            letters = []
            for mark, costs in zip(marks, reversed(after)):
                step, state = _walk(mark, costs, state)
                letters.append(step)
            if last:
                tail, at = "", state
                while END[at]:
                    tail, at = tail + "I", _AFTER_DUE[at]
                letters.append(tail)
            out.append((conv_id, first, letters))
        if out:
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["conv_id", "first", "letters"])


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out the edits: each turn follows the row that holds its letters."""
    conv, state, place, letter = object(), 0, 0, ""
    for batch in batches:
        out = []
        for conv_id, letters, turn, role, text, cut_off in zip(
            *(batch.column(c).to_pylist() for c in ("conv_id", "letters", "turn", "role", "text", "cut_off"))
        ):
            if conv_id != conv:
                conv, state, place = conv_id, 0, 0
            if letters is not None:
                inserted = letters.rstrip("DKR")
                letter = letters[len(inserted) :]
                for _ in inserted:
                    out.append((conv_id, place, "I", INSERT, None, _NAMES[_DUE[state]], ""))
                    state, place = _AFTER_DUE[state], place + 1
                continue
            cost = DELETE if letter == "D" else (CUT_OFF if cut_off else 0) + (REROLE if letter == "R" else 0)
            if letter == "R":
                role = _NAMES[_DUE[state]]
            out.append((conv_id, place, letter, cost, turn, role, text))
            place += 1
            if letter != "D":
                state = 1 if letter == "K" and role[:1] == "s" else _AFTER_DUE[state]
        if out:
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string())
            names = ["conv_id", "place", "edit", "cost", "turn", "role", "text"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)


def in_order(turns: DataFrame) -> DataFrame:
    """Number the turns of every conversation by ``turn``, NULL first, then role and text.

    Returns ``conv_id``, ``turn``, ``role``, ``text`` (NULL role and text read as one
    space), ``nth`` from 1 and ``turns``, their number. A long conversation is ordered in
    parts, whose sizes are added up first, so no task has to take the whole of it.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")],
        F.floor(F.col("turn") / _PART_TURNS).alias("part"),
    )
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy(F.col("part").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
    parts = parts.select("conv_id", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(whole).alias("turns"))
    inside = Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    numbered = rows.withColumn("inside", F.row_number().over(inside))
    same = numbered["conv_id"].eqNullSafe(parts["conv_id"]) & numbered["part"].eqNullSafe(parts["part"])
    return numbered.join(parts, same).select(
        numbered["conv_id"], "turn", "role", "text", (F.col("before") + F.col("inside")).alias("nth"), "turns"
    )


def _last_sign(text: Column) -> Column:
    """The last character that is no white space; empty without one."""
    return F.right(F.rtrim(text, F.lit(" \t\n\x0b\x0c\r")), F.lit(1))


def faults(ordered: DataFrame) -> DataFrame:
    """The turns of ``in_order`` without text, each with its first fault.

    ``fault`` is ``blank`` (nothing but white space), ``duplicate`` (role and text stood
    earlier in the conversation), ``truncated`` (does not end with a full stop, question
    or exclamation mark) or NULL. Texts are compared by digest, so they are not shuffled.
    """
    last = _last_sign(F.col("text"))
    small = ordered.select("conv_id", "turn", "nth", "turns", "role", last.alias("last"), F.sha2("text", 256).alias("said"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "said").orderBy("nth")) > 1
    fault = F.when(F.col("last") == "", "blank").when(earlier, "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    return small.select("conv_id", "turn", "nth", "turns", "role", fault.alias("fault"))


def repaired(turns: DataFrame, ordered: DataFrame | None = None) -> DataFrame:
    """Repair every conversation by its cheapest edits.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored.
    Returns one row per edit: ``conv_id``, ``place`` (from 0), ``edit`` (``K`` kept, ``R``
    given to another speaker, ``D`` deleted, ``I`` inserted), ``cost``, ``turn``, ``role``,
    ``text``. Leaving out the deleted rows gives the repaired conversation. Blank and
    repeated turns are always deleted. Of equally cheap repairs the one whose edits come
    first in the alphabet is taken. Speakers are known by their first letter.

    The rows of a conversation lie in one partition, in order of place.
    """
    ordered = in_order(turns) if ordered is None else ordered
    length = F.greatest(F.lit(_LEAST_BLOCK), F.ceil(F.sqrt("turns")))
    role = F.substring("role", 1, 1)
    role = F.when(role.isin("s", "u", "a"), role).otherwise("o")
    cut_off = F.col("fault").eqNullSafe("truncated")
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(cut_off, F.upper(role)).otherwise(role)
    marks = F.transform(F.array_sort(F.collect_list(F.struct("nth", "mark"))), lambda x: x["mark"])
    blocks = (
        faults(ordered)
        .select("conv_id", "nth", "turns", mark.alias("mark"), F.floor((F.col("nth") - 1) / length).alias("block"))
        .groupBy("conv_id", "block")
        .agg(F.min("nth").alias("first"), F.array_join(marks, "").alias("marks"), (F.max("nth") == F.max("turns")).alias("last_block"))
    )
    shape = "conv_id long, block long, first long, marks string, last_block boolean"
    back = blocks.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("block"))
    stored = back.mapInArrow(_costs_at_block_ends, f"{shape}, costs array<long>")
    ahead = stored.repartition("conv_id").sortWithinPartitions("conv_id", "block")
    steps = ahead.mapInArrow(_edits_of_blocks, "conv_id long, first long, letters array<string>").select(
        "conv_id", "first", F.posexplode("letters").alias("n", "letters")
    )
    none = F.lit(None)
    steps = steps.select(
        "conv_id", (F.col("first") + F.col("n")).alias("nth"), "letters",
        none.cast("long").alias("turn"), *[none.cast("string").alias(c) for c in ("role", "text")], none.cast("boolean").alias("cut_off"),
    )
    rows = ordered.select(
        "conv_id", "nth", none.cast("string").alias("letters"), "turn", "role", "text", (~_last_sign(F.col("text")).isin(".", "!", "?")).alias("cut_off")
    )
    merged = rows.unionByName(steps).repartition("conv_id").sortWithinPartitions("conv_id", "nth", F.col("letters").isNull())
    return merged.mapInArrow(_apply, "conv_id long, place long, edit string, cost long, turn long, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest, audit, cost, begun = None, None, [], 0, False
    names = ["conv_id", "cost", "audit", "repaired_sha256"]

    def row() -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    out = []
    for batch in batches:
        for conv_id, edit, spent, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "edit", "cost", "role", "text"))):
            if digest is None or conv_id != conv:
                if digest is not None:
                    out.append((conv, cost, "".join(audit), digest.hexdigest()))
                conv, digest, audit, cost, begun = conv_id, hashlib.sha256(), [], 0, False
            audit.append(edit)
            cost += spent
            if edit != "D":
                digest.update(f"{chr(10) if begun else ''}{role}:{text}".encode())
                begun = True
        if out:
            yield row()
            out = []
    if digest is not None:
        out = [(conv, cost, "".join(audit), digest.hexdigest())]
        yield row()


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its repair, a digest of the result.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal``
    the neighbours whose speakers cannot follow each other. The digest is the SHA-256 of
    the repaired ``role:text`` lines.
    """
    ordered = in_order(turns)
    follows = F.lag(F.substring("role", 1, 1)).over(Window.partitionBy("conv_id").orderBy("nth"))
    pair = F.concat("before", F.substring("role", 1, 1))
    found = faults(ordered).withColumn("before", follows)
    counted = found.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")],
        F.count_if(F.col("before").isNotNull() & ~pair.isin("su", "ua", "au")).alias("illegal"),
    )
    # The rows of a conversation lie together and in order, so its digest grows row by row.
    digests = repaired(turns, ordered).mapInArrow(_digests, "conv_id long, cost long, audit string, repaired_sha256 string")
    same = counted["conv_id"].eqNullSafe(digests["conv_id"])
    return counted.join(digests, same).select(counted["*"], "cost", "audit", "repaired_sha256")
