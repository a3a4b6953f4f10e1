"""Conversations brought back to turns that user and assistant take in order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.packing import arrow_schema
from feedline.llm.tables import written

SPACE = " \t\n\x0b\x0c\r"
#: What the repaired turns so far end with.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEXT = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
CHANGE, REMOVE = 3, 4
SETTLE_ROWS = 4096


class Edit:
    """The last edit of a history; histories share what they have in common.

    ``back`` holds the edits 1, 2, 4 and so on before this one, as far as these numbers divide its
    depth, which is two on average and still leads anywhere in logarithmic time. ``hash`` covers
    the letters of the whole history.
    """

    __slots__ = ("letter", "state", "depth", "hash", "back")

    def __init__(self, before: Edit | None, letter: str, state: int):
        self.letter, self.state = letter, state
        self.depth, self.hash, self.back = 0, 0, []
        if before is not None:
            self.depth = before.depth + 1
            self.hash = (before.hash * 1_000_003 + ord(letter)) % ((1 << 61) - 1)
            self.back = [before]
            while self.depth % (1 << len(self.back)) == 0 and len(self.back[-1].back) >= len(self.back):
                self.back.append(self.back[-1].back[len(self.back) - 1])

    def at(self, depth: int) -> Edit:
        edit = self
        while edit.depth > depth:
            edit = next(b for b in reversed(edit.back) if b.depth >= depth)
        return edit

    def parting(self, other: Edit) -> tuple[Edit, Edit]:
        """The first edits in which two histories differ, or twice the end of the shorter one.

        Hashes find how far both read the same. The search holds one history for each row and
        state, so what reads the same is one object; if it isn't, the hashes collided, and the
        objects themselves are compared.
        """
        depth = min(self.depth, other.depth)
        for same in (lambda a, b: a.hash == b.hash, lambda a, b: a is b):
            one, two = self.at(depth), other.at(depth)
            while not same(one, two):
                apart = [pair for pair in zip(one.back, two.back, strict=False) if not same(*pair)]
                if not apart:
                    break
                one, two = apart[-1]
            if one is two or one.back[0] is two.back[0]:
                break
        return one, two

    def reads_before(self, other: Edit) -> bool:
        one, two = self.parting(other)
        return (one.letter, self.depth) < (two.letter, other.depth)


class Repair:
    """The cheapest edits of one conversation, found turn by turn.

    For each state the cheapest history that ends there is kept; of equally cheap ones, that
    whose letters come first. What all of them share is final and is given out as it settles, so
    that a long conversation is not held whole; only turns that stay ambiguous are kept.
    """

    def __init__(self) -> None:
        self.best = {START: (0, Edit(None, "", START))}
        self.insert()
        self.given = self.place = 0

    def offer(self, best: dict, state: int, cost: int, before: Edit, letter: str) -> None:
        held = best.get(state)
        if held is None or cost <= held[0]:
            edit = Edit(before, letter, state)
            if held is None or cost < held[0] or edit.reads_before(held[1]):
                best[state] = (cost, edit)

    def insert(self) -> None:
        for state in (START, SYSTEM, ASSISTANT, USER):
            if state in self.best:
                cost, edit = self.best[state]
                self.offer(self.best, NEXT[state], cost + CHANGE, edit, "I")

    def turn(self, initial: str, fault: str) -> None:
        best: dict = {}
        for state, (cost, edit) in self.best.items():
            self.offer(best, state, cost + REMOVE, edit, "D")
            if fault in ("blank", "duplicate"):
                continue
            kept = cost + CHANGE * (fault == "truncated")
            if initial == "s" and state == START:
                self.offer(best, SYSTEM, kept, edit, "K")
            same = initial == ROLES[NEXT[state]][0]
            self.offer(best, NEXT[state], kept + CHANGE * (not same), edit, "K" if same else "R")
        self.best = best
        self.insert()
        whole = best[ASSISTANT][0]  # it can go on like the others, at most without a system turn
        self.best = {s: b for s, b in best.items() if b[0] <= whole + {START: REMOVE, SYSTEM: 0}.get(s, CHANGE)}

    def settled(self) -> list[tuple]:
        """The edits that all kept histories share and that were not given out yet."""
        shared, *others = (edit for _, edit in self.best.values())
        for other in others:
            one, two = shared.parting(other)
            shared = one if one is two else one.back[0]
        return self.give(shared)

    def end(self) -> tuple[int, list[tuple]]:
        cost, edit = self.best[ASSISTANT]
        if START in self.best:
            other, empty = self.best[START]
            if other < cost or other == cost and empty.reads_before(edit):
                cost, edit = other, empty
        return cost, self.give(edit)

    def give(self, last: Edit) -> list[tuple]:
        edits = []
        while last.back and last.depth > self.given:
            edits.append(last)
            before, last.back = last.back[0], []
            last = before
        out = []
        for edit in reversed(edits):
            self.given, self.place = edit.depth, self.place + (edit.letter != "I")
            out.append((edit.depth, self.place, edit.letter, ROLES[edit.state] if edit.letter in "IR" else None))
        return out


def in_order(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, place, fault``: each conversation's turns numbered from 1.

    Turns without a number come first; equal numbers go by role and text. The first fault counts:
    ``blank``, ``duplicate`` (role and text seen earlier) or ``truncated`` (no end mark).
    """
    plain = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))).repartition("conv_id")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    shown = F.rtrim(F.col("text"), F.lit(SPACE))
    fault = (
        F.when(shown == "", "blank").when(F.row_number().over(copies) > 1, "duplicate").when(~F.right(shown, F.lit(1)).isin(*".!?"), "truncated")
    )
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return plain.withColumn("fault", fault).withColumn("place", place)


EDITS = "edits array<struct<step:long,place:long,letter:string,new_role:string>>"


def searched(ordered: DataFrame) -> DataFrame:
    """``conv_id, cost, edits``: the edits of each conversation in one or more rows, of which the
    last has the cost."""
    kind = ordered.schema["conv_id"].dataType.simpleString()
    fields = arrow_schema(f"conv_id {kind}, cost long, {EDITS}")

    def found(rows: list[tuple]) -> pa.RecordBatch:
        lists = [[dict(zip(("step", "place", "letter", "new_role"), e, strict=True)) for e in edits] for _, _, edits in rows]
        columns = [[r[0] for r in rows], [r[1] for r in rows], lists]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], fields.names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair, current = None, None
        for batch in batches:
            rows = []
            for conv, place, initial, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 1:
                    if repair:
                        rows.append((current, *repair.end()))
                    repair, current = Repair(), conv
                repair.turn(initial, fault)
                if place % SETTLE_ROWS == 0:
                    rows.append((conv, None, repair.settled()))
            yield found(rows)
        if repair:
            yield found([(current, *repair.end())])

    small = ordered.select("conv_id", "place", F.left("role", F.lit(1)).alias("initial"), "fault")
    return small.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(search, f"conv_id {kind}, cost long, {EDITS}")


def repaired(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The audit of each conversation of ``turns`` (conv_id, turn, role, text), and its repaired turns.

    Repaired roles are an optional system turn and then user and assistant in turn, or nothing.
    Keeping a turn is free, changing its role to user or assistant costs 3, removing it 4, an
    inserted empty turn 3, and each truncated turn that stays 3. Blank and duplicate turns go. Of
    the cheapest repairs, the one whose audit (the initials of Keep, Rerole, Delete, Insert)
    reads first is taken.

    The audit has ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``: missing
    turn numbers, faults, and neighbours whose roles may not follow each other. The repaired turns
    have ``conv_id, step, role, text``. NULL roles and texts count as empty, a NULL conv_id is a
    conversation of its own, other columns are ignored, and an empty table gives empty results.
    """
    ordered = written(in_order(turns), "turns")
    edits = written(searched(ordered), "edits")
    before = F.lag(F.left("role", F.lit(1))).over(Window.partitionBy("conv_id").orderBy("place"))
    pair = F.concat(before, F.left("role", F.lit(1)))
    numbers = F.max("turn") - F.min("turn") + 1 - F.sum(F.col("new_turn").cast("long"))
    seen = F.lag("turn").over(Window.partitionBy("conv_id").orderBy("place"))
    faults = (
        ordered.select("conv_id", "turn", "fault", pair.alias("pair"), (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(seen)).alias("new_turn"))
        .groupBy("conv_id")
        .agg(
            F.coalesce(numbers, F.lit(0)).alias("gaps"),
            *(F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in ("blank", "duplicate", "truncated")),
            F.count_if(F.col("pair").isNotNull() & ~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        )
    )
    letters = F.struct(F.coalesce(F.col("edits")[0]["step"], F.lit(0)).alias("step"), F.array_join("edits.letter", "").alias("letters"))
    audits = edits.groupBy("conv_id").agg(F.max("cost").alias("cost"), F.sort_array(F.collect_list(letters)).alias("parts"))
    audits = audits.select(F.col("conv_id").alias("of"), "cost", F.array_join("parts.letters", "").alias("audit"))
    audits = faults.join(audits, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
    each = edits.select(F.col("conv_id").alias("of"), F.inline("edits")).filter("letter <> 'D'")
    taken = ordered.select("conv_id", F.col("place").alias("row"), "role", "text")
    kept = each.filter("letter <> 'I'").join(taken, F.col("of").eqNullSafe(F.col("conv_id")) & (F.col("place") == F.col("row")))
    kept = kept.select("conv_id", "step", F.coalesce("new_role", "role").alias("role"), "text")
    return audits, kept.unionAll(each.filter("letter = 'I'").select("of", "step", "new_role", F.lit("")))


def turn_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's turns in order, as ``role:text`` lines. The lines
    are hashed as they come, so no conversation is held whole."""
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv, _, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if digest is None or conv != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield table(done)
        if digest:
            yield table([(current, digest.hexdigest())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(fields)], fields.names)

    fields = arrow_schema(f"conv_id {kind}, sha256 string")
    lines = turns.select("conv_id", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(run, f"conv_id {kind}, sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """The audit of each conversation and the hash of its repaired turns."""
    audits, repaired_turns = repaired(turns)
    hashes = turn_hashes(repaired_turns).select(F.col("conv_id").alias("of"), "sha256")
    nothing = F.sha2(F.lit(b""), 256)
    joined = audits.join(hashes, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
    return joined.withColumn("repaired_sha256", F.coalesce("sha256", nothing)).drop("sha256")
