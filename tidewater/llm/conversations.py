"""Repair conversations so that their turns alternate, at the least cost, with an audit of the edits.

A repaired conversation is empty or an optional system turn followed by user and assistant turns
in pairs. Turns are kept for nothing, given another role for 1, deleted for 2, and inserted with an
empty text for 5; a truncated turn that stays costs 5 more. Blank and repeated turns always go.

The cheapest edits are a shortest path over four states, found from the end of a conversation.
Long conversations are cut into chunks that run at the same time: each starts from a cost vector
that is a guess and is run again only if its right neighbour turns out to hand over a vector that
differs by more than a constant. Only differences decide about edits, so a few passes settle
all chunks. The edits are then traced from the start in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.store import discard, written

CHUNK_BITS = 16
WHITE_SPACE = r"\x20\x09-\x0D"

# What has been seen so far: nothing, the system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEXT_ROLE = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
AT_END = (0, 2 * INSERT, INSERT, 0)

Vector = tuple[int, ...]


def _stay(after: Vector, turn: str, state: int) -> tuple[float, float]:
    """Costs of keeping and of relabelling a turn, with all that follows."""
    if turn.isdigit():
        return float("inf"), float("inf")
    extra, kept = TRUNCATED * turn.isupper(), FOLLOWING.get((state, turn.lower()))
    relabelled = FOLLOWING[state, NEXT_ROLE[state]]
    return float("inf") if kept is None else extra + after[kept], extra + RELABEL + after[relabelled]


@lru_cache(maxsize=None)
def costs_before(after: Vector, turn: str) -> Vector:
    """Least cost from each state on, before a turn, given the costs after it."""
    costs = [min(DELETE + after[state], *_stay(after, turn, state)) for state in range(4)]
    for _ in range(3):
        costs = [min(costs[q], INSERT + costs[FOLLOWING[q, NEXT_ROLE[q]]]) for q in range(4)]
    return tuple(costs)


@lru_cache(maxsize=None)
def relative(costs: Vector) -> Vector:
    return tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=None)
def edits_at(after: Vector, turn: str, state: int) -> tuple[str, int]:
    """Cheapest edits up to and including a turn, the least by letter among equals, and the state after them.

    Each edit is its letter and the initial of the role that results.
    """
    costs, edits = costs_before(after, turn), ""
    while True:
        role = NEXT_ROLE[state]
        if DELETE + after[state] == costs[state]:
            return edits + "D-", state
        if INSERT + costs[FOLLOWING[state, role]] == costs[state]:
            edits, state = edits + "I" + role, FOLLOWING[state, role]
        elif _stay(after, turn, state)[0] == costs[state]:
            return edits + "K" + turn.lower(), FOLLOWING[state, turn.lower()]
        else:
            return edits + "R" + role, FOLLOWING[state, role]


def backward(turns: str, after: Vector) -> list[Vector]:
    """Relative costs after each turn of a chunk, last turn first, and at the end those before its first turn."""
    vectors = [relative(after)]
    for turn in reversed(turns):
        vectors.append(relative(costs_before(vectors[-1], turn)))
    return vectors


def trace(turns: str, after: Vector, state: int, last: bool) -> tuple[list[str], int]:
    """Edits of each turn of a chunk entered in ``state``, and the state behind it."""
    vectors, edits = backward(turns, after), []
    for i, turn in enumerate(turns):
        edit, state = edits_at(vectors[len(turns) - 1 - i], turn, state)
        edits.append(edit)
    while last and state in (SYSTEM, USER):
        edits[-1] += "I" + NEXT_ROLE[state]
        state = FOLLOWING[state, NEXT_ROLE[state]]
    return edits, state


def faulty_turns(turns: DataFrame) -> DataFrame:
    """The turns with a row number ``row`` and their first ``fault``: blank, duplicate, truncated or none.

    A duplicate has the role and text of an earlier turn of its conversation. Turns are in the order of
    ``turn``, nulls first; those with the same number stay in the order in which they are read. Null
    roles and texts count as one blank.
    """
    rows = written(turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"), F.monotonically_increasing_id().alias("row")), "turns")
    firsts = (rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min(F.struct("turn", "row")).alias("first"))
              .select(F.col("first.row").alias("row"), F.lit(True).alias("is_first")))
    fault = (F.when(~F.col("text").rlike(f"[^{WHITE_SPACE}]"), "blank")
             .when(F.col("is_first").isNull(), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{WHITE_SPACE}]*\z"), "truncated"))
    return rows.join(firsts, "row", "left").withColumn("fault", fault).drop("is_first")


def _chunks(turns: DataFrame) -> DataFrame:
    """Runs of at most ``2 ** CHUNK_BITS`` turns of one conversation as strings of one sign a turn.

    The sign is the role's initial (``o`` for others), upper case for truncated turns, a digit for those that must go.
    """
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    sign = (F.when(F.col("fault").isin("blank", "duplicate"), "0")
            .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    order = ["conv_id", "turn", "row"]
    placed = (turns.select(*order, sign.alias("sign")).repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("place", F.monotonically_increasing_id()))
    grouped = placed.groupBy("conv_id", F.shiftright("place", CHUNK_BITS).alias("chunk")).agg(
        F.array_sort(F.collect_list(F.struct("place", "row", "sign"))).alias("members"))
    return grouped.select("conv_id", "chunk", F.array_join("members.sign", "").alias("signs"),
                          F.col("members.row").alias("rows"), F.col("members.place").alias("places"))


def _settle(chunks: DataFrame, run: Column, handed: Column) -> DataFrame:
    """Run all chunks from their guesses in ``used``, then again those whose neighbour hands over something else.

    ``run`` yields a struct with the field ``out`` from ``signs``, ``used`` and other columns;
    ``handed`` is what a chunk receives once its neighbours have run.
    """
    current = written(chunks.withColumn("result", run), "chunks")
    while True:
        checked = current.withColumn("handed", handed)
        if checked.where("handed != used").isEmpty():
            return current
        stale = F.col("handed") != F.col("used")
        again = checked.withColumn("stale", stale).withColumn("used", F.col("handed")).drop("handed")
        following = written(again.where("stale").withColumn("result", run).unionByName(again.where("not stale")).drop("stale"), "chunks")
        discard(current)
        current = following


@F.pandas_udf(T.StructType().add("out", T.ArrayType(T.IntegerType())))
def _costs_at_left(signs: pd.Series, used: pd.Series) -> pd.DataFrame:
    return pd.DataFrame({"out": [list(backward(s, tuple(v))[-1]) for s, v in zip(signs, used)]})


@F.pandas_udf(T.StructType().add("out", T.IntegerType()).add("edits", T.ArrayType(T.StringType())))
def _traced(signs: pd.Series, after: pd.Series, used: pd.Series, last: pd.Series) -> pd.DataFrame:
    traced = [trace(s, tuple(v), q, end) for s, v, q, end in zip(signs, after, used, last)]
    return pd.DataFrame({"out": [state for _, state in traced], "edits": [edits for edits, _ in traced]})


def repair(turns: DataFrame) -> DataFrame:
    """All edits that repair the conversations, in the order of ``conv_id``, ``place`` and ``step``.

    ``edit`` is K (kept), R (given another role), D (deleted) or I (inserted). ``role`` and ``text``
    are those of the repaired turn, or of the deleted one; ``cost`` is the edit's. ``turn``, ``fault`` and
    ``old_role`` describe the turn as it was and are null for inserted ones. Of all cheapest edits, those
    whose letters sort first are taken. Other columns of ``turns`` are left out.
    """
    faulty = written(faulty_turns(turns), "faulty-turns")
    order = Window.partitionBy("conv_id").orderBy("chunk")
    end = F.array(*map(F.lit, AT_END))
    costed = _settle(_chunks(faulty).withColumn("used", end), _costs_at_left("signs", "used"),
                     F.coalesce(F.lead("result.out").over(order), end))
    entered = costed.withColumnRenamed("used", "after").drop("result").withColumns({
        "last": F.lead("chunk").over(order).isNull(),
        "used": F.when(F.lag("chunk").over(order).isNull(), START).otherwise(ASSISTANT)})
    traced = _settle(entered, _traced("signs", "after", "used", "last"),
                     F.coalesce(F.lag("result.out").over(order), F.lit(START)))
    edits = traced.select(F.explode(F.arrays_zip("rows", "places", F.col("result.edits").alias("edits"))).alias("e")).select(
        F.col("e.rows").alias("row"), F.col("e.places").alias("place"), F.col("e.edits").alias("edits"))
    each = faulty.join(edits, "row").select("*", F.posexplode(F.regexp_extract_all("edits", F.lit("(..)"))).alias("step", "pair"))
    edit, inserted = F.substring("pair", 1, 1), F.col("pair").startswith("I")
    new_role = F.when(F.col("pair").endswith("u"), "user").otherwise("assistant")
    stays = F.when(edit == "R", RELABEL).otherwise(0) + F.when(F.col("fault") == "truncated", TRUNCATED).otherwise(0)
    return each.select(
        "conv_id", "place", "step", edit.alias("edit"),
        F.when(edit.isin("I", "R"), new_role).otherwise(F.col("role")).alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
        F.when(inserted, INSERT).when(edit == "D", DELETE).otherwise(stays).alias("cost"),
        *(F.when(~inserted, F.col(c)).alias(name) for c, name in (("turn", "turn"), ("fault", "fault"), ("role", "old_role"))))


SUMMARY = ("conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


class _Summary:
    """Figures of one conversation, gathered edit by edit; texts are hashed as they pass."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id, self.faults = conv_id, dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.lowest = self.highest = self.before = None
        self.distinct = self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.digest, self.started = hashlib.sha256(), False

    def add(self, edit: str, role: str, text: str, cost: int, turn: int | None, fault: str | None, old_role: str | None) -> None:
        self.audit.append(edit)
        self.cost += cost
        if edit != "D":
            self.digest.update(f"{chr(10) * self.started}{role}:{text}".encode())
            self.started = True
        if edit == "I":
            return
        if fault:
            self.faults[fault] += 1
        if self.before is not None and self.before + old_role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = old_role[:1]
        if turn is not None and turn != self.highest:
            self.lowest, self.highest = turn if self.lowest is None else self.lowest, turn
            self.distinct += 1

    def row(self) -> tuple:
        gaps = 0 if self.highest is None else self.highest - self.lowest + 1 - self.distinct
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``: faults of its ``turns``, and cost, audit and digest of the repair.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow each other,
    both before the repair. The digest is the SHA-256 of the repaired ``role:text`` lines, which have to
    pass one task in order; it reads them as a stream. A conversation without turns has zeros, no edits and the
    digest of an empty text.
    """
    edits = repair(turns)
    id_type = edits.schema["conv_id"].dataType.simpleString()
    columns = ["edit", "role", "text", "cost", "turn", "fault", "old_role"]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            for conv_id, *edit in zip(*(batch.column(c).to_pylist() for c in ["conv_id", *columns])):
                if current is None or conv_id != current.conv_id:
                    done += [current.row()] if current else []
                    current = _Summary(conv_id)
                current.add(*edit)
            if done:
                yield as_batch(done)
                done = []
        if current:
            yield as_batch([current.row()])

    kinds = {"string": pa.string(), "int": pa.int32()}
    schema = pa.schema([("conv_id", kinds.get(id_type, pa.int64())), *((c, pa.int64()) for c in (
        "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v, t.type) for v, t in zip(zip(*rows), schema)], schema=schema)

    found = (edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
             .select("conv_id", *columns).mapInArrow(summarise, SUMMARY.format(id_type)).withColumnRenamed("conv_id", "found_id"))
    ids = conversations.select("conv_id").distinct()
    empty = {"audit": F.lit(""), "repaired_sha256": F.lit(hashlib.sha256().hexdigest())}
    return ids.join(found, ids["conv_id"].eqNullSafe(found["found_id"]), "left").select(
        "conv_id", *(F.coalesce(F.col(c), empty.get(c, F.lit(0))).alias(c) for c in found.columns[1:]))
