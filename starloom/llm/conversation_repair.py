"""Repair the structure of conversations: lost, repeated, blank and cut turns, and wrong roles.

Turns are put in order over the whole table, so a conversation of any length is spread over
tasks, and cut into blocks.  What a block costs from any state to any other is four by four
numbers; joined from the end of a conversation, they tell each block what the rest costs.
With that, every block finds its cheapest edits (``turn_edits``) in one pass over the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import turn_edits as edits
from starloom.llm.staging import staged

#: Turns and characters after which a conversation goes on in a new block.
BLOCK_TURNS, BLOCK_CHARS = 1 << 15, 1 << 21
SPACE = " \t\n\v\f\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns with their first ``fault``: blank, duplicate, truncated or none.

    A duplicate has the role and text of an earlier turn of its conversation.
    """
    rows = staged(turns.withColumn("digest", F.unhex(F.sha2("text", 256))).withColumn("at", F.monotonically_increasing_id()), "turns")
    same = ["conv", "role", "digest"]
    firsts = rows.groupBy(*same).agg(F.min(F.struct("turn", "at")).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    firsts = firsts.select(*(F.col(c).alias(f"_{c}") for c in same), "first")
    joined = rows.join(firsts, F.expr("conv <=> _conv and role = _role and digest = _digest"), "left")
    rest = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(rest == "", BLANK).when(F.col("at") != F.col("first.at"), DUPLICATE)
             .when(~F.right(rest, F.lit(1)).isin(".", "!", "?"), TRUNCATED))
    return joined.select("conv", "turn", "role", "text", fault.alias("fault"), "digest", "at")


def _blocks(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Runs of turns of one conversation, numbered in the order of the whole table."""
    from pyspark import TaskContext

    place = TaskContext.get().partitionId() << 32
    made: list[dict] = []
    turns: list[dict] = []
    held = chars = 0
    for batch in batches:
        for row in batch.to_pylist():
            conv = row.pop("conv")
            if turns and (conv != made[-1]["conv"] or len(turns) >= BLOCK_TURNS or chars >= BLOCK_CHARS):
                turns, chars = [], 0
            if not turns:
                if len(made) >= 1000 or held >= BLOCK_CHARS:
                    yield pa.RecordBatch.from_pylist(made, schema=schema)
                    made, held = [], 0
                made.append({"conv": conv, "place": place, "turns": turns})
                place += 1
            turns.append(row)
            chars += len(row["text"])
            held += len(row["text"])
    if made:
        yield pa.RecordBatch.from_pylist(made, schema=schema)


def _arcs(blocks: list[list[dict]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = [t for b in blocks for t in b]
    faults = np.array([t["fault"] or "" for t in rows], object)
    initials = np.array([t["role"][:1] for t in rows], object)
    to, cost = edits.arcs(initials, (faults == BLANK) | (faults == DUPLICATE), (faults == TRUNCATED).astype(int))
    return np.array([len(b) for b in blocks]), to, cost


def _block_costs(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        costs = edits.block_costs(*_arcs([r["turns"] for r in rows])).reshape(-1, 16).tolist()
        yield pa.RecordBatch.from_pylist([{"conv": r["conv"], "place": r["place"], "costs": c} for r, c in zip(rows, costs)], schema=schema)


def _costs_after(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """From the last block of each conversation to its first: what is left to pay after a block."""
    conv, after, started = None, edits.END_COST, False
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if not started or row["conv"] != conv:
                conv, after, started = row["conv"], edits.END_COST, True
            out.append({"conv": conv, "place": row["place"], "after": after.tolist()})
            after = (np.array(row["costs"]).reshape(4, 4) + after).min(axis=1)
        yield pa.RecordBatch.from_pylist(out, schema=schema)


_ROLES = {edits.SYSTEM: "system", edits.ASSISTANT: "assistant", edits.USER: "user"}


def _repair(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The edits of conversations whose blocks come in order, each after its costs."""
    conv, state, started, number = None, edits.NOTHING, False, 0
    out: list[dict] = []

    def put(edit: int, turn: dict | None, reached: int) -> None:
        nonlocal number
        row = {"conv": conv, "number": number, "edit": edits.LETTERS[edit]}
        if turn:
            row |= {"turn": turn["turn"], "was_role": turn["role"], "fault": turn["fault"]}
        if edit != edits.DELETE:
            row |= {"role": turn["role"] if edit == edits.KEEP else _ROLES[reached], "text": turn["text"] if turn else ""}
        out.append(row)
        number += 1

    def finish() -> None:
        """Complete the last pair of a conversation."""
        reached = state
        for _ in range(int(edits.END_COST[state]) // 2):
            reached = int(edits.FOLLOWS[reached])
            put(edits.INSERT, None, reached)

    def repair(blocks: list[dict], after: list[list[int]]) -> pa.RecordBatch:
        nonlocal conv, state, started, number
        out.clear()
        before = [conv if started else object(), *(b["conv"] for b in blocks)]
        starts = np.array([-1 if b["conv"] == c else edits.NOTHING for b, c in zip(blocks, before)])
        if starts[0] < 0:
            starts[0] = state
        sizes, to, cost = _arcs([b["turns"] for b in blocks])
        block, row, letter, reached, states = edits.least_edits(starts, np.array(after), sizes, to, cost)
        edge, rows = np.searchsorted(block, np.arange(len(blocks) + 1)), [t for b in blocks for t in b["turns"]]
        for i, b in enumerate(blocks):
            if b["conv"] != before[i]:
                if started:
                    finish()
                conv, started, number = b["conv"], True, 0
            for at in range(edge[i], edge[i + 1]):
                put(letter[at], rows[row[at]] if letter[at] != edits.INSERT else None, int(reached[at]))
            state = int(states[i])
        return pa.RecordBatch.from_pylist(out, schema=schema)

    blocks: list[dict] = []
    after: list[list[int]] = []
    held = 0
    for batch in batches:
        for i in range(0, len(batch), 256):
            for row in batch.slice(i, 256).to_pylist():
                if row["turns"] is None:
                    after.append(row["after"])
                    continue
                blocks.append(row)
                held += sum(len(t["text"]) for t in row["turns"])
                if len(blocks) >= 2000 or held >= BLOCK_CHARS:
                    yield repair(blocks, after)
                    blocks, after, held = [], [], 0
    if blocks:
        yield repair(blocks, after)
    if started:
        out.clear()
        finish()
        yield pa.RecordBatch.from_pylist(out, schema=schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation an optional system turn and then pairs of turns.

    Takes rows of ``conv_id``, ``turn``, ``role`` and ``text``.  Keeping a turn is free, giving it
    the role of a user or an assistant costs 2, deleting it 3 and inserting an empty turn of either
    role 2.  Blank turns and duplicates have to go; a truncated turn that stays costs 1 more.  Of
    equally cheap repairs, the one with the least letters in order is taken.

    Returns the edits of each conversation in order and in one partition: ``conv_id``, ``number``,
    ``edit`` (K, R, D or I), the original ``turn`` and ``was_role`` and its ``fault`` (null for
    inserted turns), and the repaired ``role`` and ``text`` (null for deleted ones).

    Roles are read by their first letter.  Null roles and texts are empty.  Rows without a
    conversation id form one conversation; rows without a turn come first.  Rows of one turn are
    ordered by role and text, so repeated rows are duplicates of the first.  Other columns are not
    read.  An empty table gives an empty result.
    """
    spark = turns.sparkSession
    source = turns.select(F.col("conv_id").alias("conv"), F.col("turn").cast("bigint").alias("turn"),
                          *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    kind = source.schema["conv"].dataType.simpleString()
    order = ["conv", "turn", "role", F.left("text", F.lit(64)), "digest", "at"]
    dealt = with_faults(source).repartitionByRange(*order).sortWithinPartitions(*order).select("conv", "turn", "role", "text", "fault")

    def arrow_map(table: DataFrame, step, schema: str) -> DataFrame:
        arrow = _arrow(spark, schema)
        return table.mapInArrow(lambda b: step(b, arrow), schema)

    turn = "array<struct<turn bigint, role string, text string, fault string>>"
    blocks = staged(arrow_map(dealt, _blocks, f"conv {kind}, place bigint, turns {turn}"), "turn-blocks")
    costs = arrow_map(blocks, _block_costs, f"conv {kind}, place bigint, costs array<bigint>")
    backwards = costs.repartition("conv").sortWithinPartitions("conv", F.desc("place"))
    after = arrow_map(backwards, _costs_after, f"conv {kind}, place bigint, after array<bigint>")
    both = after.unionByName(blocks, allowMissingColumns=True).repartition("conv")
    both = both.sortWithinPartitions("conv", "place", F.col("turns").isNotNull())
    result = (f"conv {kind}, number bigint, edit string, turn bigint, was_role string, fault string, role string, text string")
    return arrow_map(both, _repair, result).withColumnRenamed("conv", "conv_id")


def _summary(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    now: dict = {}

    def row() -> dict:
        gaps = now["last"] - now["least"] + 1 - now["distinct"] if now["distinct"] else 0
        return now | {"gaps": gaps, "audit": b"".join(now["letters"]).decode(), "repaired_sha256": now["sha"].hexdigest()}

    for batch in batches:
        done = []
        for r in batch.to_pylist():
            if r["number"] == 0:
                if now:
                    done.append(row())
                now = {"conv_id": r["conv_id"], "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "letters": [],
                       "sha": hashlib.sha256(), "before": None, "least": None, "last": None, "distinct": 0, "joint": ""}
            letter = r["edit"]
            now["letters"].append(letter.encode())
            now["cost"] += int(edits.COSTS[edits.LETTERS.index(letter)]) + (letter != "D" and r["fault"] == TRUNCATED)
            if letter != "I":
                if r["fault"]:
                    now[r["fault"]] += 1
                pair = None if now["before"] is None else now["before"] + r["was_role"][:1]
                now["illegal"] += pair not in (None, "su", "ua", "au")
                now["before"] = r["was_role"][:1]
                if r["turn"] is not None and r["turn"] != now["last"]:
                    now["distinct"] += 1
                    now["last"], now["least"] = r["turn"], r["turn"] if now["least"] is None else now["least"]
            if letter != "D":
                now["sha"].update(f"{now['joint']}{r['role']}:{r['text']}".encode())
                now["joint"] = "\n"
        yield pa.RecordBatch.from_pylist(done, schema=schema)
    if now:
        yield pa.RecordBatch.from_pylist([row()], schema=schema)


def summarize_repairs(repaired: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it was repaired.

    Takes the result of ``repair_conversations`` as it is, and a table whose ``conv_id`` lists the
    conversations to report, also ones without turns.  Returns ``conv_id``; ``gaps``, the turn
    numbers missing between the first and the last; the numbers of ``blank``, ``duplicate`` and
    ``truncated`` turns; ``illegal``, neighbouring turns whose roles can't follow each other; the
    ``cost``, the letters of all edits (``audit``) and a digest of the repaired ``role:text`` lines.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = f"conv_id {kind}, {', '.join(f'{c} bigint' for c in counts)}, audit string, repaired_sha256 string"
    arrow = _arrow(repaired.sparkSession, schema)
    found = repaired.mapInArrow(lambda b: _summary(b, arrow), schema)
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    nothing = {**dict.fromkeys(counts, F.lit(0)), "audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return ids.join(found, ids["id"].eqNullSafe(found["conv_id"]), "left").select(
        F.col("id").alias("conv_id"), *(F.coalesce(c, empty).alias(c) for c, empty in nothing.items()))


def _arrow(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(spark.createDataFrame([], schema).schema)
