"""Repairing the roles of conversations and rendering them for training.

A legal conversation may open with a system turn and then alternates between user and
assistant, ending with the assistant. Real ones break this: roles repeat, are unknown
or missing. Dynamic programming over the states of this automaton finds the cheapest
repair by merging a turn into the one before, changing its role, or inserting an empty
turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermline.llm.shared import saved

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ["", "system", "user", "assistant"]
# The turns that may follow each state.
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, INSERT = 1, 2, 3
NEVER = 1 << 40


def steps(role: int) -> list[tuple[int, int, int, str, int]]:
    """All ways to read a turn of ``role`` (0: unknown): state before, state after, cost, action, inserted role."""
    out = []
    for before, legal in NEXT.items():
        if role == before != START:
            out.append((before, before, MERGE, "merge", 0))
        for turn in legal:
            out.append((before, turn, 0 if turn == role else RELABEL, "keep" if turn == role else "relabel", 0))
            if role in NEXT[turn]:
                out.append((before, role, INSERT, "insert", turn))
    return out


STEPS = [steps(role) for role in range(4)]
CODES = {name: i for i, name in enumerate(ROLES) if name}
# After the last turn: the assistant must have spoken, if need be in an empty turn.
CLOSING = [NEVER, NEVER, INSERT, 0]


def forward(roles: list[int], start: int) -> tuple[list[int], list[list[tuple | None]]]:
    """Cheapest cost of every state after ``roles`` from ``start``, and the step into it at every turn."""
    cost = [0 if s == start else NEVER for s in range(4)]
    back = []
    for role in roles:
        new, how = [NEVER] * 4, [None] * 4
        for step in STEPS[role]:
            total = cost[step[0]] + step[2]
            if total < new[step[1]]:
                new[step[1]], how[step[1]] = total, step
        cost = new
        back.append(how)
    return cost, back


def repair(roles: list[int], start: int = START, end: int | None = None) -> list[tuple]:
    """The steps of the cheapest repair from ``start`` to ``end`` (None: to the end of the conversation)."""
    cost, back = forward(roles, start)
    state = end if end is not None else min(range(4), key=lambda s: cost[s] + CLOSING[s])
    path = []
    for how in reversed(back):
        path.append(how[state])
        state = how[state][0]
    return path[::-1]


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[tuple]]]:
    """Rows that follow each other with equal first two columns, as (those columns, rows)."""
    key, rows = None, []
    for batch in batches:
        for row in zip(*[c.to_pylist() for c in batch.columns]):
            if row[:2] != key and rows:
                yield key, rows
                rows = []
            key = row[:2]
            rows.append(row)
    if rows:
        yield key, rows


def codes(rows: list[tuple]) -> list[int]:
    return [CODES.get((row[4] or "").strip().lower(), 0) for row in rows]


def boundary_states(turns: DataFrame) -> DataFrame:
    """States in which the pieces of conversations that span several parts begin and end.

    Each piece is reduced to the cost between every two states. Only these small tables
    of one conversation meet in one task.
    """
    spans = turns.groupBy("conv_id").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a < b").select(F.col("conv_id").alias("wide"))
    wide = turns.join(spans, F.col("conv_id").eqNullSafe(F.col("wide")), "left_semi").repartition("part").sortWithinPartitions("part", "conv_id", "place")

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (part, conv), rows in conversations(batches):
            costs = [c for start in range(4) for c in forward(codes(rows), start)[0]]
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([conv], pa.int64()), pa.array([costs], pa.list_(pa.int64()))], names=["part", "conv_id", "costs"])

    def connect(pieces: pa.Table) -> pa.Table:
        rows = sorted(pieces.to_pylist(), key=lambda r: r["part"])
        cost, back = [0, NEVER, NEVER, NEVER], []
        for row in rows:
            table = row["costs"]
            came = [min(range(4), key=lambda s: cost[s] + table[4 * s + e]) for e in range(4)]
            cost = [min(NEVER, cost[came[e]] + table[4 * came[e] + e]) for e in range(4)]
            back.append(came)
        state = min(range(4), key=lambda s: cost[s] + CLOSING[s])
        out = []
        for i in reversed(range(len(rows))):
            out.append((rows[i]["part"], rows[i]["conv_id"], back[i][state], state, i == len(rows) - 1))
            state = back[i][state]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.bool_()))], names=["part", "conv_id", "start", "end", "final"])

    columns = wide.select("part", "conv_id", "place", "turn", "role")
    costs = columns.mapInArrow(reduce, "part int, conv_id long, costs array<long>")
    return costs.groupBy("conv_id").applyInArrow(connect, "part int, conv_id long, start int, end int, final boolean")


def render(turns: DataFrame) -> DataFrame:
    """Repair and render every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per turn: ``conv_id``, ``place`` (its order in the conversation),
    ``turn``, ``role`` (after the repair), ``action`` (keep, merge, relabel or insert, the
    last meaning an empty turn before it) and ``rendered``. A conversation's rendered
    parts in order of ``place`` are its training text. Turns are ordered by ``turn``, then
    role and text; null texts are empty, null or unknown roles are relabelled, and repeated
    rows are turns of their own. Turns with a null ``conv_id`` form one conversation.
    """
    # Ranges of the global order, so that a very long conversation spreads over many tasks.
    order = ["conv_id", "turn", "role", F.xxhash64("text"), "tie"]
    plain = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text", F.monotonically_increasing_id().alias("tie"))
    ranges = plain.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = saved(ranges.select(F.spark_partition_id().alias("part"), "conv_id", F.monotonically_increasing_id().alias("place"), "turn", "role", "text"), "turns")
    states = boundary_states(placed)
    joined = placed.join(states.withColumnRenamed("conv_id", "c").withColumnRenamed("part", "p"), F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p")), "left")
    rows = joined.select("part", "conv_id", "place", "turn", "role", "text", "start", "end", "final").repartition("part").sortWithinPartitions("part", "conv_id", "place")
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("action", pa.string()), ("rendered", pa.string())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for (_, conv), piece in conversations(batches):
            start, end, final = piece[0][6:]
            path = repair(codes(piece), start or START, None if final in (None, True) else end)
            for row, (before, after, _, action, inserted) in zip(piece, path):
                # Marks in the text itself must not open or close a turn.
                text = (row[5] or "").replace("<|", "< |")
                head = "\n" if action == "merge" else ("<|im_end|>\n" if before != START else "")
                if inserted:
                    head += f"<|im_start|>{ROLES[inserted]}\n<|im_end|>\n"
                if action != "merge":
                    head += f"<|im_start|>{ROLES[after]}\n"
                out.append((conv, row[2], row[3], ROLES[after], action, head + text))
            if final in (None, True):
                closing = "<|im_end|>\n" + ("<|im_start|>assistant\n<|im_end|>\n" if path[-1][1] == USER else "")
                out[-1] = (*out[-1][:5], out[-1][5] + closing)
            if len(out) > 5_000:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                out = []
        if out:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return rows.mapInArrow(write, "conv_id long, place long, turn long, role string, action string, rendered string")
