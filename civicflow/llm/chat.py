"""Repair the order of roles in conversations, at least cost, and render them for training.

A legal conversation may start with a system turn; then user and assistant take turns, the user
first. Other sequences are repaired by joining a turn to the one before it, by giving it another
role, or by putting an empty turn before it. Each has a cost, and dynamic programming over the
last role finds the cheapest repair of the whole conversation.

A step of that search only depends on the state it starts from, so a stretch of turns can be
searched on its own for every such state. Long conversations are cut into stretches, which are
searched in parallel and then chained.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.llm.batches import slices
from civicflow.session import new_run_dir
from civicflow.tables import table_path

ROLES = ("system", "user", "assistant")
START = 3
JOIN, RELABEL, INSERT = 1, 2, 3
#: For each state (last role, or START) and next role: the roles of empty turns to put between,
#: or None where no turn can come between. A role after itself is joined instead.
BETWEEN = {
    START: {0: [], 1: [], 2: [1]},
    0: {0: None, 1: [], 2: [1]},
    1: {0: None, 1: None, 2: []},
    2: {0: None, 1: [], 2: None},
}
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def step_cost(state: int, role: str | None, new: int) -> float:
    """Cost of giving a turn with ``role`` the role ``new`` after ``state``."""
    relabel = RELABEL * (role != ROLES[new])
    if state == new:
        return JOIN + relabel
    between = BETWEEN[state][new]
    return math.inf if between is None else INSERT * len(between) + relabel


def search(roles: list[str | None], entry: int) -> tuple[list[float], list[list[int]]]:
    """Least cost of every last state from ``entry``, and for each turn the state before it."""
    costs = [math.inf] * 4
    costs[entry] = 0
    back = []
    for role in roles:
        options = [[(costs[s] + step_cost(s, role, new), s) for s in range(4) if costs[s] < math.inf] for new in range(3)]
        best = [min(o, default=(math.inf, 0)) for o in options]
        costs = [c for c, _ in best] + [math.inf]
        back.append([s for _, s in best])
    return costs, back


def trace(back: list[list[int]], last: int) -> list[int]:
    """The states along the cheapest way to ``last``, the entry first."""
    way = [last]
    for before in reversed(back):
        way.append(before[way[-1]])
    return way[::-1]


def sizes(way: list[int]) -> tuple[int, int]:
    """Turns put in and turns joined along a way."""
    put = sum(len(BETWEEN[a][b]) for a, b in zip(way, way[1:], strict=False) if a != b)
    return put, sum(a == b for a, b in zip(way, way[1:], strict=False))


def repair(turns: list[dict], entry: int, last: int, step: int, message: int, ends: bool) -> Iterator[tuple]:
    """The repaired rows of one stretch: step, message, turn, role, text, repair, rendered.

    Joined texts are parts of one message. Rendered parts of a conversation, in the order of
    their steps, make up its whole text. Marks inside a text are broken by a space.
    """
    way = trace(search([t["role"] for t in turns], entry)[1], last)
    for i, (turn, state, new) in enumerate(zip(turns, way, way[1:], strict=False)):
        text = turn["text"] or ""
        plain = text.replace("<|", "< |")
        close = CLOSE if ends and i == len(turns) - 1 else ""
        changed = "relabel" if turn["role"] != ROLES[new] else ""
        if state == new:
            yield step, message - 1, turn["turn"], ROLES[new], text, (changed + " join").strip(), f"\n{plain}{close}"
            step += 1
            continue
        for role in BETWEEN[state][new]:
            before = CLOSE if message else ""
            yield step, message, None, ROLES[role], "", "insert", f"{before}{OPEN}{ROLES[role]}\n"
            step, message = step + 1, message + 1
        before = CLOSE if message else ""
        yield (step, message, turn["turn"], ROLES[new], text, changed or "keep",
               f"{before}{OPEN}{ROLES[new]}\n{plain}{close}")
        step, message = step + 1, message + 1


def cut_stretches(rows: DataFrame, stretch: int) -> DataFrame:
    """Cut conversations into ``block``s of at most ``stretch`` rows, numbered in the order of their turns.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text`` without repeats. They are sorted over ranges that
    may split a conversation; a row's place is its place in the range plus the conversation's rows
    in the ranges before. So no task holds a whole conversation, however long it is. The sorted rows are
    written once, as the ranges must be the same for both steps.
    """
    order = ["conv_id", "turn", "role", "text"]
    path = new_run_dir(rows.sparkSession, "turns")
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id()).withColumn("range", F.shiftright("place", 33)).write.parquet(path)
    placed = rows.sparkSession.read.parquet(path)
    parts = placed.groupBy("conv_id", "range").agg(F.min("place").alias("first"), F.count("*").alias("held"))
    before = F.sum("held").over(Window.partitionBy("conv_id").orderBy("range")) - F.col("held")
    parts = parts.select(F.col("conv_id").alias("conversation"), F.col("range").alias("part"),
                         (F.col("first") - before).alias("start"))
    return placed.join(
        parts, F.col("conv_id").eqNullSafe(F.col("conversation")) & (F.col("range") == F.col("part"))
    ).select(*order, F.floor((F.col("place") - F.col("start")) / stretch).alias("block"))


def repair_conversations(turns: DataFrame, stretch: int = 512) -> DataFrame:
    """Repair and render conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns a row for every turn and every turn put
    in: ``conv_id``, ``step`` (order in the conversation, from 0), ``message`` (joined turns share one),
    ``turn``, ``role``, ``text``, ``repair`` (keep, relabel, join, relabel join or insert) and ``rendered``.

    Turns are ordered by number, then role and text; a null number comes first. Rows that are equal in
    all four columns count once. Roles are compared in lower case without spaces around; any other
    role, or none, must be relabelled. Null texts are empty. Rows with a null ``conv_id`` form one
    conversation. ``stretch`` bounds the turns that are worked on at a time.
    """
    spark = turns.sparkSession
    rows = turns.select("conv_id", "turn", F.lower(F.trim("role")).alias("role"), "text").distinct()
    path = new_run_dir(spark, "stretches")
    cut_stretches(rows, stretch).groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")).write.parquet(path)
    stretches = spark.read.parquet(path)
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def cost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ways = []
            for roles in batch["roles"].to_pylist():
                own = []
                for entry in range(4):
                    costs, back = search(roles, entry)
                    for last in range(3):
                        if costs[last] < math.inf:
                            put, joined = sizes(trace(back, last))
                            own.append({"entry": entry, "last": last, "cost": int(costs[last]),
                                        "rows": len(roles) + put, "messages": len(roles) + put - joined})
                ways.append(own)
            kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("entry", "last", "cost", "rows", "messages")]))
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["block"], pa.array(ways, kind)],
                                             ["conv_id", "block", "ways"])

    way = "array<struct<entry: long, last: long, cost: long, rows: long, messages: long>>"
    costs = stretches.select("conv_id", "block", F.transform("turns", lambda t: t["role"]).alias("roles")).mapInArrow(
        cost, f"conv_id {id_type}, block long, ways {way}")

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            plans = []
            for blocks in batch["blocks"].to_pylist():
                best, history = {START: 0}, []
                for b in blocks:
                    new: dict[int, tuple] = {}
                    for w in b["ways"]:
                        if w["entry"] in best:
                            option = (best[w["entry"]] + w["cost"], w["entry"], w["rows"], w["messages"])
                            new[w["last"]] = min(new.get(w["last"], (math.inf,)), option)
                    history.append(new)
                    best = {last: option[0] for last, option in new.items()}
                last, plan = min(best, key=lambda s: (best[s], s)), []
                for b, options in zip(reversed(blocks), reversed(history), strict=True):
                    _, entry, rows, messages = options[last]
                    plan.append({"block": b["block"], "entry": entry, "last": last, "step": rows, "message": messages})
                    last = entry
                step = message = 0
                for p in reversed(plan):
                    p["step"], step = step, step + p["step"]
                    p["message"], message = message, message + p["message"]
                    p["ends"] = int(p is plan[0])
                plans.append(plan)
            names = ("block", "entry", "last", "step", "message", "ends")
            kind = pa.list_(pa.struct([(n, pa.int64()) for n in names]))
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(plans, kind)], ["conv_id", "plan"])

    plan = "array<struct<block: long, entry: long, last: long, step: long, message: long, ends: long>>"
    plans = costs.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "ways"))).alias("blocks")).mapInArrow(
        chain, f"conv_id {id_type}, plan {plan}").select(F.col("conv_id").alias("conversation"), F.inline("plan"))
    planned = stretches.withColumnRenamed("block", "own").join(
        plans, F.col("conv_id").eqNullSafe(F.col("conversation")) & (F.col("own") == F.col("block")))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string()]
        names = ["step", "message", "turn", "role", "text", "repair", "rendered"]
        for batch in slices(batches):
            at, found = [], []
            for i, r in enumerate(batch.select(["turns", "entry", "last", "step", "message", "ends"]).to_pylist()):
                own = list(repair(**r))
                at += [i] * len(own)
                found += own
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"].take(pa.array(at)), *map(pa.array, zip(*found, strict=True), kinds)], ["conv_id", *names])

    return planned.select("conv_id", "turns", "entry", "last", "step", "message", "ends").mapInArrow(
        render, f"conv_id {id_type}, step long, message long, turn long, role string, text string, repair string,"
        " rendered string")


def training_chats(spark: SparkSession, root: str) -> DataFrame:
    """All conversations with a legal order of roles, rendered turn by turn."""
    return repair_conversations(spark.read.parquet(table_path(root, "conversations")))
