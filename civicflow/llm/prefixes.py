"""The tree of shared conversation openings: which first turns many conversations have in common.

A node stands for a sequence of first turns, its members are the conversations that start with it.
Where many members share long openings, a model can keep its state for them and read each once.

Conversations become rows of turn numbers, padded to equal length. Once they are sorted, the members of
a node are neighbours at every depth: a node starts where a row differs from the one before it in any
column so far. So one pass over the columns gives all nodes with their sums. Rows are sorted over
ranges, one range to a task; nodes that reach over the edge of a range come out in parts, which are put
together at the end. Long conversations are cut into blocks of turns, and the rows of a later block
are sorted below the opening that leads to them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.batches import slices
from civicflow.llm.chat import cut_stretches
from civicflow.session import new_run_dir

PAD = np.iinfo(np.int64).min
#: The order of rows, in Spark and within a task.
ORDER = ["block", "above", "turns", "more", "conv_id"]
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
PART = ("key long, range int, conv_id long, depth long, parent_conv_id long, parent_key long, n_convs long,"
        " n_children long, n_leaves long, saved_tokens long, ends string")


class Range:
    """The sorted rows of a range, and how many columns each shares with the row before it.

    ``rows`` includes the rows next to the range, marked as not ``own``, so that its edges are known.
    """

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.combine_chunks()
        turns = rows["turns"].combine_chunks()
        size = turns.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        filled = np.arange(size.max(initial=0)) < size[:, None]
        matrix, weight = np.full(filled.shape, PAD), np.zeros(filled.shape, np.int64)
        matrix[filled] = turns.flatten().to_numpy()
        weight[filled] = rows["sizes"].combine_chunks().flatten().to_numpy()
        block, above, more, conv, own = (
            rows[c].to_numpy() for c in ("block", "above", "more", "conv_id", "own"))
        order = np.lexsort([conv, more, *matrix.T[::-1], above, block])
        columns = np.column_stack([block, above, matrix])[order]
        size = size[order]
        changed = np.logical_or.accumulate(columns[1:] != columns[:-1], axis=1)
        #: -1 below another opening, and for what follows the last row of all.
        shared = np.concatenate([[-1], np.minimum((~changed).sum(axis=1) - 2, size[1:]), [-1]])
        shared = np.maximum(shared, -1)
        own = np.flatnonzero(own[order])
        self.rows = rows.take(pa.array(order[own]))
        self.size, self.shared, self.next = size[own], shared[own], shared[own + 1]
        turns, weight = columns[own, 2:], weight[order[own]]
        none = np.zeros((len(own), 1), np.int64)
        #: For each depth, a key of the opening and the bytes of its turns in this block.
        self.keys = columns[own, 1:2] ^ np.concatenate(
            [none, np.bitwise_xor.accumulate(np.where(turns == PAD, 0, turns), axis=1)], axis=1)
        self.weight = np.concatenate([none, weight.cumsum(axis=1)], axis=1)
        self.repeated = np.take_along_axis(self.weight, np.maximum(self.shared, 0)[:, None], axis=1)[:, 0]

    def column(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy()

    def leaves(self) -> np.ndarray:
        """1 for the last of equal conversations that no other continues, else 0."""
        return ((self.next < self.size) & ~self.column("more")).astype(np.int64)


def measure_rows(rows: pa.Table) -> pa.Table:
    """What a row of a later block adds to the nodes above it."""
    data = Range(rows)
    return pa.table({
        "conv_id": data.rows["conv_id"], "block": data.rows["block"], "saved": data.repeated, "leaves": data.leaves(),
        "first": (data.shared < 1).astype(np.int64)})


def list_nodes(rows: pa.Table, length: int) -> pa.Table:
    """The nodes of a range. Those with parts in other ranges, or children in the next block, have a ``key``."""
    data, parts = Range(rows), []
    conv, more, block, number = (data.column(c) for c in ("conv_id", "more", "block", "range"))
    first_below, saved_below = data.column("first_below"), data.column("saved_below")
    leaves = np.where(more, data.column("leaves_below"), data.leaves())
    names = conv.astype(str)
    for depth in range(data.keys.shape[1] if len(conv) else 0):
        starts = data.shared < depth
        starts[0] = True
        first, node = np.flatnonzero(starts), np.cumsum(starts) - 1
        last = np.append(first[1:], len(conv)) - 1
        on_edge = more & (data.size == depth)
        children = ((data.shared <= depth) & (data.size > depth)) + np.where(on_edge, first_below, 0)
        saved = np.maximum(data.repeated - data.weight[:, max(depth - 1, 0)], 0) + saved_below
        sums = [np.add.reduceat(x, first) for x in (np.ones(len(conv), np.int64), children, leaves, saved)]
        least = np.minimum.reduceat(conv, first)
        keyed = (data.shared[first] >= depth) | (data.next[last] >= depth) | np.logical_or.reduceat(on_edge, first)
        keyed |= depth == 0
        kept = (data.size[first] >= depth) & ((depth > 0) | (block[first] == 0))
        ending = (data.size == depth) & ~more
        ends = [",".join(names[i:j + 1][ending[i:j + 1]]) for i, j in zip(first[kept], last[kept], strict=True)]
        ends = [e if k else sha256(e.encode()).hexdigest() for e, k in zip(ends, keyed[kept], strict=True)]
        if depth:
            up = above_node[first]
            parent, known = above_least[up], ~above_keyed[up]
            parent_key = data.keys[first, depth - 1]
        else:
            parent, known, parent_key = least, np.zeros(len(first), bool), data.keys[first, 0]
        parts.append(pa.table({
            "key": pa.array(data.keys[first, depth][kept], mask=~keyed[kept]),
            "range": number[first][kept],
            "conv_id": least[kept],
            "depth": block[first][kept] * length + depth,
            "parent_conv_id": pa.array(parent[kept], mask=~known[kept]),
            "parent_key": pa.array(parent_key[kept], mask=known[kept] | (depth == 0)),
            **{name: x[kept] for name, x in zip(SUMS, sums, strict=True)},
            "ends": pa.array(ends, pa.string()),
        }))
        above_node, above_least, above_keyed = node, least, keyed
    return pa.concat_tables(parts)


def join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put nodes together from their parts, which come one after the other in the order of ranges."""
    node, digest = None, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{**node, "ends": digest.hexdigest()}], schema)

    for batch in slices(batches):
        schema = batch.schema
        for part in batch.to_pylist():
            ends = part["ends"].encode()
            if node and (node["key"], node["depth"]) == (part["key"], part["depth"]):
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for name in SUMS:
                    node[name] += part[name]
                digest.update(b"," + ends if ends and node["ends"] else ends)
                node["ends"] = node["ends"] or part["ends"][:1]
                continue
            if node:
                yield finished()
            node, digest = {**part, "ends": part["ends"][:1]}, sha256(ends)
    if node:
        yield finished()


def shared_openings(
    turns: DataFrame, conversations: DataFrame | None = None, length: int = 64, range_rows: int = 20_000
) -> DataFrame:
    """The tree of openings that conversations share.

    ``turns`` has ``conv_id`` (long), ``turn``, ``role`` and ``text``; ``conversations`` may name further ones by
    ``conv_id``, which have no turns. Returns a row for every distinct sequence of first turns, from the
    empty one at depth 0: ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (the parent's
    ``conv_id``, null at depth 0), ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes below or equal to it
    without children), ``saved_tokens`` (UTF-8 bytes that members need not read again, here and below) and
    ``ends_sha256`` (of the ids, ascending and joined by commas, of the members that end here).

    Turns are ordered by number, then role and text, null first; repeated rows stay. Null roles and texts
    count as empty. Rows with a null ``conv_id`` belong to no conversation and are left out. Turns are compared by
    64-bit hashes. No conversation at all gives no row. ``length`` bounds the turns in a row of the matrix,
    ``range_rows`` the rows that a task sorts at a time; neither changes the result.
    """
    spark = turns.sparkSession
    named = turns.where("conv_id is not null").select("conv_id", "turn", *(
        F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    placed = cut_stretches(named, 1).select(
        "conv_id", F.col("block").alias("place"), F.xxhash64("role", "text", "block").alias("turn"),
        F.octet_length("text").cast("long").alias("size"))
    rows = placed.groupBy("conv_id", F.floor(F.col("place") / length).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "turn", "size"))).alias("own"), F.bit_xor("turn").alias("key"))
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select("conv_id").distinct().join(
            named.select("conv_id"), "conv_id", "left_anti")
        rows = rows.unionByName(silent.select(
            "conv_id", F.lit(0).cast("long").alias("block"), F.array().cast(rows.schema["own"].dataType).alias("own"),
            F.lit(0).cast("long").alias("key")))
    by_block = Window.partitionBy("conv_id").orderBy("block")
    rows = rows.select(
        "conv_id", "block",
        F.coalesce(F.bit_xor("key").over(by_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("above"),
        F.col("own.turn").alias("turns"), F.col("own.size").alias("sizes"),
        F.lead("block").over(by_block).isNotNull().alias("more"))
    path = new_run_dir(spark, "openings")
    rows.write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    ranges = max(1, math.ceil(rows.count() / range_rows))
    rows.repartitionByRange(ranges, *ORDER).withColumn("range", F.spark_partition_id()).write.parquet(f"{path}/ranges")
    rows = spark.read.parquet(f"{path}/ranges")

    by_range = Window.orderBy("range")
    whole = F.struct(*ORDER, "sizes")
    edges = rows.groupBy("range").agg(F.min(whole).alias("first"), F.max(whole).alias("last")).select(
        "range", F.array(F.lag("last").over(by_range), F.lead("first").over(by_range)).alias("edges"))
    edges = edges.select("range", F.explode("edges").alias("edge")).where("edge is not null").select(
        "range", "edge.*", F.lit(False).alias("own"))
    rows = rows.withColumn("own", F.lit(True))

    measured = rows.unionByName(edges).where("block > 0").groupBy("range").applyInArrow(
        measure_rows, "conv_id long, block long, saved long, leaves long, first long")
    below = by_block.rowsBetween(0, Window.unboundedFollowing)
    measured = measured.select(
        "conv_id", (F.col("block") - 1).alias("block"), F.sum("saved").over(below).alias("saved_below"),
        F.sum("leaves").over(below).alias("leaves_below"), F.col("first").alias("first_below"))
    sums = ["saved_below", "leaves_below", "first_below"]

    def nodes_of(rows: pa.Table) -> pa.Table:
        return list_nodes(rows, length)

    nodes = rows.join(measured, ["conv_id", "block"], "left").unionByName(edges, allowMissingColumns=True).fillna(
        0, sums).groupBy("range").applyInArrow(nodes_of, PART)
    nodes.write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")
    joined = nodes.where("key is not null").repartition("key").sortWithinPartitions("key", "depth", "range").mapInArrow(
        join_parts, PART)
    parents = joined.select(F.col("key").alias("parent_key"), (F.col("depth") + 1).alias("depth"),
                            F.col("conv_id").alias("parent"))
    return nodes.where("key is null").unionByName(joined).join(parents, ["parent_key", "depth"], "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "parent").alias("parent_conv_id"), *SUMS,
        F.col("ends").alias("ends_sha256"))
