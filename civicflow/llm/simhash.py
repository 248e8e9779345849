"""Near-duplicate documents by SimHash fingerprints and an exact search for close fingerprints.

Documents become 64-bit fingerprints. Equal fingerprints are grouped first, so thousands of
copies cost no more than one. Pairs of different fingerprints within the distance are found by
walking a binary trie against itself: two nodes are visited together, their differing bits
are added up, and the pair is given up once they exceed the distance. To spread the walk over
tasks, fingerprints are dealt by one of their blocks of bits: of ``distance + 1`` blocks, two
close fingerprints share at least one, and the trie that puts that block first needs no
differing bits there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.batches import add_text_columns, utf8, words
from civicflow.llm.components import connected_components
from civicflow.session import new_run_dir
from civicflow.tables import table_path

BITS = 64
SEED = 42
#: Node pairs (trie) or shingles (fingerprints) that are worked on at a time.
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a text: a bit is set if it is set in over half of the shingles' hashes.

    Shingles are runs of ``shingle`` words joined by spaces; a shorter text is one shingle, and
    a text without words has fingerprint zero.
    """
    tokens = words(text)
    if not tokens:
        return 0
    if len(tokens) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(tokens), SEED)
    count = len(tokens) - shingle + 1
    runs = map(b" ".join, zip(*(tokens[i:] for i in range(shingle)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), "<u8", count)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, CHUNK):
        part = hashes[start:start + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long with the 64 bits) of every row, nulls included."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(np.array([fingerprint(x, shingle) for x in utf8(texts)], np.uint64).view(np.int64))]

    return add_text_columns(docs, ["doc_id"], "fingerprint long", compute)


def close_pairs(values: np.ndarray, distance: int, same_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of ``values`` (sorted, distinct, unsigned) at most ``distance`` bits
    apart that agree in their first ``same_bits`` bits, a batch at a time.

    A trie node is a range of the sorted values. The walk keeps batches of node pairs with the
    bits that differ so far; a pair of single values is settled by counting the rest at once.
    """
    n = len(values)
    ones = np.zeros((BITS, n + 1), np.int32)
    for depth in range(BITS):
        np.cumsum((values >> np.uint64(BITS - 1 - depth)) & np.uint64(1), out=ones[depth, 1:])
    todo = [(0, np.array([[0], [n], [0], [n], [0]]))]
    while todo:
        depth, nodes = todo.pop()
        if nodes.shape[1] > CHUNK:
            middle = nodes.shape[1] // 2
            todo += [(depth, nodes[:, :middle]), (depth, nodes[:, middle:])]
            continue
        a, a_end, b, b_end, _ = nodes
        single = (a_end - a == 1) & (b_end - b == 1)
        i, j = a[single & (a < b)], b[single & (a < b)]
        near = np.bitwise_count(values[i] ^ values[j]) <= distance
        if near.any():
            yield i[near], j[near]
        nodes = nodes[:, ~single]
        if depth == BITS or not nodes.shape[1]:
            continue
        a, a_end, b, b_end, errors = nodes
        row = ones[depth]
        a_one = a_end - (row[a_end] - row[a])
        b_one = b_end - (row[b_end] - row[b])
        own = a == b
        children = [
            np.stack([a, a_one, b, b_one, errors]),
            np.stack([a_one, a_end, b_one, b_end, errors]),
        ]
        if depth >= same_bits:
            children += [
                np.stack([a, a_one, b_one, b_end, errors + 1]),
                np.stack([a_one, a_end, b, b_one, errors + 1])[:, ~own],
            ]
        children = np.concatenate(children, axis=1)
        alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= distance)
        todo.append((depth + 1, children[:, alive]))


def merge_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give all that is linked by the pairs (i, j) the smallest label among them, in place."""
    while True:
        left, right = labels[i], labels[j]
        apart = left != right
        if not apart.any():
            return
        i, j, left, right = i[apart], j[apart], left[apart], right[apart]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels != (up := labels[labels])).any():
            labels[:] = up


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links between distinct fingerprints at most ``distance`` bits apart.

    ``prints`` has one column ``fingerprint`` without repeats. Each task returns a link from a
    fingerprint to the first one of its group instead of every close pair, so a large group of
    near copies gives as many rows as it has fingerprints; what is linked stays linked.
    """
    blocks = distance + 1
    starts = [BITS * k // blocks for k in range(blocks)]
    widths = [end - start for start, end in zip(starts, [*starts[1:], BITS], strict=True)]
    turned = F.array(*(
        F.struct(
            F.lit(k).alias("block"),
            F.shiftleft("fingerprint", start).bitwiseOR(F.shiftrightunsigned("fingerprint", BITS - start))
            .alias("turned") if start else F.col("fingerprint").alias("turned"),
        )
        for k, start in enumerate(starts)
    ))
    key = F.coalesce(*(
        F.when(F.col("block") == k, F.shiftrightunsigned("turned", BITS - width)) for k, width in enumerate(widths)
    ))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        block, turned = (table[c].to_numpy() for c in ("block", "turned"))
        for k, start in enumerate(starts):
            values = np.sort(turned[block == k].view(np.uint64))
            labels = np.arange(len(values))
            for i, j in close_pairs(values, distance, widths[k]):
                merge_labels(labels, i, j)
            back = values if not start else (values >> np.uint64(start)) | (values << np.uint64(BITS - start))
            linked = labels != np.arange(len(values))
            yield pa.RecordBatch.from_pydict({
                "a": pa.array(back[linked].view(np.int64)),
                "b": pa.array(back[labels[linked]].view(np.int64)),
            })

    dealt = prints.select(F.inline(turned)).withColumn("key", key).repartition("block", "key")
    return dealt.select("block", "turned").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` of its group (its own, if it has no copies).
    Documents without words have fingerprint zero and are linked like any other. Null ids keep
    their row; they never name a group, whose ``component_id`` is null only if all ids are.

    The fingerprints are written to the session's shared folder once, as three steps read them.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "fingerprints")
    fingerprints(docs, shingle).write.parquet(path)
    prints = spark.read.parquet(path)
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    roots = connected_components(link_fingerprints(groups.select("fingerprint"), distance))
    rooted = groups.join(roots, groups.fingerprint == roots.node, "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    components = rooted.join(least, "root").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents: 3-word shingles, fingerprints up to 3 bits apart.

    Keeping the rows whose ``doc_id`` equals ``component_id`` leaves one document per group.
    """
    return near_duplicates(spark.read.parquet(table_path(root, "documents")), shingle=3, distance=3)
