"""Exact similarity join: documents whose sets of word runs overlap in a given part of their union.

All elements have one order, rare ones first. Of two sets that are similar enough, the first few elements of each
then hold a common one: at most a fifth of a set for an overlap of 80 %. A few elements more, and they have several in
common. These elements are a set's signatures, and sets that share enough of them are candidates.

Equal documents count as one set. Only what is linked matters, not each similar pair, so candidates are compared
inside a task, which returns one link for every two groups that it joins: by small sketches first, which tell most sets
apart, then by all elements. At first each set goes to one signature only, which links most copies. Then those signatures
are compared in full behind which sets are still apart: the sets outside of the largest group there with all others.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.llm.batches import slices, utf8, words
from civicflow.llm.components import connected_components
from civicflow.session import new_run_dir
from civicflow.tables import table_path

#: Fewest bits of a sketch, which bounds from below how many elements two sets differ in.
SKETCH = 2048
#: Sets behind one signature are compared in chunks of about this many.
CHUNK = 1 << 10
#: One document in this many is read to find frequent elements, and at most so many of these are put last.
SAMPLED = 16
FREQUENT = 1 << 18
#: Bits of the map that tells which documents to read again.
MAPPED = 1 << 26
#: Sets that a task remembers, to sign equal documents once.
REMEMBERED = 1 << 18
NONE = np.zeros(0, np.uint64)


def shingles(text: bytes | None, length: int) -> np.ndarray:
    """The distinct runs of ``length`` words as sorted hashes; a shorter text is one run, no word none."""
    tokens = words(text)
    if not tokens:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    runs = np.zeros(max(1, len(tokens) - length + 1), np.uint64)
    for k in range(min(length, len(tokens))):
        runs = (runs ^ hashed[k:k + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def frequent_elements(docs: DataFrame, length: int) -> np.ndarray:
    """Elements that many documents hold, the most frequent last, from a part of the documents.

    They only set the order of elements. Any order finds all similar sets; this one keeps signatures rare.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = np.concatenate([NONE, *(shingles(t, length) for t in utf8(batch["text"]))])
            values, counts = np.unique(values, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["element", "held"])

    part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).select("text")
    held = part.mapInArrow(run, "element long, held long").groupBy("element").agg(F.sum("held").alias("held"))
    most = held.where("held > 2").orderBy(F.desc("held"), "element").limit(FREQUENT).toArrow()
    return most["element"].to_numpy().view(np.uint64)[::-1]


def least_shared(size: int | Column) -> int | Column:
    """How many signatures a set has in common with a similar one that is no smaller, at least."""
    return 1 + (F.floor(size / 50) if isinstance(size, Column) else size // 50)


def signatures(values: np.ndarray, percent: int, frequent: np.ndarray = NONE, rank: np.ndarray = NONE) -> np.ndarray:
    """The first elements of a set: two different sets that overlap in ``percent`` of their union have as many of
    these in common as ``least_shared`` says of the smaller one. Elements in ``frequent`` (sorted) come last, by ``rank``."""
    if 100 * len(values) < percent * (len(values) + 1):
        return NONE
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)
        late = frequent[at] == values
        values = np.concatenate([values[~late], values[late][np.argsort(rank[at[late]])]])
    return values[:len(values) * (100 - percent) // 100 + least_shared(len(values))]


def sign_documents(docs: DataFrame, length: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """``doc_id``, ``set_id`` (null without words), ``n_shingles`` and ``signs`` of every row.

    A set that a task has signed a short while ago gets no signatures again.
    """
    rank = np.argsort(frequent)
    frequent = frequent[rank]
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("set_id long, n_shingles long, signs array<long>")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        for batch in slices(batches):
            ids, sizes, signs = [], [], []
            for text in utf8(batch["text"]):
                values = shingles(text, length)
                set_id = xxhash.xxh64_intdigest(values.tobytes()) if len(values) else None
                new = set_id is not None and set_id not in known
                if new:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known.add(set_id)
                ids.append(set_id)
                sizes.append(len(values))
                signs.append(signatures(values, percent, frequent, rank).view(np.int64) if new else np.zeros(0, np.int64))
            offsets = np.cumsum([0, *map(len, signs)])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(ids, pa.uint64()).view(pa.int64()), pa.array(sizes, pa.int64()),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(signs)))], schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def read_sets(docs: DataFrame, length: int, wanted: DataFrame) -> DataFrame:
    """``set_id``, ``size``, ``sketch`` and ``elements`` of the ``wanted`` sets (``set_id``, and ``doc_id`` of a document).

    Documents are told by a map of bits of fixed size, so texts need not be shuffled.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(MAPPED))
    marks = wanted.select(bit.alias("bit")).groupBy(F.expr("bit div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toArrow()
    bits = np.zeros(MAPPED // 64, np.int64)
    bits[marks["word"].to_numpy()] = marks["bits"].to_numpy()
    packed = zlib.compress(bits, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(zlib.decompress(packed), np.int64)
        for batch in slices(batches):
            at = batch["bit"].to_numpy()
            batch = batch.filter(pa.array(bits[at // 64] >> (at % 64) & 1 == 1))
            sets = [s for t in utf8(batch["text"]) if len(s := shingles(t, length))]
            yield pa.RecordBatch.from_pydict({
                "set_id": pa.array([xxhash.xxh64_intdigest(s.tobytes()) for s in sets], pa.uint64()).view(pa.int64()),
                "size": pa.array(map(len, sets), pa.int64()),
                "sketch": pa.array([sketch(s) for s in sets], pa.binary()),
                "elements": pa.array([s.tobytes() for s in sets], pa.binary())})

    read = docs.select(bit.alias("bit"), "text").mapInArrow(run, "set_id long, size long, sketch binary, elements binary")
    return read.join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"])


def sketch(values: np.ndarray) -> bytes:
    """One bit for every part of the space, 1 if the set has an odd number of elements there.

    There are at least twice as many parts as elements, or else the sketches of any two large sets would look alike.
    """
    parts = max(SKETCH, 1 << (2 * len(values) - 1).bit_length())
    return np.packbits(np.bincount((values % np.uint64(parts)).astype(np.int64), minlength=parts) % 2 == 1).tobytes()


class Sketches:
    """Sketches of several lengths, each a power of two. The halves of a long one together are the shorter one."""

    def __init__(self, sketches: list[bytes]) -> None:
        self.lengths = np.array([len(s) // 8 for s in sketches], np.int64)
        longest_first = np.argsort(-self.lengths, kind="stable")
        self.row = np.argsort(longest_first)
        self.tables: dict[int, np.ndarray] = {}
        length = self.lengths.max(initial=0)
        table = np.zeros((0, length), np.uint64)
        while len(table) < len(sketches):
            own = b"".join(sketches[i] for i in longest_first[len(table):] if self.lengths[i] == length)
            table = np.concatenate([table, np.frombuffer(own, np.uint64).reshape(-1, length)])
            self.tables[length] = table
            length //= 2
            table = table[:, :length] ^ table[:, length:]

    def differences(self, a: int, others: np.ndarray) -> np.ndarray:
        """In how many elements set ``a`` and each of ``others`` differ at least."""
        lengths = np.minimum(self.lengths[others], self.lengths[a])
        differ = np.zeros(len(others), np.int64)
        for length in np.unique(lengths):
            at, table = lengths == length, self.tables[length]
            differ[at] = np.bitwise_count(table[self.row[others[at]]] ^ table[self.row[a]]).sum(axis=1, dtype=np.int64)
        return differ


def near_sets(a: int, roots: np.ndarray, sizes: np.ndarray, sketches: Sketches, percent: int) -> np.ndarray:
    """Positions of sets of other groups (``roots``) that may be similar to set ``a`` by their sketches, nearest first."""
    others = np.flatnonzero((roots != roots[a]) & (
        100 * np.minimum(sizes, sizes[a]) >= percent * np.maximum(sizes, sizes[a])))
    differ = sketches.differences(a, others)
    near = differ * (100 + percent) <= (sizes[others] + sizes[a]) * (100 - percent)
    return others[near][np.argsort(differ[near])]


def join_groups(roots: np.ndarray, asks: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Positions of similar sets of different groups (``roots``), one pair for every two groups that they join.

    Sets that ask are compared with all others.
    """
    roots, sizes = roots.copy(), np.array([len(s) for s in sets])
    sketches = Sketches([sketch(s) for s in sets])
    for a in np.flatnonzero(asks):
        others = near_sets(a, roots, sizes, sketches, percent)
        while len(others):
            b, others = others[0], others[1:]
            both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if 100 * both >= percent * (sizes[a] + sizes[b] - both):
                yield a, b
                roots[roots == roots[b]] = roots[a]
                others = others[roots[others] != roots[a]]


def by_block(rows: DataFrame, run: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """What ``run`` makes of all rows of each ``block``."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, last = [], None
        for batch in batches:
            keys = batch["block"].to_numpy()
            for start, end in pairwise([0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)] if len(keys) else []):
                if parts and keys[start] != last:
                    yield from run(pa.Table.from_batches(parts)).to_batches()
                    parts = []
                parts.append(batch.slice(start, end - start))
                last = keys[start]
        if parts:
            yield from run(pa.Table.from_batches(parts)).to_batches()

    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(blocks, schema)


def link_blocks(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join groups within each ``block`` of ``placed``, which has ``set_id``, ``root`` and
    ``asks`` besides."""
    def run(block: pa.Table) -> pa.Table:
        held = [np.frombuffer(e, np.uint64) for e in block["elements"].to_pylist()]
        pairs = list(join_groups(block["root"].to_numpy(), block["asks"].to_numpy(), held, percent))
        a, b = block["set_id"].to_numpy()[np.array(pairs, np.int64).reshape(-1, 2).T]
        return pa.table({"a": a, "b": b})

    rows = placed.select("block", "set_id", "root", "asks").join(sets.select("set_id", "elements"), "set_id")
    return by_block(rows, run, "a long, b long")


def near_blocks(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Rows of ``placed`` whose sets may be similar, by their sketches, to one of another group in their block."""
    columns = ["block", "set_id", "root", "asks"]

    def run(block: pa.Table) -> pa.Table:
        roots, sizes = block["root"].to_numpy(), block["size"].to_numpy()
        sketches = Sketches(block["sketch"].to_pylist())
        kept = np.zeros(len(roots), bool)
        for a in np.flatnonzero(block["asks"].to_numpy()):
            near = near_sets(a, roots, sizes, sketches, percent)
            kept[near] = True
            kept[a] |= len(near) > 0
        return block.select(columns).filter(pa.array(kept))

    rows = placed.select(columns).join(sets.select("set_id", "size", "sketch"), "set_id").select(*columns, "size", "sketch")
    return by_block(rows, run, "block long, set_id long, root long, asks boolean")


def candidates(signed: DataFrame, percent: int) -> DataFrame:
    """``sign`` and ``set_id`` of sets that share enough signatures with sets of fitting sizes.

    Before the first elements that two sets have in common, neither may have lost too many: a place in the order tells
    how large (``reach``) the other set can be.
    """
    by_size = Window.partitionBy("sign").orderBy("n_shingles", "set_id")
    smaller = by_size.rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy("sign")
    rows = signed.select("set_id", "n_shingles", F.posexplode("signs").alias("place", "sign"))
    rows = rows.withColumn("before", F.lag("set_id").over(by_size)).where("before is null or before <> set_id")
    common = least_shared(F.col("n_shingles")) - 1 + F.col("n_shingles") - F.col("place")
    rows = rows.withColumn("common", common).withColumn("reach", F.expr(f"common * {100 + percent} div {percent} - n_shingles"))
    rows = rows.select(
        "sign", "set_id", "n_shingles", "reach", F.lead("n_shingles").over(by_size).alias("next"),
        F.lag("n_shingles").over(by_size).alias("last"), F.min("n_shingles").over(smaller).alias("least"),
        F.max("reach").over(smaller).alias("farthest"))
    rows = rows.where(f"next <= reach or (100 * last >= {percent} * n_shingles and farthest >= n_shingles and least <= reach)")
    # Signatures with the same sets behind them are one.
    rows = rows.select(
        "set_id", "n_shingles", F.count("*").over(group).alias("held"),
        F.bit_xor(F.xxhash64("set_id")).over(group).alias("sign")).where("held > 1").groupBy(
        "set_id", "n_shingles", "sign").agg(F.count("*").alias("signs"))
    shared = F.sum("signs").over(Window.partitionBy("set_id"))
    smallest = F.ceil(F.col("n_shingles") * percent / 100)
    rows = rows.withColumn("shared", shared).where(F.col("shared") >= least_shared(smallest))
    return rows.select("sign", "set_id", F.count("*").over(group).alias("held")).where("held > 1").drop("held")


def apart(shared: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Rows of ``shared`` (``sign``, ``set_id``) whose signature has sets of several groups behind it.

    Adds ``root``, the set's group; ``main``, the largest group there; and the numbers of sets there (``held``) and
    outside of the largest group (``outside``).
    """
    if roots is None:
        placed = shared.withColumn("root", F.col("set_id"))
    else:
        placed = shared.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select(
            "sign", "set_id", F.coalesce("root", "set_id").alias("root"))
    groups = placed.groupBy("sign", "root").agg(F.count("*").alias("sets")).groupBy("sign").agg(
        F.max_by("root", F.struct("sets", "root")).alias("main"), F.sum("sets").alias("held"),
        (F.sum("sets") - F.max("sets")).alias("outside"))
    return placed.join(groups.where("outside > 0"), "sign")


def one_signature(rows: DataFrame, turn: int) -> DataFrame:
    """Place each set behind one of its signatures: the one with most sets, or on later turns any."""
    order = F.struct("held", "sign") if turn == 0 else F.struct(F.xxhash64("sign", F.lit(turn)), "held", "sign")
    chosen = rows.groupBy("set_id", "root").agg(F.max_by(F.struct("sign", "held"), order).alias("at"))
    chunk = F.pmod(F.xxhash64("set_id", F.lit(turn)), F.ceil(F.col("at.held") / CHUNK))
    return chosen.select("at.*", F.xxhash64("at.sign", chunk).alias("block"), "set_id", "root", F.lit(True).alias("asks"))


def all_blocks(rows: DataFrame) -> DataFrame:
    """Place sets so that each one outside of the largest group behind a signature meets all others there.

    Chunks of these sets are the columns of a table, chunks of all sets its rows, and each cell is a block.
    """
    return rows.withColumns({
        "high": F.ceil(F.col("held") / CHUNK), "wide": F.ceil(F.col("outside") / CHUNK), "asks": F.expr("root <> main"),
    }).withColumns({
        "row": F.expr("transform(sequence(0, wide - 1), x -> pmod(xxhash64(set_id), high) * wide + x)"),
        "column": F.expr("transform(sequence(0, high - 1), x -> x * wide + pmod(xxhash64(set_id, 1), wide))"),
    }).select("sign", "set_id", "root", "asks", F.explode(F.expr("if(asks, array_union(row, column), row)")).alias("cell")).select(
        F.xxhash64("sign", "cell").alias("block"), "set_id", "root", "asks")


def similar_documents(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by steps of similar sets.

    A document's set holds its distinct runs of ``length`` words; a shorter text is one run. Two documents are
    linked if their sets overlap in at least ``percent`` of their union. Returns a row for every row of ``docs``:
    ``doc_id``, ``n_shingles`` (size of the set) and ``component_id``, the smallest ``doc_id`` of its group.
    Documents without words are linked with nothing and keep their own id. Null ids keep their row; they name a
    group only if all its ids are null.

    Signatures, sketches and links are written to the session's shared folder, texts and whole sets are not.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "similar")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    signed = written(sign_documents(docs, length, percent, frequent_elements(docs, length)), "signed")
    shared = written(candidates(signed, percent), "shared")
    held = shared.select("set_id").distinct()
    named = written(signed.join(held, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "named")
    sketches = written(read_sets(docs, length, named).select("set_id", "size", "sketch"), "sketches")

    def linked(placed: DataFrame, turn: int) -> DataFrame:
        near = written(near_blocks(placed, sketches, percent), f"near-{turn}")
        sets = read_sets(docs, length, named.join(near, "set_id", "left_semi"))
        return written(link_blocks(near, sets, percent), f"links-{turn}")

    links, roots = [], None
    for turn in range(2):
        placed = written(one_signature(apart(shared, roots), turn), f"placed-{turn}")
        links.append(linked(placed, turn))
        roots = connected_components(reduce(DataFrame.unionByName, links))
        # All sets behind these signatures have met.
        met = placed.groupBy("sign", "held").agg(F.count("*").alias("sets")).where(f"sets = held and held <= {CHUNK}")
        shared = shared.join(met, "sign", "left_anti")
    links.append(linked(all_blocks(apart(shared, roots)), 2))
    roots = connected_components(reduce(DataFrame.unionByName, links))
    groups = signed.groupBy("set_id").agg(F.min("doc_id").alias("least_id"))
    rooted = groups.where("set_id is not null").join(roots, groups.set_id == roots.node, "left").select(
        "set_id", "least_id", F.coalesce("root", "set_id").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    components = rooted.join(least, "root").select("set_id", "component_id")
    return signed.join(components, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias(
            "component_id"))


def document_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their runs of five words."""
    return similar_documents(spark.read.parquet(table_path(root, "documents")))
