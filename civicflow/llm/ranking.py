"""Ranked lexical search: the documents whose words match a query best, in exact order.

A word counts in a document by its impact, which grows with its occurrences and falls with the
document's length; a query gives each of its words a weight, which falls with the number of
documents that have it. A score is the sum of weight times impact.

Scoring every document word by word for every query is what this module avoids. Each document's
impacts are folded into a short sketch: a word's hash names a coordinate, and a coordinate keeps
the greatest impact of its words. Looking up a query's words in the sketch gives a bound that the
score can't exceed, for a batch of documents and all queries in one matrix product. Documents are
then scored exactly from the highest bound down, until no bound reaches the worst score that
still counts.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from civicflow.llm.batches import slices, utf8
from civicflow.tables import table_path

#: Bytes of query texts that are searched for in one pass over the documents.
PASS_BYTES = 8 << 20
#: Impacts are parts of a million.
SCALE = 1_000_000
#: ASCII letters in lower case and digits stay, other ASCII characters separate terms.
TERMS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """Terms of a text: runs of ASCII letters and digits and of characters beyond ASCII."""
    return text.translate(TERMS).split() if text else []


def impact(count, length: int):
    """Impact of a term that occurs ``count`` times, in a document of the given relative length (100: average)."""
    return 1000 * SCALE * count // (1000 * count + 8 * length)


class Queries:
    """Queries as weighted terms, and the matrix that turns sketches into bounds."""

    def __init__(self, rows: Sequence[Sequence[bytes]], weights: dict[bytes, int], width: int) -> None:
        self.width = width
        self.weighted = [[(t, weights[t]) for t in row if weights.get(t)] for row in rows]
        self.matrix = np.zeros((width, len(rows)))
        for q, row in enumerate(self.weighted):
            for term, weight in row:
                self.matrix[crc32(term) % width, q] += weight

    def sketch(self, counts: Counter, length: int) -> np.ndarray:
        """The greatest impact at each coordinate."""
        found = np.zeros(self.width)
        at = np.fromiter((crc32(t) for t in counts), np.int64, len(counts)) % self.width
        np.maximum.at(found, at, impact(np.fromiter(counts.values(), np.int64, len(counts)), length))
        return found

    def score(self, q: int, counts: Counter, length: int) -> int:
        return sum(weight * impact(counts[term], length) for term, weight in self.weighted[q] if term in counts)


class Best:
    """The ``k`` best documents of a query so far: higher scores first, then smaller ids, null last."""

    def __init__(self, k: int) -> None:
        self.k, self.rows = k, []

    @property
    def least(self) -> int:
        """A bound below this can't change the result."""
        return self.rows[0][0] if len(self.rows) == self.k else 1

    def add(self, score: int, doc_id: int | None) -> None:
        row = (score, doc_id is not None, -(doc_id or 0))
        if len(self.rows) < self.k:
            heapq.heappush(self.rows, row)
        else:
            heapq.heappushpop(self.rows, row)


def count_terms(docs: DataFrame, wanted: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with a term, all their terms, and the documents that hold each of the ``wanted`` terms.

    Each task counts its own documents, so only sums are shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total, found = 0, 0, Counter()
        for batch in slices(batches):
            for text in utf8(batch["text"]):
                row = terms(text)
                held, total = held + bool(row), total + len(row)
                found.update(shared.value.intersection(row))
        yield pa.RecordBatch.from_pydict({
            "term": pa.array([None, *found], pa.binary()),
            "docs": pa.array([held, *found.values()], pa.int64()),
            "terms": pa.array([total, *[0] * len(found)], pa.int64()),
        })

    rows = docs.select("text").mapInArrow(run, "term binary, docs long, terms long").groupBy("term").agg(
        F.sum("docs").alias("docs"), F.sum("terms").alias("terms")).collect()
    counts = {r.term and bytes(r.term): (r.docs, r.terms) for r in rows}
    held, total = counts.pop(None, (0, 0))
    return held, total, {t: n for t, (n, _) in counts.items()}


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, width: int = 4096) -> DataFrame:
    """The ``k`` best documents for every query.

    ``docs`` has ``doc_id`` (long) and ``text``, ``queries`` has ``item_id`` and ``text``. Returns ``item_id``,
    ``rank`` from 1, ``doc_id`` and ``score`` (above 0). Equal scores go by ascending ``doc_id``, null last.
    Null and empty texts match nothing. Repeated rows of ``docs`` are ranked one by one; equal rows of
    ``queries`` are asked once, and texts that share an ``item_id`` one by one. ``width`` is the length
    of a sketch: a longer one gives closer bounds, never other results.

    Queries are broadcast, at most 8 MB of text at a time: more of them take more passes over the
    documents. A task keeps ``k`` documents for each query.
    """
    spark = docs.sparkSession
    kind = queries.schema["item_id"].dataType
    asked = queries.where("text is not null").select("item_id", "text").distinct()
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = max(1, math.ceil(size / PASS_BYTES))
    order = Window.partitionBy("item_id", "query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    out = None
    for n in range(passes):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n).orderBy("item_id", "text").collect()
        rows = [sorted(set(terms(r.text.encode()))) for r in part]
        held, total, found = count_terms(docs, {t for row in rows for t in row})
        weights = {t: math.floor(1000 * math.log((2 * held + 2) / (2 * df + 1))) for t, df in found.items()}
        shared = spark.sparkContext.broadcast((Queries(rows, weights, width), [r.item_id for r in part]))

        def search(batches: Iterator[pa.RecordBatch], shared=shared, held=held, total=total) -> Iterator[pa.RecordBatch]:
            asked, items = shared.value
            best = [Best(k) for _ in items]
            for batch in slices(batches):
                ids, read = batch["doc_id"].to_pylist(), []
                for i, text in zip(ids, utf8(batch["text"]), strict=True):
                    if row := terms(text):
                        read.append((i, Counter(row), 10 + 90 * len(row) * held // total))
                if not read:
                    continue
                bounds = np.stack([asked.sketch(c, m) for _, c, m in read]) @ asked.matrix
                bounds *= 1 + 1e-9  # sums beyond 2**53 are rounded
                for q, top in enumerate(best):
                    near = np.flatnonzero(bounds[:, q] >= top.least)
                    for at in near[np.argsort(-bounds[near, q], kind="stable")]:
                        if bounds[at, q] < top.least:
                            break
                        i, counts, length = read[at]
                        if score := asked.score(q, counts, length):
                            top.add(score, i)
            found = [(items[q], q, -i if known else None, score)
                     for q, top in enumerate(best) for score, known, i in top.rows]
            columns = zip(*found, strict=True) if found else [[]] * 4
            types = [to_arrow_type(kind), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["item_id", "query", "doc_id", "score"])

        ranked = docs.select("doc_id", "text").mapInArrow(
            search, f"item_id {kind.simpleString()}, query long, doc_id long, score long"
        ).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked = ranked.select("item_id", "rank", "doc_id", "score")
        out = ranked if out is None else out.union(ranked)
    return out


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents closest in words to each benchmark item, to review them for leaks and paraphrases."""
    docs, benchmark = (spark.read.parquet(table_path(root, t)) for t in ("documents", "benchmark"))
    return rank_documents(docs, benchmark, k=10)
