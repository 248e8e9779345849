"""Exact top-k search by inner product over integer vectors, without an index.

Rows are read as sparse vectors: a term is a position in the vector, its weight the value
there. Queries and candidates are cut into blocks of bounded size; each task holds one block of
each. It lists the candidates of every term (the postings), and each query adds its own weight
times the posting weights into a dense array of scores, term by term. Only the best ``k`` of a
block leave the task, and a last step merges the blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.tables import table_path


class Postings:
    """Candidates by term. ``vectors`` may differ in length; what is missing counts as zero."""

    def __init__(self, vectors: list[np.ndarray]) -> None:
        lengths = np.array([len(v) for v in vectors], np.int64)
        weights = np.concatenate([*vectors, np.zeros(0, np.int64)]).astype(np.int64)
        rows = np.repeat(np.arange(len(vectors)), lengths)
        terms = np.arange(len(weights)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        kept = np.flatnonzero(weights)
        kept = kept[np.argsort(terms[kept], kind="stable")]
        self.size = len(vectors)
        self.rows, self.weights = rows[kept], weights[kept]
        self.ends = np.searchsorted(terms[kept], np.arange(lengths.max(initial=0) + 1))

    def scores(self, query: np.ndarray) -> np.ndarray:
        """Inner products of a query with every candidate."""
        out = np.zeros(self.size, np.int64)
        for term in np.flatnonzero(query[: len(self.ends) - 1]):
            span = slice(self.ends[term], self.ends[term + 1])
            out[self.rows[span]] += query[term] * self.weights[span]
        return out


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores; of equal ones, those that come first."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 10, query_block: int = 1024, candidate_block: int = 16384
) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query row.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (array of long); ``is_query`` picks the
    queries. A row is never its own answer: candidates are all rows with another ``vec_id``.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``. Rows with a null id, a null vector or null components take no part. Repeated rows
    are candidates once each; a query id that repeats is asked once, with its smallest vector.
    """
    rows = vectors.where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
    queries = rows.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = max(1, math.ceil(queries.count() / query_block))
    candidate_blocks = max(1, math.ceil(rows.count() / candidate_block))

    def deal(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        """Put rows into one of ``count`` blocks and copy them to all blocks of the other side."""
        return df.select(
            "vec_id", "vector",
            F.pmod(F.xxhash64("vec_id", "vector"), F.lit(count)).alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")).alias(other),
        )

    def search(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        given = given.sort_values("vec_id", kind="stable")
        ids, postings = given["vec_id"].to_numpy(), Postings(list(given["vector"]))
        found = []
        for query_id, vector in zip(asked["vec_id"], asked["vector"], strict=True):
            scores = postings.scores(np.asarray(vector, np.int64))
            others = np.flatnonzero(ids != query_id)
            chosen = others[best(scores[others], k)]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[chosen], "score": scores[chosen]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    asked = deal(queries, "query_block", blocks, "candidate_block", candidate_blocks)
    given = deal(rows, "candidate_block", candidate_blocks, "query_block", blocks)
    keys = ["query_block", "candidate_block"]
    partial = asked.groupBy(*keys).cogroup(given.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others.

    Components are scaled to integers, floor(1024 x), so scores are exact and do not depend on
    the order of adding. Vectors with null or non-finite components take no part.
    """
    exact = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(exact, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = spark.read.parquet(table_path(root, "embeddings")).where(finite).select(
        "vec_id", F.transform(exact, lambda x: F.floor(x * 1024)).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 100 == 0, k=10)
