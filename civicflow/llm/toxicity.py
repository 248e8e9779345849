"""Toxicity by a chain of linear classifiers over words and beginnings of words.

Categories are predicted one after the other. Each model sees the words of the text and the
probabilities of the categories before it. For training, these come from models that did not see
the row (out of fold), as they will when the chain is applied. Beginnings of words let a stem count
in forms that were never labelled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.llm.batches import Remembered, add_text_columns, plain_words, slices, utf8
from civicflow.llm.linear import SparseRows, fit_logistic, sigmoid
from civicflow.tables import table_path

#: Lengths, in bytes, of the beginnings of words that are features.
STARTS = range(4, 9)
FOLDS = 3


def word_features(word: bytes) -> set[int]:
    """Checksums of a word and its beginnings."""
    return {zlib.crc32(word), *(zlib.crc32(word[:n], 1) for n in STARTS if n <= len(word))}


def text_features(text: bytes | None) -> set[int]:
    return set(chain.from_iterable(map(word_features, set(plain_words(text)))))


class ToxicityChain:
    """A trained chain. ``weights`` has a row for each feature in ``keys`` and a column per category;
    ``links[k]`` has the constant of category k and its weights for the categories before it."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray, links: list[np.ndarray]) -> None:
        self.rows = dict(zip(keys.tolist(), weights, strict=True))
        self.links = links
        self.known = Remembered(self._known, 200_000)

    def _known(self, word: bytes) -> tuple[int, ...]:
        return tuple(f for f in word_features(word) if f in self.rows)

    def probabilities(self, text: bytes | None) -> list[float]:
        """One probability for each category, in the chain's order."""
        present = set(chain.from_iterable(map(self.known.__getitem__, set(plain_words(text)))))
        scores = sum((self.rows[f] for f in present), np.zeros(len(self.links)))
        found: list[float] = []
        for score, link in zip(scores, self.links, strict=True):
            found.append(float(sigmoid(score + link @ np.array([1.0, *found]))))
        return found


def find_sorted(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places in ``keys`` (sorted) of those ``values`` that are there."""
    at = np.searchsorted(keys, values)
    at[at == len(keys)] = 0
    return at[keys[at] == values] if len(keys) else at[:0]


def fit_chain(texts: list[np.ndarray], labels: np.ndarray, least_rows: int = 3, features: int = 4000) -> tuple:
    """Fit a chain on feature sets and 0/1 labels (a column per category).

    Features in fewer than ``least_rows`` rows are left out, and of the others those that differ least
    between the classes, down to ``features``. Returns what ``ToxicityChain`` takes.
    """
    if not texts:
        count = labels.shape[1]
        return np.zeros(0, np.uint32), np.zeros((0, count)), [np.zeros(1 + k) for k in range(count)]
    every = np.concatenate(texts)
    every.sort()
    first = np.flatnonzero(np.diff(every, prepend=-1))
    keys, seen = every[first], np.diff(first, append=len(every))
    keys, seen = keys[seen >= least_rows], seen[seen >= least_rows]
    del every, first
    rows = [find_sorted(keys, t) for t in texts]
    gap = np.zeros(len(keys))
    for column in labels.T:
        inside = np.zeros(len(keys))
        for own, value in zip(rows, column, strict=True):
            inside[own] += value
        gap = np.maximum(gap, (inside - seen * column.mean()) ** 2 / np.maximum(seen * column.mean(), 0.1))
    kept = np.sort(np.argsort(-gap, kind="stable")[:features])
    rows = SparseRows([find_sorted(kept, r) for r in rows], len(kept))
    fold = np.arange(len(texts)) % FOLDS
    weights, links, before = np.zeros((len(kept), labels.shape[1])), [], np.zeros((len(texts), 0))
    for k, target in enumerate(labels.T):
        own = rows.with_columns(before)
        weights[:, k], link = fit_logistic(own, target)
        links.append(link)
        if k + 1 < labels.shape[1]:
            unseen = np.zeros(len(texts))
            for f in range(FOLDS):
                model = fit_logistic(own.take(fold != f), target[fold != f])
                unseen[fold == f] = sigmoid(own.take(fold == f).scores(*model))
            before = np.column_stack([before, unseen])
    useful = np.abs(weights).sum(axis=1) > 0
    return keys[kept][useful], weights[useful], links


@lru_cache(maxsize=1)
def loaded(content: tuple) -> ToxicityChain:
    """One chain per worker process and training."""
    keys, weights, links = content
    keys = np.frombuffer(keys, np.uint32)
    return ToxicityChain(keys, np.frombuffer(weights).reshape(len(keys), len(links)), [np.frombuffer(x) for x in links])


def training_rows(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], per_class: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and labels of a bounded sample: at most ``per_class`` ids with each category set and
    as many with none. Only the ids of the sample are broadcast to the documents. If documents share
    an id, one of them is learned from."""
    known = labels.where(F.expr(" and ".join(f"{c} is not null" for c in ["doc_id", *categories])))
    known = known.groupBy("doc_id").agg(*(F.max(F.col(c).cast("int")).alias(c) for c in categories))
    none = " and ".join(f"{c} = 0" for c in categories)
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where(none).orderBy(*order).limit(per_class)
    for c in categories:
        chosen = chosen.union(known.where(F.col(c) == 1).orderBy(*order).limit(per_class))
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(c, T.IntegerType()) for c in categories),
                           T.StructField("features", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            packed = [np.array(sorted(text_features(t)), np.uint32).tobytes() for t in utf8(batch["text"])]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(packed, pa.binary())], schema.names)

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id")
    rows = rows.select("text", "doc_id", *categories).mapInArrow(run, schema)
    found = rows.groupBy("doc_id", *categories).agg(F.min("features").alias("features")).toArrow().to_pylist()
    found.sort(key=lambda r: zlib.crc32(r["features"]))
    return ([np.frombuffer(r["features"], np.uint32) for r in found],
            np.array([[r[c] for c in categories] for r in found], float).reshape(len(found), len(categories)))


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    per_class: int = 3000,
    keep: Sequence[str] = ("doc_id",),
    features: int = 4000,
) -> DataFrame:
    """Probabilities of every category for every whole ``text`` of ``docs``.

    ``labels`` has ``doc_id`` and a 0/1 column per category, in the chain's order; it may cover any
    part of ``docs``. Returns the columns ``keep`` and a double column ``<category>_score`` for each
    category. The chain learns from at most ``per_class`` rows of each category and as many without
    any, and weighs the ``features`` words and beginnings of words that tell the categories apart best. Null
    and empty texts have no words and get what the constants say; without labels every probability is 0.5.
    """
    keys, weights, links = fit_chain(*training_rows(docs, labels, categories, per_class), features=features)
    shared = docs.sparkSession.sparkContext.broadcast(
        (keys.tobytes(), weights.tobytes(), tuple(x.tobytes() for x in links)))

    def compute(texts: pa.Array) -> list[pa.Array]:
        own = loaded(shared.value)
        found = np.array([own.probabilities(t) for t in utf8(texts)])
        return [pa.array(c) for c in found.T]

    return add_text_columns(docs, keep, ", ".join(f"{c}_score double" for c in categories), compute)


def flag_toxic(docs: DataFrame, labels: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with ``toxic``, ``toxic_score`` and ``low_quality_score`` for every document.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``. The chain first predicts low quality, so that junk
    is not taken for abuse because of the words they share. A document is toxic if that is more likely
    than not, so none is if there were no labels to learn from.
    """
    categories = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    scores = score_toxicity(docs, categories, ("low_quality", "toxic"), keep=keep)
    return scores.select(*keep, (F.col("toxic_score") > 0.5).alias("toxic"), "toxic_score", "low_quality_score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones."""
    return flag_toxic(*(spark.read.parquet(table_path(root, t)) for t in ("documents", "labels")))
