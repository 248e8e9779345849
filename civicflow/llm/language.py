"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the bytes of a window, each keeps its strongest response
in the window, and a softmax over these gives the language. A text is cut into windows of fixed
length that together cover all of it; its prediction is the mean over its windows, weighted by
the bytes they hold. The network is trained here, in numpy, on a bounded sample of labelled text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.batches import add_text_columns
from civicflow.tables import table_path

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
UNKNOWN = "und"


class ByteNetwork:
    """Parameters and the forward pass. ``filters[w][k]`` has a row for each byte at offset k."""

    def __init__(self, languages: list[str], seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.dense = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.dense, self.bias]

    def softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.dense + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy; only the strongest place of a filter has one."""
        places, pooled = [], []
        for own in self.filters:
            response = sum(own[k][windows[:, k:k + WINDOW]] for k in range(len(own)))
            places.append(response.argmax(axis=1))
            pooled.append(np.take_along_axis(response, places[-1][:, None], 1)[:, 0])
        pooled = np.concatenate(pooled, axis=1)
        error = self.softmax(pooled)
        error[np.arange(len(target)), target] -= 1
        error /= len(target)
        back = (error @ self.dense.T) * (pooled > 0)
        out = []
        for n, own in enumerate(self.filters):
            grad = np.zeros_like(own)
            for k in range(len(own)):
                seen = np.take_along_axis(windows, places[n] + k, 1)
                np.add.at(grad[k], (seen, np.arange(FILTERS)), back[:, n * FILTERS:(n + 1) * FILTERS])
            out.append(grad)
        return [*out, np.maximum(pooled, 0).T @ error, error.sum(axis=0)]


def cut(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Windows over all bytes of the texts, and which text each belongs to.

    A window has the bytes that filters need beyond its end, so no place is left out. Texts are
    padded with zeros, so a window never reaches into the next text.
    """
    more = max(WIDTHS) - 1
    counts = np.array([-(-(len(t) + more) // WINDOW) for t in texts])
    flat = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist(), strict=True)) + bytes(more)
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(flat, np.uint8), WINDOW + more)[::WINDOW]
    return windows, np.repeat(np.arange(len(texts)), counts)


def train(texts: list[bytes], labels: list[str], steps: int = 1000, batch: int = 64, seed: int = 7) -> ByteNetwork:
    """Fit the network with Adam. Some windows are shortened, so short texts are known too.

    Each step draws texts, then a window of each, so that a long text does not count more than others.
    """
    network = ByteNetwork(sorted(set(labels)), seed)
    if not texts:
        return network
    windows, owner = cut(texts)
    number = {name: i for i, name in enumerate(network.languages)}
    full = np.flatnonzero((windows[:, :8] > 0).all(axis=1))
    full = full if len(full) else np.arange(len(windows))
    owner = owner[full]
    target = np.array([number[x] for x in labels])[owner]
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    held = np.diff(first, append=len(owner))
    rng = np.random.default_rng(seed)
    values = network.parameters()
    mean, square = ([np.zeros_like(v) for v in values] for _ in range(2))
    for step in range(1, steps + 1):
        drawn = rng.integers(0, len(first), batch)
        chosen = first[drawn] + rng.integers(0, held[drawn])
        part = windows[full[chosen]]
        for row in range(0, batch, 4):
            part[row, rng.integers(12, WINDOW):] = 0
        rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
        for v, g, m, s in zip(values, network.gradients(part, target[chosen]), mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    return network


class Reader:
    """The trained network for long texts: responses are looked up for two bytes at a time."""

    def __init__(self, network: ByteNetwork) -> None:
        self.network = network
        two, three, four = network.filters
        pair = lambda a, b: (a[:, None] + b[None]).reshape(1 << 16, FILTERS)
        self.first = np.concatenate([pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1])], axis=1)
        self.second = np.concatenate([pair(three[2], np.zeros_like(three[2])), pair(four[2], four[3])], axis=1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of each window."""
        pairs = (windows[:, :-1].T.astype(np.int64) << 8) | windows[:, 1:].T
        pooled = np.full((len(windows), self.first.shape[1]), -np.inf, np.float32)
        one, two = np.empty_like(pooled), np.empty((len(windows), self.second.shape[1]), np.float32)
        for place in range(WINDOW):
            np.take(self.first, pairs[place], axis=0, out=one, mode="clip")
            np.take(self.second, pairs[place + 2], axis=0, out=two, mode="clip")
            one[:, FILTERS:] += two
            np.maximum(pooled, one, out=pooled)
        return self.network.softmax(pooled)

    def read(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and mean probability of every text; ``und`` and 0 for those without a letter."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        lettered = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        if not lettered or not self.network.languages:
            return names, scores
        windows, owner = cut([texts[i].encode().lower() for i in lettered])
        total = np.zeros((len(lettered), len(self.network.languages)))
        for start in range(0, len(windows), 1024):
            part = windows[start:start + 1024]
            held = np.count_nonzero(part[:, :WINDOW], axis=1)
            np.add.at(total, owner[start:start + 1024], self.probabilities(part) * held[:, None])
        total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-12)
        for i, row in zip(lettered, total, strict=True):
            names[i], scores[i] = self.network.languages[int(row.argmax())], min(1.0, float(row.max()))
        return names, scores


@lru_cache(maxsize=1)
def reader(parameters: tuple) -> Reader:
    """One reader per worker process and network."""
    languages, *values = parameters
    network = ByteNetwork(list(languages))
    for own, (shape, raw) in zip(network.parameters(), values, strict=True):
        own[...] = np.frombuffer(raw, np.float32).reshape(shape)
    return Reader(network)


def labelled_sample(docs: DataFrame, per_language: int) -> tuple[list[bytes], list[str]]:
    """At most about ``per_language`` different texts of every language, whole.

    Texts that repeat count once, so they neither fill the sample nor take a language out of it.
    """
    known = docs.where("lang is not null and length(text) > 0").select("text", "lang")
    draw = F.xxhash64("text", "lang")
    counts = known.groupBy("lang").agg(F.approx_count_distinct(draw, 0.02).alias("texts")).collect()
    if not counts:
        return [], []
    part = F.create_map(*(F.lit(x) for r in counts for x in (r["lang"], min(1.0, per_language / max(1, r["texts"])))))
    chance = F.pmod(draw, F.lit(1_000_000)) / 1_000_000
    rows = known.where(chance < part[F.col("lang")]).distinct().collect()
    pairs = sorted((r["text"].encode().lower(), r["lang"]) for r in rows)
    return [t for t, _ in pairs], [x for _, x in pairs]


def identify_languages(
    docs: DataFrame, learn: Column, per_language: int = 1500, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict the language of every whole ``text`` of ``docs``.

    The network learns from ``text`` and ``lang`` of rows where ``learn`` is true and ``lang`` is not null,
    a sample of at most about ``per_language`` different texts of each language. Returns the columns ``keep``, then
    ``lang_pred`` (a learned language, or ``und`` for a null text or one without a letter) and ``score``,
    the mean probability of that language (0 for ``und``). Without rows to learn from all is ``und``.
    Rows with equal texts get equal results.
    """
    network = train(*labelled_sample(docs.where(learn), per_language))
    shared = docs.sparkSession.sparkContext.broadcast(
        (tuple(network.languages), *((v.shape, v.tobytes()) for v in network.parameters())))

    def compute(texts: pa.Array) -> list[pa.Array]:
        names, scores = reader(shared.value).read(texts.to_pylist())
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return add_text_columns(docs, keep, "lang_pred string, score double", compute)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents; a third of them, chosen by a checksum of the id, is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = identify_languages(spark.read.parquet(table_path(root, "documents")), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
