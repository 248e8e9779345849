"""Language-model scores for whole documents: word counts and a subword lattice.

The lattice model knows the pieces of an existing subword vocabulary. A word can be cut into
pieces in many ways; its probability is the sum over all of them, found by a forward recursion
over the word in log space. A document is its words, each started by a word mark, and one end, so
its probability is a product over words, and the recursion runs once for each distinct word of
the corpus, not once for each place where it stands. The vocabulary's own scores give the first
weights of the pieces; expected piece counts over the training words refine them.

Words seen in training have one more way through the lattice, a single edge with their own
discounted frequency; the share that the discount frees is that of the pieces. Word counts also
give a plain unigram score to compare with. That one is not a distribution, as it gives every
unseen word the same weight however many there are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.batches import slices, utf8, vocabulary_file, words
from civicflow.session import new_run_dir
from civicflow.tables import table_path

MARK = "▁"
LOG10 = math.log(10)
#: Runs less probable than this are summed in log space.
LEAST = 1e-280
#: Distinct words that a task gathers before it hands on its counts.
GATHERED = 300_000


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model, without control pieces and unused ones.

    Only pieces with the word mark at their start or without one can stand in a word; ``<0xNN>`` pieces stand for single bytes.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = []
    for i in range(model.get_piece_size()):
        piece, score = model.id_to_piece(i), model.get_score(i)
        if not model.is_control(i) and not model.is_unknown(i) and MARK not in piece[1:] and (score > -1e6 or piece == MARK):
            pieces.append((piece, score))
    return pieces


class Lattice:
    """All ways to cut words into pieces, weighted by log probabilities of the pieces."""

    def __init__(self, pieces: list[str], weights: np.ndarray) -> None:
        self.weights = weights.tolist()
        self.shares = np.exp(weights).tolist()
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(pieces) if len(p) == 6 and p.startswith("<0x")}
        self.finder = ahocorasick.Automaton()
        self.letters = set()
        for i, piece in enumerate(pieces):
            if i not in self.bytes.values() or len(piece) != 6:
                self.finder.add_word(piece, (i, len(piece)))
                if len(piece) == 1:
                    self.letters.add(piece)
        self.finder.make_automaton()

    def parts(self, word: str) -> tuple[list[str], list[int]]:
        """A marked word as runs of letters that have pieces, and byte pieces for the others."""
        marked = MARK + word.replace(MARK, "\0")
        if self.letters.issuperset(marked):
            return [marked], []
        runs, single = [""], []
        for letter in marked:
            if letter in self.letters:
                runs[-1] += letter
            else:
                single += [self.bytes[b] for b in letter.encode()]
                runs.append("")
        return [r for r in runs if r], single

    def forward(self, run: str, edges: list | None = None) -> list[float]:
        """Log probability of every prefix of ``run``, summed over its segmentations."""
        weights, reach = self.weights, [-math.inf] * (len(run) + 1)
        reach[0] = 0.0
        for last, (i, length) in self.finder.iter(run):
            start, end = last + 1 - length, last + 1
            new, old = reach[start] + weights[i], reach[end]
            if old == -math.inf:
                reach[end] = new
            elif old > new:
                reach[end] = old + math.log1p(math.exp(new - old))
            else:
                reach[end] = new + math.log1p(math.exp(old - new))
            if edges is not None:
                edges.append((start, end, i))
        return reach

    def run_log(self, run: str) -> float:
        """Log probability of a whole run. Sums of plain probabilities are faster, but vanish for long runs."""
        shares, reach = self.shares, [1.0] + [0.0] * len(run)
        for last, (i, length) in self.finder.iter(run):
            reach[last + 1] += reach[last + 1 - length] * shares[i]
        return math.log(reach[-1]) if reach[-1] > LEAST else self.forward(run)[-1]

    def log_probability(self, word: str) -> float:
        runs, single = self.parts(word)
        return sum(map(self.run_log, runs)) + sum(self.weights[i] for i in single)

    def add_expected(self, word: str, totals: list[float]) -> None:
        """Add to ``totals`` how often each piece is expected in the word."""
        runs, single = self.parts(word)
        for i in single:
            totals[i] += 1
        for run in runs:
            shares, reach, parts = self.shares, [1.0] + [0.0] * len(run), []
            for last, (i, length) in self.finder.iter(run):
                start, end = last + 1 - length, last + 1
                part = reach[start] * shares[i]
                reach[end] += part
                parts.append((start, end, i, part))
            rest = [0.0] * len(run) + [1.0]
            if reach[-1] > LEAST:
                for start, end, i, part in reversed(parts):
                    if part and rest[end]:
                        share = part / reach[end] * rest[end]
                        rest[start] += share
                        totals[i] += share
                continue
            edges: list[tuple[int, int, int]] = []
            reach = self.forward(run, edges)
            for start, end, i in reversed(edges):
                if rest[end]:
                    share = math.exp(reach[start] + self.weights[i] - reach[end]) * rest[end]
                    rest[start] += share
                    totals[i] += share


def count_words(docs: DataFrame) -> DataFrame:
    """Every distinct word with its count in rows to learn from (``learned``) and in all (``total``).

    Tasks add up what they read before the shuffle, so a word that is everywhere sends one row
    a task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned, other = Counter(), Counter()

        def flush() -> pa.RecordBatch:
            every = learned.keys() | other.keys()
            batch = pa.RecordBatch.from_pydict({
                "word": pa.array(every, pa.binary()).cast(pa.string()),
                "learned": pa.array([learned[w] for w in every], pa.int64()),
                "total": pa.array([learned[w] + other[w] for w in every], pa.int64()),
            })
            learned.clear()
            other.clear()
            return batch

        for batch in slices(batches):
            for text, learn in zip(utf8(batch["text"]), batch["learn"].to_pylist(), strict=True):
                (learned if learn else other).update(words(text))
            if len(learned) + len(other) > GATHERED:
                yield flush()
        yield flush()

    counts = docs.select("text", "learn").mapInArrow(run, "word string, learned long, total long")
    return counts.groupBy("word").agg(F.sum("learned").alias("learned"), F.sum("total").alias("total"))


def fit_pieces(counts: DataFrame, pieces: list[tuple[str, float]], rounds: int) -> np.ndarray:
    """Log probabilities of all pieces, from the distinct words with a count in ``learned``.

    The first weights follow the vocabulary's order of scores: the piece of rank r starts with a
    share of 1 / (r + 1). Each round replaces them by expected counts over all training words; the
    first shares stay in as one part in ten thousand, so no piece becomes impossible. Every
    word counts once: pieces are there for words that were not seen, and those are rare. What
    tasks send is a count for each piece, bounded by the vocabulary.
    """
    names, size = [p for p, _ in pieces], len(pieces)
    order = np.argsort(np.argsort([-score for _, score in pieces], kind="stable"), kind="stable")
    first = 1.0 / (order + 1.0)
    first /= first.sum()
    weights = np.log(first)
    for _ in range(rounds):
        shared = counts.sparkSession.sparkContext.broadcast((names, weights))

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            lattice, totals = Lattice(*shared.value), [0.0] * size
            for batch in slices(batches, 8192):
                for word in batch["word"].to_pylist():
                    lattice.add_expected(word, totals)
            times = np.array(totals)
            some = np.flatnonzero(times)
            yield pa.RecordBatch.from_pydict({"piece": pa.array(some, pa.int64()), "times": pa.array(times[some])})

        rows = counts.where("learned > 0").select("word").mapInArrow(expect, "piece long, times double")
        summed = rows.groupBy("piece").agg(F.sum("times").alias("times")).toPandas()
        found = np.zeros(size)
        found[summed["piece"]] = summed["times"]
        weights = np.log(found + (1e-4 * found.sum() + 1) * first) - math.log(1.0001 * found.sum() + 1)
    return weights


class Smoothing:
    """Discounted frequencies of seen words, mixed with the probability by pieces."""

    def __init__(self, tokens: int, kinds: int, once: int, twice: int) -> None:
        self.tokens = tokens
        self.discount = (once + 1) / (once + 2 * twice + 2)
        self.share = self.discount * kinds / tokens if tokens else 1.0

    def log10(self, count: int, by_pieces: float) -> float:
        """Log10 probability of a word with a count and a log probability by pieces."""
        if not count:
            return (by_pieces + math.log(self.share)) / LOG10
        return math.log10((count - self.discount) / self.tokens + self.share * math.exp(by_pieces))


def score_words(counts: DataFrame, pieces: list[str], weights: np.ndarray, smoothing: Smoothing) -> DataFrame:
    """Add ``log10_p``, the log10 probability by the lattice, to every word."""
    shared = counts.sparkSession.sparkContext.broadcast((pieces, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(*shared.value)
        for batch in slices(batches, 8192):
            found = zip(batch["word"].to_pylist(), batch["learned"].to_pylist(), strict=True)
            scores = [smoothing.log10(n, lattice.log_probability(w)) for w, n in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "log10_p"])

    return counts.select("word", "learned", "total").mapInArrow(
        run, "word string, learned long, total long, log10_p double")


def score_documents(
    docs: DataFrame, held_out: Column, model_file: str, rounds: int = 2, common_words: int = 100_000
) -> DataFrame:
    """Log10 probabilities of every whole ``text`` of ``docs``.

    Rows where ``held_out`` is true are scored but not learned from. ``model_file`` is the path of a
    SentencePiece model. Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (unigram counts with 0.5 added) and
    ``score`` (the subword lattice). A null text is an empty one: only its end is scored. A row
    whose ``held_out`` is null is learned from. Repeated rows are scored, and counted, each time.

    The ``common_words`` most frequent words are looked up where the text is read. All others,
    a small part of a text, meet their scores in a join, however many there are.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", (~F.coalesce(held_out, F.lit(False))).alias("learn"))
    counts_path, words_path, docs_path = (new_run_dir(spark, x) for x in ("word-counts", "word-scores", "doc-scores"))
    count_words(rows).write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    ends = rows.where("learn").count()
    learned = F.col("learned")
    seen, kinds, once, twice = counts.agg(
        F.coalesce(F.sum(learned), F.lit(0)), F.count_if(learned > 0), F.count_if(learned == 1), F.count_if(learned == 2)
    ).first()
    train_tokens, kinds = seen + ends, kinds + (ends > 0)
    floor = math.log10(train_tokens + 0.5 * (kinds + 1))

    pieces = read_pieces(model_file)
    weights = fit_pieces(counts, pieces, rounds)
    smoothing = Smoothing(train_tokens, kinds, once, twice)
    score_words(counts, [p for p, _ in pieces], weights, smoothing).write.parquet(words_path)
    scored = spark.read.parquet(words_path).select(
        "word", "total", (learned > 0).cast("long").alias("known"),
        (F.log10(learned + 0.5) - floor).alias("base"), "log10_p")
    common = scored.orderBy(F.desc("total"), "word").limit(common_words).toPandas()
    known, base, log10_p = (common[c].tolist() for c in ("known", "base", "log10_p"))
    shared = spark.sparkContext.broadcast(
        dict(zip((w.encode() for w in common["word"]), zip(known, base, log10_p, strict=True), strict=True)))
    end = (int(ends > 0), math.log10(ends + 0.5) - floor, smoothing.log10(ends, -math.log(kinds + 1)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, row = shared.value, TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            sums, rare = [], []
            for text in utf8(batch["text"]):
                tokens = Counter(words(text))
                n_known, base, score = end
                left = []
                for word, times in tokens.items():
                    if found := table.get(word):
                        n_known += times * found[0]
                        base += times * found[1]
                        score += times * found[2]
                    else:
                        left.append({"word": word, "times": times})
                sums.append((row, tokens.total() + 1, n_known, base, score))
                rare.append(left)
                row += 1
            columns = [pa.array(c) for c in zip(*sums, strict=True)]
            item = pa.struct([("word", pa.binary()), ("times", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["learn"], *columns, pa.array(rare, pa.list_(item))],
                ["doc_id", "learn", "row", "n_tokens", "n_known", "base", "score", "rare"])

    rows.mapInArrow(
        look_up, f"doc_id {kind}, learn boolean, row long, n_tokens long, n_known long, base double, score double,"
        " rare array<struct<word: binary, times: long>>").write.parquet(docs_path)
    summed = spark.read.parquet(docs_path)
    rare = summed.select("row", F.inline("rare")).withColumn("word", F.col("word").cast("string"))
    times = F.col("times")
    rest = rare.join(scored, "word").groupBy("row").agg(
        F.sum(times * F.col("known")).alias("more_known"),
        F.sum(times * F.col("base")).alias("more_base"),
        F.sum(times * F.col("log10_p")).alias("more_score"),
    )
    plus = lambda own, more: F.col(own) + F.coalesce(more, F.lit(0))
    return summed.drop("rare").join(rest, "row", "left").select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens",
        plus("n_known", "more_known").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        plus("base", "more_base").alias("base_score"),
        plus("score", "more_score").alias("score"),
    )


def document_likelihoods(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Scores of all documents; a fifth of them, chosen by a checksum of the id, is held out.

    Without a ``model_file`` the 32k pieces of the tokenizer folder are used.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    docs = spark.read.parquet(table_path(root, "documents"))
    return score_documents(docs, held_out, model_file or vocabulary_file("piece_bpe_32k.model"))
