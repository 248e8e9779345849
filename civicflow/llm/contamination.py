"""Find benchmark items that leaked into training documents, also when they were edited.

Runs of words that an item shares with a document are seeds. Around each seed the item is
aligned with the document's words (Smith-Waterman), which scores copies with changed, added
or missing words. An item counts as leaked if the score reaches a given part of its best.
Most seeds are common phrases; a bound on the score tells where the alignment can be left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from civicflow.llm.batches import plain_words, slices, utf8
from civicflow.tables import table_path

#: Bytes of item texts that are searched for in one pass over the documents.
PASS_BYTES = 8 << 20
#: An item of up to so many words must stand in a text as a whole: fewer words in a row are common phrases.
WHOLE = 6


class Items:
    """Items as word numbers, with all their runs of ``seed`` words. A shorter item is one run.

    Words that no item has are number 0 and equal nothing.
    """

    def __init__(self, texts: list[tuple[object, bytes]], seed: int) -> None:
        self.seed, self.numbers = seed, {}
        self.ids = [i for i, _ in texts]
        self.words = [
            np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in plain_words(t)], np.int64)
            for _, t in texts
        ]
        runs = [self.runs(w, min(seed, len(w))) for w in self.words]
        #: Lengths of runs to look for in a text.
        self.lengths = sorted({min(seed, len(w)) for w in self.words} - {0})
        codes = np.concatenate([*runs, np.zeros(0, np.int64)])
        order = np.argsort(codes, kind="stable")
        self.codes = codes[order]
        self.item = np.repeat(np.arange(len(runs)), [len(r) for r in runs])[order]
        self.offset = np.concatenate([*(np.arange(len(r)) for r in runs), np.zeros(0, np.int64)])[order].astype(np.int64)

    @staticmethod
    def runs(numbers: np.ndarray, length: int) -> np.ndarray:
        """A code for every run of ``length`` words; runs with an unknown word have code -1."""
        count = max(0, len(numbers) - length + 1) if length else 0
        codes, known = np.full(count, length), np.ones(count, bool)
        for k in range(length):
            part = numbers[k:k + count]
            known &= part > 0
            codes = codes * 1_000_003 + part
        return np.where(known, codes & (2**63 - 1), -1)

    def read(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word numbers of a text, and the places and codes of its runs that some item has."""
        tokens = plain_words(text)
        get = self.numbers.get
        numbers = np.fromiter((get(t, 0) for t in tokens), np.int64, len(tokens))
        found = [np.zeros((2, 0), np.int64)]
        for length in self.lengths:
            codes = self.runs(numbers, length)
            places = np.flatnonzero(codes >= 0)
            codes = codes[places]
            at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            shared = self.codes[at] == codes
            found.append(np.stack([places[shared], codes[shared]]))
        return numbers, *np.concatenate(found, axis=1)


def most_score(item: np.ndarray, present: np.ndarray) -> int:
    """A score that no alignment of ``item`` exceeds with a text that has only the ``present`` words.

    In the aligned part of the item a word counts at most 1, and -1 if the text does not have it.
    """
    sums = np.zeros(len(item) + 1, np.int64)
    np.cumsum(np.where(present[item], 1, -1), out=sums[1:])
    return int((sums - np.minimum.accumulate(sums)).max())


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Best local alignment of word numbers: its score and the place in ``text`` where it ends.

    An equal word counts 1, a different, added or missing one -1.
    """
    places = np.arange(len(text) + 1)
    row, best, end = np.zeros(len(text) + 1, np.int64), 0, 0
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, 1, -1))
        row = np.maximum.accumulate(new + places) - places
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def leaks_in(items: Items, text: bytes | None, least: float) -> Iterator[tuple[object, float, int, int]]:
    """Items found in a text: id, score as part of the item's length, first and last word.

    Seeds of an item that lie close together are aligned at once, over the words that the item
    could cover with as many added ones as ``least`` allows. Of several places in a text the best,
    then the first, is returned. Fewer than ``WHOLE`` equal words never count, unless they are the whole item.
    """
    numbers, places, codes = items.read(text)
    first, last = np.searchsorted(items.codes, codes), np.searchsorted(items.codes, codes, "right")
    hits = last - first
    rows = np.repeat(first - (np.cumsum(hits) - hits), hits) + np.arange(hits.sum())
    starts, found = np.repeat(places, hits) - items.offset[rows], items.item[rows]
    order = np.lexsort([starts, found])
    starts, found = starts[order], found[order]
    firsts = np.flatnonzero(np.diff(found, prepend=-1))
    present = np.zeros(len(items.numbers) + 1, bool)
    for i, own in zip(found[firsts], np.split(starts, firsts[1:]), strict=False):
        word = items.words[i]
        room, enough = int((1 - least) * len(word)) + 1, max(least * len(word), min(WHOLE, len(word)))
        best = (0, 0, 0)
        for group in np.split(own, np.flatnonzero(np.diff(own) > len(word)) + 1):
            low, high = max(0, int(group[0]) - room), int(group[-1]) + len(word) + room
            near = numbers[low:high]
            present[near] = True
            most = most_score(word, present)
            present[near] = False
            if most <= best[0] or most < enough:
                continue
            score, end = align(word, near)
            if score > best[0] and score >= enough:
                back, length = align(word[::-1], numbers[low:low + end][::-1])
                best = (score, low + end - length, low + end - 1)
        if best[0]:
            yield items.ids[i], best[0] / len(word), best[1], best[2]


def find_leaks(docs: DataFrame, benchmark: DataFrame, seed: int = 3, least: float = 0.4) -> DataFrame:
    """Benchmark items that stand in documents, exactly or edited.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. Returns ``doc_id``,
    ``item_id``, ``score`` (1 for an exact copy) and the copy's first and last word in the document,
    counted from 0; one row per document row and item. Null and empty texts match nothing; items
    with equal texts are all returned. Items of up to 6 words are only found whole.

    Items are broadcast, at most 8 MB of text at a time: a larger benchmark takes more passes over
    the documents.
    """
    spark = docs.sparkSession
    kinds = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    rows = docs.select("doc_id", "text")
    items = benchmark.where("text is not null").select("item_id", "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = max(1, math.ceil(size / PASS_BYTES))
    out = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text")
        searched = spark.sparkContext.broadcast(Items([(i, t.encode()) for i, t in part.collect()], seed))

        def search(batches: Iterator[pa.RecordBatch], shared=searched) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                ids, texts = batch["doc_id"].to_pylist(), utf8(batch["text"])
                found = [(d, *leak) for d, t in zip(ids, texts, strict=True) for leak in leaks_in(shared.value, t, least)]
                columns = zip(*found, strict=True) if found else [[]] * 5
                types = [batch.schema.field("doc_id").type, item_type, pa.float64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                    ["doc_id", "item_id", "score", "first_word", "last_word"])

        found = rows.mapInArrow(
            search, f"doc_id {kinds[0]}, item_id {kinds[1]}, score double, first_word long, last_word long")
        out = found if out is None else out.union(found)
    return out


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold an item of the benchmark, whole, in part or edited, and where it stands."""
    docs, benchmark = (spark.read.parquet(table_path(root, t)) for t in ("documents", "benchmark"))
    return find_leaks(docs, benchmark)
