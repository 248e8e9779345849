"""Helpers for Arrow batches inside tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from string import punctuation

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACED = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut batches into short ones, so that a task holds few texts as Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column."""
    return column.cast(pa.large_binary()).to_pylist()


def words(text: bytes | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased, split at spaces, tabs and line ends; none for null."""
    return text.lower().split() if text else []


def plain_words(text: bytes | None) -> list[bytes]:
    """Words without ASCII punctuation, equal in capitals and small letters of any alphabet.

    Bytes that are not UTF-8, as in a text cut within a letter, stay as they are.
    """
    if not text:
        return []
    if not text.isascii():
        text = text.decode(errors="surrogateescape").casefold().encode(errors="surrogateescape")
    return text.translate(SPACED).lower().split()


class Remembered(dict):
    """Results by key, computed on first use; emptied when full, so its memory is bounded."""

    def __init__(self, compute, most: int) -> None:
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        self[key] = value = self.compute(key)
        return value


def add_text_columns(
    docs: DataFrame, keep: Sequence[str], added: str, compute: Callable[[pa.Array], list[pa.Array]], rows: int = 256
) -> DataFrame:
    """The columns ``keep`` of ``docs``, then those that ``compute`` derives from a batch of ``text``.

    ``added`` declares the new columns as DDL. Other columns of ``docs`` are not read.
    """
    schema = T.StructType([*(docs.schema[c] for c in keep), *T.StructType.fromDDL(added)])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, rows):
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), *compute(batch["text"])], names)

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, schema)


def vocabulary_file(name: str) -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
