"""Byte-pair encoding of whole documents with a given vocabulary, and decoding back to text.

The encoder finds every vocabulary token in a piece of text with one Aho-Corasick scan and
walks from left to right taking the longest token that fits: two neighbours fit if merging
their bytes by the vocabulary's rules would leave the border between them standing. When no
token fits, the walk steps back once and marks the position as closed, so the time stays
linear in the piece. The result equals that of applying the merge rules one by one.

Decoding copies byte ranges: all tokens lie in one byte string with a table of offsets.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.batches import Remembered, add_text_columns, vocabulary_file
from civicflow.tables import table_path

#: How the vocabulary's tokenizer cuts text into pieces before merging.
PIECES = r""" ?\p{L}++|'(?:s|t|re|ve|m|ll|d)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""
UNMERGED = -1


def byte_alphabet() -> dict[str, int]:
    """Characters that stand for bytes in the vocabulary: visible Latin-1 bytes stand for
    themselves, the others take the code points from 256 on, in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encoder and decoder for a byte-level vocabulary in the tokenizer JSON format.

    Raises ValueError for files that ask for normalising, prefix spaces or added tokens that
    swallow neighbouring white space: those would need other rules.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        split = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
            raise ValueError("only byte-level vocabularies without normalizer or prefix space are supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that depend on their surroundings are not supported")
        alphabet = byte_alphabet()
        vocab = spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = sorted(map(re.escape, self.added), key=len, reverse=True)
        self.marks = re.compile("(" + "|".join(names) + ")") if names else None
        size = max([*vocab.values(), *self.added.values()]) + 1
        self.token = [b""] * size
        for name, i in vocab.items():
            self.token[i] = bytes(alphabet[c] for c in name) if all(c in alphabet for c in name) else name.encode()
        for name, i in self.added.items():
            self.token[i] = name.encode()
        self.born = [UNMERGED] * size
        self.parts = [(i, i) for i in range(size)]
        self.merged: dict[tuple[int, int], int] = {}
        usable = [vocab[c] for c in alphabet if c in vocab]
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b, whole = vocab[left], vocab[right], vocab[left + right]
            self.merged[a, b] = rank
            if self.born[whole] == UNMERGED and self.border_stands((a, b), rank):
                self.born[whole], self.parts[whole] = rank, (a, b)
                usable.append(whole)
        self.finder = ahocorasick.Automaton()
        for i in usable:
            self.finder.add_word(self.token[i].decode("latin-1"), (i, len(self.token[i])))
        self.finder.make_automaton()
        self.fits = Remembered(self.border_stands, 500_000)
        self.packed = Remembered(self._pack, 400_000)
        self.pieces = regex.compile(PIECES)
        self.bytes = np.frombuffer(b"".join(self.token), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in self.token])])

    def border_stands(self, pair: tuple[int, int], before: int | None = None) -> bool:
        """Whether the merge rules (those before a rank, if given) leave two tokens apart.

        Takes both tokens apart again, the latest merge first. At each step the two tokens that
        touch must not have a rule that would have been applied before the merge just undone.
        Of equal rules the leftmost is applied first.
        """
        left, right = pair
        limit = len(self.merged) if before is None else before - 1
        while True:
            if self.merged.get((left, right), limit + 1) <= limit:
                return False
            if self.born[left] > self.born[right]:
                limit = self.born[left] - 1
                left = self.parts[left][1]
            elif self.born[right] != UNMERGED:
                limit = self.born[right]
                right = self.parts[right][0]
            else:
                return True

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece of text, which is merged on its own."""
        starting: list[list[int]] = [[] for _ in piece]
        for end, (i, length) in self.finder.iter(piece.decode("latin-1")):
            starting[end + 1 - length].append(i)
        out: list[int] = []
        closed, at = set(), 0
        while at < len(piece):
            longest_last = starting[at]
            while longest_last:
                i = longest_last.pop()
                end = at + len(self.token[i])
                if end not in closed and (not out or self.fits[out[-1], i]):
                    out.append(i)
                    at = end
                    break
            else:
                closed.add(at)
                at -= len(self.token[out.pop()])
        return out

    def _pack(self, piece: str) -> bytes:
        return np.array(self.encode_piece(piece.encode()), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        if self.marks is None:
            return b"".join(map(self.packed.__getitem__, self.pieces.findall(text)))
        out = []
        for i, part in enumerate(self.marks.split(text)):
            if i % 2:
                out.append(self.added[part].to_bytes(4, "little"))
            else:
                out.extend(map(self.packed.__getitem__, self.pieces.findall(part)))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are not UTF-8 become replacement characters."""
        ids = np.frombuffer(ids, "<u4")
        starts = self.offsets[ids]
        lengths = self.offsets[ids + 1] - starts
        before = np.cumsum(lengths) - lengths
        spots = np.repeat(starts - before, lengths) + np.arange(lengths.sum())
        return self.bytes[spots].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(definition: str) -> BytePairCodec:
    """One codec per worker process and vocabulary."""
    return BytePairCodec(definition)


def encode_documents(
    docs: DataFrame, vocabulary: str, decode: bool = False, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode the ``text`` of every row of ``docs``.

    ``vocabulary`` is the path of a tokenizer JSON file on the machine that plans the job; its
    content, a few MB, is broadcast. Returns the columns ``keep``, then ``n_tokens`` and ``token_ids``
    (binary, little-endian unsigned 32-bit), and with ``decode`` also ``decoded``, the text that the
    ids give back. A null text counts as an empty one; repeated rows stay repeated.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def compute(texts: pa.Array) -> list[pa.Array]:
        own = codec(shared.value)
        ids = [own.encode(text or "") for text in texts.to_pylist()]
        columns = [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
        return [*columns, pa.array(map(own.decode, ids), pa.string())] if decode else columns

    return add_text_columns(docs, keep, "n_tokens long, token_ids binary" + ", decoded string" * decode, compute)


def token_digests(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of the token ids of every document and of the text that they decode to.

    One row per document: its token count, the SHA-256 of its packed ids and the SHA-256 of the
    decoded text. Two corpora with equal digests were tokenized alike. Without a ``vocabulary`` file
    the 50k byte-level one of the tokenizer folder is used.
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    coded = encode_documents(docs, vocabulary or vocabulary_file("byte_bpe_50k.json"), decode=True)
    return coded.select(
        "doc_id", "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
