"""Licence notices in documents, by a trained paragraph classifier checked against templates.

A logistic regression over single words and word pairs tells the licence families apart. It
learns from the templates below, varied at random, and from paragraphs of the corpus as
examples of ordinary text. Its scores are calibrated on variations that it has not seen, and a
paragraph that stays under one half for every family is no notice. A prediction is confirmed if the
paragraph holds most word pairs of one of the family's templates. With fewer the notice is
``unknown``, and with hardly any it is none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.batches import plain_words, slices, utf8
from civicflow.llm.linear import SparseRows, fit_logistic, sigmoid
from civicflow.tables import table_path

UNKNOWN = "unknown"
#: Notices by which public licences are usually named in a text, by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software under the terms of the GNU Affero General Public License.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the Apache License.",
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC0-1.0": [
        "Dedicated to the public domain under CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright to this work.",
    ],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software under the terms of the GNU General Public License version 3.",
    ],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3."],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
    ],
    "MPL-2.0": ["This file is subject to the terms of the Mozilla Public License, version 2.0."],
}


def grams(words: list[bytes]) -> set[bytes]:
    """Single words and pairs of neighbours."""
    return {*words, *map(b" ".join, zip(words, words[1:], strict=False))}


def pairs(words: list[bytes]) -> set[bytes]:
    return set(map(b" ".join, zip(words, words[1:], strict=False)))


class NoticeClassifier:
    """Linear models of all families over a shared vocabulary of word n-grams."""

    def __init__(self, ordinary: list[bytes], variations: int = 60, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        self.families = list(TEMPLATES)
        self.templates = [[pairs(plain_words(t.encode())) for t in TEMPLATES[f]] for f in self.families]
        ordinary = [w for w in map(plain_words, ordinary) if w and max(self.likeness(w, f) for f in self.templates) < 0.5]
        samples = [(words, -1) for words in ordinary]
        for k, family in enumerate(self.families):
            for text in TEMPLATES[family]:
                samples += [(self.vary(plain_words(text.encode()), ordinary, rng), k) for _ in range(variations)]
        held = np.arange(len(samples)) % 4 == 0
        found = [grams(words) for words, _ in samples]
        label = np.array([k for _, k in samples])
        self.numbers = {g: i for i, g in enumerate(sorted(set().union(
            *(g for g, k in zip(found, label, strict=True) if k >= 0))))}
        rows = SparseRows([np.array([self.numbers[g] for g in f if g in self.numbers], np.int64) for f in found],
                          len(self.numbers))
        self.weights, self.constants = np.zeros((len(self.numbers), len(self.families))), np.zeros(len(self.families))
        for k in range(len(self.families)):
            target = (label == k).astype(float)
            weights, dense = fit_logistic(rows.take(~held), target[~held])
            scores = rows.take(held).scores(weights, dense)
            slope, shift = self.calibrate(scores, target[held])
            self.weights[:, k], self.constants[k] = slope * weights, slope * dense[0] + shift
        self.telling = {g for g, i in self.numbers.items() if self.weights[i].max() > 0}

    @staticmethod
    def vary(words: list[bytes], ordinary: list[list[bytes]], rng: np.random.Generator) -> list[bytes]:
        """Leave out some words and, half of the time, put ordinary text around the notice."""
        kept = [w for w in words if rng.random() > 0.08]
        if ordinary and rng.random() < 0.5:
            other = ordinary[rng.integers(len(ordinary))]
            cut = rng.integers(len(other) + 1)
            return [*other[:cut], *kept, *other[cut:]]
        return kept

    @staticmethod
    def calibrate(scores: np.ndarray, target: np.ndarray) -> tuple[float, float]:
        """Slope and shift that make a score's sigmoid a probability on rows not trained on."""
        slope, shift = 1.0, 0.0
        goal = np.where(target > 0, (target.sum() + 1) / (target.sum() + 2), 1 / (len(target) - target.sum() + 2))
        for _ in range(50):
            p = sigmoid(slope * scores + shift)
            spread = p * (1 - p) + 1e-6
            g = np.array([(p - goal) @ scores, (p - goal).sum()])
            h = np.array([[(spread * scores) @ scores, spread @ scores], [spread @ scores, spread.sum()]])
            step = np.clip(np.linalg.solve(h + 1e-3 * np.eye(2), g), -1, 1)
            slope, shift = max(0.1, slope - step[0]), shift - step[1]
        return slope, shift

    @staticmethod
    def likeness(words: list[bytes], templates: list[set[bytes]]) -> float:
        """The largest part of a template's word pairs that the words hold."""
        own = pairs(words)
        return max(len(own & t) / len(t) for t in templates)

    def judge(self, words: list[bytes]) -> tuple[str, float, float] | None:
        """Family, probability and likeness of a paragraph, or None if it is no notice.

        Without an n-gram that speaks for some family no score passes one half, so such
        paragraphs are told at a glance.
        """
        if self.telling.isdisjoint(words) and self.telling.isdisjoint(pairs(words)):
            return None
        seen = [self.numbers[g] for g in grams(words) if g in self.numbers]
        chance = sigmoid(self.weights[seen].sum(axis=0) + self.constants)
        best = int(chance.argmax())
        if chance[best] < 0.5:
            return None
        likeness = self.likeness(words, self.templates[best])
        if likeness < 0.2:
            return None
        return self.families[best] if likeness >= 0.6 else UNKNOWN, float(chance[best]), likeness

    def notices(self, lines: list[bytes]) -> Iterator[tuple[int, bytes, str, float, float, int]]:
        """First line, text, family, probability, likeness and number of lines of every notice.

        Lines whose licence is known alone are notices of their own. The others between these and blank lines are
        judged together, as a wrapped notice; if they name no licence, each counts for itself.
        """
        block: list[tuple[int, list[bytes], tuple | None]] = []
        for number, line in enumerate([*lines, b""]):
            words = plain_words(line)
            alone = self.judge(words) if words else None
            named = alone is not None and alone[0] != UNKNOWN
            if words and not named:
                block.append((number, words, alone))
                continue
            if block:
                first, count = block[0][0], len(block)
                whole = self.judge([w for _, own, _ in block for w in own]) if count > 1 else None
                if whole and whole[0] != UNKNOWN:
                    yield first, b"\n".join(lines[first:first + count]), *whole, count
                else:
                    yield from ((n, lines[n], *found, 1) for n, _, found in block if found)
                block = []
            if named:
                yield number, line, *alone, 1


def find_notices(docs: DataFrame, ordinary: int = 4000) -> DataFrame:
    """Licence notices in every whole ``text`` of ``docs``, one row for each.

    Returns ``doc_id``, ``paragraph`` (the notice's first line, from 0), ``notice`` (its text), ``license`` (an SPDX
    identifier, or ``unknown``), ``probability``, ``likeness`` to the nearest template and ``lines``, how many lines
    the notice takes. A notice stands on one line, or is wrapped over neighbouring lines without a blank one. The
    classifier learns ordinary text from one line each of at most about ``ordinary`` documents. Null and
    empty texts have no notices; a notice that repeats is returned each time.
    """
    rows = docs.select("doc_id", "text")
    share = ordinary / max(ordinary, rows.count())
    sampled = rows.where((F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000) < share)
    lines = sampled.select(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != "").alias("lines"), F.xxhash64("text").alias("draw"))
    lines = lines.where("size(lines) > 0").selectExpr("lines[pmod(draw div 1000000, size(lines))] as line").distinct().collect()
    model = NoticeClassifier(sorted(r["line"].encode() for r in lines))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = shared.value.notices
        for batch in slices(batches):
            at, found = [], []
            for i, text in enumerate(utf8(batch["text"])):
                for notice in notices((text or b"").split(b"\n")):
                    at.append(i)
                    found.append(notice)
            columns = zip(*found, strict=True) if found else [[]] * 6
            kinds = [pa.int64(), pa.binary(), pa.string(), pa.float64(), pa.float64(), pa.int64()]
            number, line, *rest = (pa.array(c, k) for c, k in zip(columns, kinds, strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(at, pa.int64())), number, line.cast(pa.string()), *rest],
                ["doc_id", "paragraph", "notice", "license", "probability", "likeness", "lines"])

    return rows.mapInArrow(
        run, f"doc_id {kind}, paragraph long, notice string, license string, probability double, likeness double, lines long")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of all documents."""
    return find_notices(spark.read.parquet(table_path(root, "documents")))
