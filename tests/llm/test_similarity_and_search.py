"""Similar documents, shared conversation openings and ranked search against brute force, with odd rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicflow.llm import jaccard, prefixes, ranking

DOCS = "doc_id long, text string, set_id string, score double, rank int, sign long"


def frame(spark, rows):
    """Documents with columns named like those the operators add."""
    return spark.createDataFrame([(i, t, "s", 0.5, 1, 2) for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random ones, copies with a few words changed, a passage that many share, and odd ones."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    passage = [word() for _ in range(60)]
    out = []
    for size in (1, 3, 5, 6, 8, 12, 20, 60, 150, 400):
        for _ in range(4):
            base = [word() for _ in range(size)]
            out.append(base)
            for _ in range(6):
                copy = list(base)
                for _ in range(rng.randint(0, 1 + size // 40)):
                    copy[rng.randrange(size)] = word()
                out.append(copy[rng.randint(0, size // 10):])
    out += [passage + [word() for _ in range(rng.randint(5, 60))] for _ in range(40)]
    rows = [(i, " ".join(w).title() if i % 3 else "  ".join(w)) for i, w in enumerate(out)]
    return [*rows, (900, None), (901, ""), (902, " \n\t"), (3, rows[3][1]), (None, rows[5][1]), (None, None),
            (903, "again and again " * 20_000), (904, "ÑU ñu É")]


def sets_of(text):
    tokens = (text or "").encode().lower().split()
    return frozenset([tuple(tokens)] if 0 < len(tokens) < 5 else zip(*(tokens[k:] for k in range(5)), strict=False))


@pytest.mark.parametrize("chunk", [jaccard.CHUNK, 3])
def test_similar_documents_equal_brute_force(spark, texts, monkeypatch, chunk):
    monkeypatch.setattr(jaccard, "CHUNK", chunk)
    sets = [sets_of(t) for _, t in texts]
    root = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
            old, new = root[j], root[i]
            root = [new if r == old else r for r in root]
    least = defaultdict(lambda: None)
    for (i, _), r in zip(texts, root, strict=True):
        if i is not None:
            least[r] = i if least[r] is None else min(least[r], i)
    want = Counter((i, len(s), least[r] if s else i) for (i, _), s, r in zip(texts, sets, root, strict=True))
    assert Counter(map(tuple, jaccard.similar_documents(frame(spark, texts)).collect())) == want
    assert jaccard.similar_documents(frame(spark, texts).where("false")).count() == 0


def test_similar_sets_always_share_a_signature():
    """Pairs just at the limit, of all sizes: elements that only one of them has, as many as allowed."""
    rng = np.random.default_rng(3)
    for size in [*range(1, 60), 100, 333, 1000, 5000]:
        for _ in range(20 if size < 100 else 3):
            common = rng.integers(1, 2**63, size, np.uint64)
            alone = rng.integers(1, 2**63, size // 4, np.uint64)
            split = rng.integers(0, len(alone) + 1)
            a, b = (np.unique(np.concatenate([common, part])) for part in (alone[:split], alone[split:]))
            if not np.array_equal(a, b):
                assert set(jaccard.signatures(a, 80).tolist()) & set(jaccard.signatures(b, 80).tolist())
                frequent = np.sort(rng.choice(common, size // 2, replace=False))
                first, second = (jaccard.signatures(s, 80, frequent, np.argsort(frequent % 1009)).tolist() for s in (a, b))
                assert len(set(first) & set(second)) >= jaccard.least_shared(min(len(a), len(b)))


def test_large_groups_of_copies_give_few_links():
    """Made-up near copies, nearly all pairs of which are similar: one link for each set that joins the others."""
    rng = np.random.default_rng(5)
    base = rng.integers(1, 2**63, 200, np.uint64)
    copies = [np.unique(np.concatenate([base[rng.random(200) > 0.03], rng.integers(1, 2**63, 4, np.uint64)])) for _ in range(300)]
    other = np.unique(rng.integers(1, 2**63, 200, np.uint64))
    pairs = list(jaccard.join_groups(np.arange(301), np.ones(301, bool), [*copies, other], 80))
    assert len(pairs) == 299
    assert {int(i) for pair in pairs for i in pair} == set(range(300))


def test_sketches_tell_large_sets_apart(spark):
    """Random sets without common elements, and two pairs of similar ones, one with sketches of different lengths."""
    rng = np.random.default_rng(6)
    sets = [np.unique(rng.integers(1, 2**63, n, np.uint64)) for n in (3, 900, 1100, 2500, 5000, 5500, 6000, 20_000, 20_000)]
    sets += [sets[2][:1000], sets[7][1500:]]
    sketches = jaccard.Sketches([jaccard.sketch(s) for s in sets])
    for a, one in enumerate(sets):
        least = sketches.differences(a, np.arange(len(sets)))
        assert least[a] == 0
        assert all(n <= len(np.setxor1d(one, other)) for n, other in zip(least, sets, strict=True))
    placed = spark.createDataFrame([(1, i, i, True) for i in range(len(sets))], "block long, set_id long, root long, asks boolean")
    given = spark.createDataFrame(
        [(i, len(s), bytearray(jaccard.sketch(s))) for i, s in enumerate(sets)], "set_id long, size long, sketch binary")
    assert {r.set_id for r in jaccard.near_blocks(placed, given, 80).collect()} == {2, 7, 9, 10}


def tree_of(conversations):
    """Every node of the tree of openings, from all prefixes of all conversations."""
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children.update(node[:-1] for node in members if node)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return Counter(
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n],
         hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(n)).encode()).hexdigest())
        for n, m in members.items())


def test_shared_openings_equal_all_prefixes(spark):
    rng = random.Random(2)
    # Made-up turns from few values, so that openings repeat.
    turns = {c: [(rng.choice(["user", "tool"]), rng.choice(["", "x", "yé"])) for _ in range(rng.choice([0, 1, 2, 4, 9]))]
             for c in range(150)}
    turns |= {c: turns[5] for c in range(150, 180)} | {c: [("user", "x")] * (c % 7 + 6) for c in range(180, 200)}
    turns[200] = [("user", "word " * 10_000)] * 3
    rows = [(c, i or None, r, t or None, 7) for c, own in turns.items() for i, (r, t) in enumerate(own)]
    given = spark.createDataFrame([*rows, (None, 1, "user", "x", 7)], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in [*turns, None]], "conv_id long")
    want = tree_of(turns)
    for length, range_rows in ((64, 20_000), (3, 25), (1, 60)):
        assert Counter(map(tuple, prefixes.shared_openings(given, ids, length, range_rows).collect())) == want
    assert prefixes.shared_openings(given.where("false")).count() == 0


def test_ranked_documents_equal_scoring_all(spark, texts):
    queries = [(1, "abc def, " + texts[40][1]), (2, texts[-10][1]), (2, texts[-10][1]), (3, None), (4, "!?"), (5, "ÑU é-again"),
               (6, texts[200][1])]
    split = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = [(i, Counter(split(t))) for i, t in texts]
    held, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    want = Counter()
    for item, text in dict(queries).items():
        scored = []
        for i, c in counts:
            length = 10 + 90 * c.total() * held // total
            score = sum(
                math.floor(1000 * math.log((2 * held + 2) / (2 * sum(t in d for _, d in counts) + 1)))
                * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in set(split(text)) if c[t])
            if score:
                scored.append((-score, i is None, i))
        want.update((item, n + 1, i, -s) for n, (s, _, i) in enumerate(sorted(scored, key=lambda r: (r[:2], r[2] or 0))[:7]))
    given = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id int, text string, score int")
    for width in (8, 4096):
        found = ranking.rank_documents(frame(spark, texts).repartition(3), given, k=7, width=width)
        assert Counter(map(tuple, found.collect())) == want
    assert ranking.rank_documents(frame(spark, texts).where(F.lit(False)), given).count() == 0
    assert ranking.rank_documents(frame(spark, texts), given.where("false")).count() == 0
