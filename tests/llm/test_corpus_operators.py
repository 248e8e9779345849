"""Text-corpus operators on small tables with odd rows, against brute force or exact round trips."""

import hashlib
import itertools
import math
import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from civicflow.llm import bpe, chat, contamination, language, licenses, lm, simhash, topk, toxicity, urls
from civicflow.llm.batches import plain_words, vocabulary_file, words

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null ids and texts, no words, repeats, a very long text, and a column named like a result."""
    rows = [
        (1, "The cat sat on the mat and looked at the dog.", "en"),
        (2, "The cat sat on the mat and looked at the dog.", "en"),
        (2, "The cat sat on the mat and looked at the dog.", "en"),
        (3, None, "en"),
        (4, "", None),
        (5, " \t\n", None),
        (None, "Der Hund und die Katze sind auf dem Dach.", "de"),
        (7, "x" * 50_000 + " " + "lorem ipsum " * 5_000, None),
        (8, "1234 !!! 漢字 ▁ 😀 <|endoftext|>", None),
    ]
    return spark.createDataFrame([(i, t, x, "s", 0, 0.5) for i, t, x in rows], DOCS)


@pytest.fixture(scope="module")
def no_docs(odd_docs):
    return odd_docs.where("false")


def landed(name):
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01/{name}.parquet"


def test_bpe_equals_the_tokenizers_library(spark, odd_docs, no_docs):
    path = vocabulary_file("byte_bpe_50k.json")
    known, codec = Tokenizer.from_file(path), bpe.codec(open(path).read())
    random.seed(3)
    parts = ["a", "aa", " ", "e", "the", "\n", "é", "<|endoftext|>", "1", "\t", "漢", "😀", "'s", "!!", "tion", "ING"]
    for text in ["".join(random.choices(parts, k=random.randint(0, 50))) for _ in range(3000)] + ["ab" * 4000]:
        ids = np.frombuffer(codec.encode(text), "<u4").tolist()
        assert ids == known.encode(text, add_special_tokens=False).ids
        assert codec.decode(codec.encode(text)) == known.decode(ids, skip_special_tokens=False)
    rows = bpe.encode_documents(odd_docs, path, decode=True, keep=["doc_id", "text"]).collect()
    assert len(rows) == 9 and all(r.decoded == (r.text or "") for r in rows)
    assert bpe.encode_documents(no_docs, path).count() == 0


def test_close_pairs_equal_brute_force():
    rng = np.random.default_rng(1)
    values = {int(b) for b in rng.integers(0, 2**63, 20, dtype=np.uint64)}
    for value in list(values):
        for _ in range(20):
            near = value
            for bit in rng.integers(0, 64, rng.integers(0, 5)):
                near ^= 1 << int(bit)
            values.add(near)
    values = np.array(sorted(values), np.uint64)
    found = {p for i, j in simhash.close_pairs(values, 3, 0) for p in zip(i.tolist(), j.tolist(), strict=True)}
    assert found == {(i, j) for i, j in itertools.combinations(range(len(values)), 2)
                     if (int(values[i]) ^ int(values[j])).bit_count() <= 3}


def test_near_duplicates_equal_brute_force(spark, odd_docs, no_docs):
    docs = spark.read.parquet(landed("documents")).select("doc_id", "text")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs, 3, 3).collect()}
    prints = {r.doc_id: simhash.fingerprint(r.text.encode(), 3) for r in docs.collect()}
    root = {i: i for i in prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            a, b = sorted((top(a), top(b)))
            root[b] = a
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {
        i: (f"{p:016x}", top(i)) for i, p in prints.items()}
    rows = simhash.near_duplicates(odd_docs, 3, 3).collect()
    assert len(rows) == 9 and [r.component_id for r in rows if r.doc_id == 2] == [1, 1]
    assert {r.component_id for r in rows if r.doc_id in (3, 4, 5)} == {3}
    assert simhash.near_duplicates(no_docs, 3, 3).count() == 0


def test_top_k_equals_sorting_all(spark):
    rng = random.Random(5)
    rows = [(i, [rng.randint(-3, 3) for _ in range(rng.randint(0, 6))]) for i in range(300)]
    frame = spark.createDataFrame([*rows, (500, None), (600, [1, None]), (None, [1])], "vec_id long, vector array<long>")
    got = topk.top_k(frame, F.col("vec_id") % 50 == 0, k=7, query_block=2, candidate_block=40)
    want = []
    for q, v in rows[::50]:
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), i) for i, w in rows if i != q)
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:7])]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert topk.top_k(frame.where("false"), F.lit(True)).count() == 0


def test_url_rules_and_templates(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
    given = {
        1: ("HTTP://A.Example.COM/en/x?y", "a.example.com", "/en/x", "example.com/en/", "block"),
        2: ("http://www.example.com/en/1#a", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        3: (None, "", "", None, "allow"),
        4: ("no scheme", "", "", None, "allow"),
        5: ("https://net/es", "net", "/es", None, "allow"),
        6: ("http://x.com?y://z/en/", "x.com", "", None, "allow"),
        7: ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    }
    pages = spark.createDataFrame([(i, v[0], "h") for i, v in given.items()], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.filter_urls(pages, rules).collect()}
    assert got == {i: v[1:] for i, v in given.items()}
    assert urls.filter_urls(pages.where("false"), rules).count() == 0


def test_url_template_is_rejected_by_its_labelled_pages(spark):
    rows = [("h", ["", "spam", "*"], "block")] * 300 + [("h", ["", "spam", "*"], None), ("h", ["", "news", "*"], "allow")] * 20
    found = urls.path_templates(spark.createDataFrame(rows, "host string, shape array<string>, label string"))
    assert {r["shape"][1]: r.verdict for r in found.collect()} == {"spam": "block", "news": "allow"}


def test_language_of_held_out_text(spark, odd_docs, no_docs):
    docs = spark.read.parquet(landed("documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = language.identify_languages(docs, ~held_out, keep=["doc_id", "lang"]).where(held_out).collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)
    rows = language.identify_languages(odd_docs, F.lit(True)).collect()
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {3, 4, 5}
    assert language.identify_languages(no_docs, F.lit(True)).count() == 0
    assert {r.lang_pred for r in language.identify_languages(odd_docs, F.lit(False)).collect()} == {"und"}


def test_toxicity_chain_on_unlabelled_text(spark, odd_docs):
    """The abusive words here are made up for the test."""
    rng = random.Random(2)
    plain = ["sun", "tree", "river", "stone", "cloud", "road", "bread", "light"]
    rows, labels = [], []
    for i in range(400):
        rude = i % 4 == 0
        text = rng.choices(plain, k=12) + [f"grumb{rng.choice('abcdef')}"] * rude
        rows.append((i, " ".join(text)))
        if i < 300:
            labels.append((i, int(rude), int(rude and i % 8 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([*labels, (None, 1, 1), (5, None, 0)], "doc_id long, toxic int, severe int")
    found = toxicity.score_toxicity(docs, known, ("toxic", "severe")).collect()
    assert all((r.toxic_score > 0.5) == (r.doc_id % 4 == 0) for r in found)
    assert toxicity.score_toxicity(odd_docs, known.where("false")).where("toxic_score <> 0.5").count() == 0
    assert toxicity.score_toxicity(docs.where("false"), known).count() == 0


def test_lattice_sums_all_segmentations():
    pieces = ["▁", "▁a", "a", "b", "ab", "ba", "<0xC3>", "<0xA9>"]
    weights = np.log(np.arange(1, 9) / 36)
    lattice = lm.Lattice(pieces, weights)

    def brute(rest):
        return 1.0 if not rest else sum(
            math.exp(w) * brute(rest[len(p):]) for p, w in zip(pieces, weights, strict=True) if rest.startswith(p))

    for word in ("a", "ab", "abab", "bba"):
        assert math.isclose(math.exp(lattice.log_probability(word)), brute("▁" + word))
    assert math.isclose(math.exp(lattice.log_probability("aé")), brute("▁a") * 7 * 8 / 36**2)


def test_lattice_sums_long_words_as_short_ones():
    pieces = ["▁", "a", "b", "ab"]
    lattice = lm.Lattice(pieces, np.log([0.1, 0.2, 0.3, 0.4]))
    # each "ab" is one piece or two; 1,000 of them are too improbable for a plain number
    for times in (3, 1000):
        expected = [0.0] * len(pieces)
        lattice.add_expected("ab" * times, expected)
        two = 0.06 / 0.46
        assert np.allclose(expected, [1, times * two, times * two, times * (1 - two)])
        assert math.isclose(lattice.log_probability("ab" * times), math.log(0.1) + times * math.log(0.46))


def test_document_scores(spark, odd_docs, no_docs):
    rows = spark.createDataFrame([(1, "a b A"), (2, "b c"), (3, None), (6, "zz a")], "doc_id long, text string")
    found = {r.doc_id: r for r in lm.score_documents(
        rows, F.col("doc_id") == 6, vocabulary_file("piece_bpe_32k.model"), common_words=1).collect()}
    counts, total, kinds = {b"a": 2, b"b": 2, b"c": 1, None: 3}, 8, 4
    for doc_id, text in ((1, b"a b A"), (2, b"b c"), (3, None), (6, b"zz a")):
        tokens = [*words(text), None]
        base = sum(math.log10((counts.get(t, 0) + 0.5) / (total + 0.5 * (kinds + 1))) for t in tokens)
        row = found[doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert math.isclose(row.base_score, base) and row.score < 0
    model = vocabulary_file("piece_bpe_32k.model")
    assert lm.score_documents(odd_docs, F.lit(False), model).count() == 9
    assert lm.score_documents(no_docs, F.lit(False), model).count() == 0


def test_leaks_exact_edited_and_none(spark, odd_docs, no_docs):
    """Items and host texts are made up for the test."""
    rng = random.Random(4)
    words_ = ["w" + str(i) for i in range(3000)]
    items = [(i, " ".join(rng.choices(words_, k=30))) for i in range(20)]
    host = lambda: " ".join(rng.choices(words_, k=200))
    rows = []
    for i, text in items:
        edited = [w if n % 8 else "changed" for n, w in enumerate(text.split())]
        rows += [(i, f"{host()} {text.upper()}, {host()}"), (100 + i, f"{host()} {' '.join(edited)} {host()}"), (200 + i, host())]
    benchmark = spark.createDataFrame([*items, (50, None), (51, ""), (52, "hi")], "item_id long, text string")
    found = contamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(d + i, i) for i in range(20) for d in (0, 100)}
    assert all((r.score, r.first_word, r.last_word) == (1.0, 200, 229) for r in found if r.doc_id < 100)
    assert contamination.find_leaks(odd_docs, benchmark).count() == 0
    assert contamination.find_leaks(no_docs, benchmark).count() == 0
    assert contamination.find_leaks(odd_docs, benchmark.where("false")).count() == 0


def test_leaks_are_found_without_exact_copies_beside_them(spark):
    """Items, edits and host texts are made up for the test."""
    rng = random.Random(8)
    vocabulary = ["w" + str(i) for i in range(3000)]
    items = {i: rng.choices(vocabulary, k=rng.randint(16, 59)) for i in range(120)}
    rows, want = [], set()
    for i, item in items.items():
        copies = [[w if rng.random() > part else "changed" for w in item] for part in (0.1, 0.2, 0.3)]
        own = copies[i % 4] if i % 4 < 3 else item[:math.ceil(len(item) * 0.48)]
        text = rng.choices(vocabulary, k=80) + own + rng.choices(vocabulary, k=80)
        rows.append((i, " ".join(text)))
        runs = {tuple(item[n:n + 3]) for n in range(len(item) - 2)}
        numbers = {w: n for n, w in enumerate({*item, *text})}
        score, _ = contamination.align(*(np.array([numbers[w] for w in x]) for x in (item, text)))
        if score >= 0.4 * len(item) and any(tuple(text[n:n + 3]) in runs for n in range(len(text) - 2)):
            want.add((i, i, score / len(item)))
    found = contamination.find_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(x)) for i, x in items.items()], "item_id long, text string"))
    assert len(want) > 90 and {(r.doc_id, r.item_id, r.score) for r in found.collect()} == want


def test_leaks_in_capitals_with_accents(spark):
    """The item is made up for the test."""
    item = "Los niños pequeños cantan más canciones después del otoño; Ζωή, ёлка und die große Straße"
    docs = spark.createDataFrame([(1, f"Antes. {item.upper()}. Fin.")], "doc_id long, text string")
    found = contamination.find_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [(r.item_id, r.score, r.first_word, r.last_word) for r in found] == [(7, 1.0, 1, 15)]
    assert plain_words("Ñ, é".encode()[:-1]) == ["ñ".encode(), b"\xc3"]


def test_licence_notices(spark, odd_docs, no_docs):
    docs = spark.read.parquet(landed("documents")).select("doc_id", "text")
    more = spark.createDataFrame([(-1, "A road.\nReleased under the MIT License.\nThe end."), (-2, None)], docs.schema)
    found = licenses.find_notices(docs.union(more)).collect()
    assert [(r.paragraph, r.license) for r in found if r.doc_id == -1] == [(1, "MIT")]
    named = {r.doc_id for r in docs.where("text like '%icense%'").collect()}
    assert {r.doc_id for r in found if r.doc_id >= 0} == named
    assert licenses.find_notices(odd_docs).count() == 0
    assert licenses.find_notices(no_docs).count() == 0


def test_wrapped_licence_notices(spark):
    """The notices around the licence names are made up for the test."""
    texts = [
        "Intro\n\nThis program is free software\nunder the terms of the GNU Affero\nGeneral Public License.\n\nEnd",
        "You may not use this file except\nin compliance with the Apache License.\nReleased under the MIT License.\nA road.",
        "Redistribution and use in source and binary\nforms, with or without modification, are permitted.",
        "The road was wet.\nWe may use it in source\nand in spring.",
    ]
    ordinary = spark.read.parquet(landed("documents")).select("doc_id", "text").where("text not like '%icense%'")
    docs = ordinary.union(spark.createDataFrame([(-i - 1, t) for i, t in enumerate(texts)], ordinary.schema))
    found = licenses.find_notices(docs).where("doc_id < 0").collect()
    assert sorted((-r.doc_id - 1, r.paragraph, r.lines, r.license) for r in found) == [
        (0, 2, 3, "AGPL-3.0"), (1, 0, 2, "Apache-2.0"), (1, 2, 1, "MIT"), (2, 0, 2, "BSD-3-Clause")]


def test_repeated_texts_leave_every_language_in_the_sample(spark):
    rows = [("the same english text", "en")] * 3000 + [(f"der Text {i}", "de") for i in range(300)]
    texts, labels = language.labelled_sample(spark.createDataFrame(rows, "text string, lang string"), 100)
    assert labels.count("en") == 1 and 50 < labels.count("de") < 160 and len(set(texts)) == len(texts)


def test_repeated_ids_do_not_exceed_the_sample(spark):
    docs = spark.createDataFrame([(i % 3, f"text {i}") for i in range(2000)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 0)], "doc_id long, toxic int")
    features, known = toxicity.training_rows(docs, labels, ("toxic",), 10)
    assert len(features) == 3 and known.sum() == 1


def cheapest(roles):
    """Least cost over all ways to give every turn a role, by trying each."""
    best = math.inf
    for new in itertools.product(range(3), repeat=len(roles)):
        cost, state = 0.0, chat.START
        for role, to in zip(roles, new, strict=True):
            cost, state = cost + chat.step_cost(state, role, to), to
        best = min(best, cost)
    return best


def test_role_repair_is_legal_and_cheapest(spark):
    """The turns are made up for the test."""
    rng = random.Random(6)
    names = ["system", "user", "assistant", "tool", None]
    talks = {c: [rng.choice(names) for _ in range(rng.randint(1, 6))] for c in range(60)}
    rows = [(c, t, r, f"text {t}") for c, roles in talks.items() for t, r in enumerate(roles)]
    turns = spark.createDataFrame([*rows, *rows[:5], (None, None, " USER ", None)],
                                  "conv_id long, turn long, role string, text string")
    price = {"keep": 0, "join": chat.JOIN, "relabel": chat.RELABEL, "relabel join": chat.RELABEL + chat.JOIN,
             "insert": chat.INSERT}
    for stretch in (512, 2):
        found = chat.repair_conversations(turns, stretch).orderBy("conv_id", "step").collect()
        for c, roles in talks.items():
            own = [r for r in found if r.conv_id == c]
            assert [r.step for r in own] == list(range(len(own)))
            assert [r.text for r in own if r.repair != "insert"] == [f"text {t}" for t in range(len(roles))]
            assert sum(price[r.repair] for r in own) == cheapest(roles)
            order = [next(g).role for _, g in itertools.groupby(own, key=lambda r: r.message)]
            start = order[1:] if order[0] == "system" else order
            assert all(r == ("user", "assistant")[i % 2] for i, r in enumerate(start))
            whole = "".join(r.rendered for r in own)
            assert whole.count(chat.OPEN) == whole.count(chat.CLOSE) == len(order) and whole.endswith(chat.CLOSE)
    assert chat.repair_conversations(turns.where("false")).count() == 0


@pytest.fixture
def many_ranges(spark):
    """Keep small shuffle partitions apart, so that a conversation is split over several."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_stretches_are_bounded_without_ids_or_turn_numbers(spark, many_ranges):
    """The turns are made up for the test."""
    rows = [(None, t % 20, "user", f"text {t}") for t in range(3000)]
    rows += [(1, None, "assistant", f"text {t}") for t in range(1000)] + [(2, 7_000, "user", "text")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    found = chat.cut_stretches(turns, 64).collect()
    order = lambda r: (r.turn is not None, r.turn or 0, r.role, r.text)
    for conversation in (None, 1, 2):
        own = sorted((r for r in found if r.conv_id == conversation), key=order)
        assert [r.block for r in own] == [n // 64 for n in range(len(own))]
    assert len(found) == len(rows)
    repaired = chat.repair_conversations(turns, 64).where("conv_id is null").orderBy("step").collect()
    assert [r.text for r in repaired if r.repair != "insert"] == [
        r[3] for r in sorted(rows[:3000], key=lambda r: (r[1], r[3]))]


def test_pipeline_keeps_clean_documents_once(spark):
    root = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    docs = {r.doc_id: r for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    left = corpus_pipeline.run(spark, root).collect()
    assert 0.5 * len(docs) < len(left) == len({r.doc_id for r in left}) and all(r.exact for r in left)
    assert len({docs[r.doc_id].text for r in left}) == len(left)


def land(spark, folder, docs, labels=(), benchmark=()):
    """Write the tables that the pipeline reads."""
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string"),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": (benchmark, "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("labels", [[], [(99, 1, 0), (98, 0, 1)]])
def test_pipeline_keeps_documents_if_there_is_nothing_to_learn_from(spark, tmp_path, labels):
    texts = ["The cat sat on the mat.", "Rain fell over the hills all night.", "漢字", "12 34 !", "", None]
    root = land(spark, tmp_path, [(i, t, None, "s") for i, t in enumerate(texts)], labels)
    assert {(r.doc_id, r.lang) for r in corpus_pipeline.run(spark, root).collect()} == {(i, "und") for i in range(3)}


def test_pipeline_drops_copies_and_leaks_by_row(spark, tmp_path):
    """Texts and the benchmark item are made up for the test."""
    rng = random.Random(9)
    texts = {name: " ".join(rng.choices([f"w{i}" for i in range(900)], k=60)) for name in "abcdx"}
    rows = [(3, "a"), (1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (1, "c"), (5, "x"), (5, "d"), (None, "x")]
    root = land(spark, tmp_path, [(i, texts[name], "en", name) for i, name in rows], benchmark=[(0, texts["x"])])
    left = [(r.source, r.doc_id) for r in corpus_pipeline.run(spark, root).collect()]
    assert sorted(left) == [("a", 1), ("b", None), ("c", 1), ("d", 5)]


def test_pipeline_takes_columns_named_like_its_own(spark, tmp_path):
    root = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    docs, more = spark.read.parquet(f"{root}/documents.parquet"), tmp_path / "more"
    for name in ("score", "lang_pred", "toxic", "toxic_score", "row", "row_id", "kept_row", "n_tokens", "token_ids", "decoded"):
        docs = docs.withColumn(name, F.lit("x"))
    docs.write.parquet(f"{more}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{more}/{name}.parquet")
    first = corpus_pipeline.keep_known_languages(spark, docs, str(more))
    assert first.columns == docs.columns and first.where("score <> 'x' or row <> 'x'").count() == 0
    plain, extra = (sorted(r.doc_id for r in corpus_pipeline.run(spark, f).collect()) for f in (root, str(more)))
    assert plain == extra


def test_token_digests_are_those_of_the_text(spark):
    root = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    for r in bpe.token_digests(spark, root).collect():
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_held_out_rows_follow_the_checksum(spark):
    root = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    for r in language.document_languages(spark, root).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)


def test_short_items_are_found_whole_and_only_then(spark):
    texts = {1: "Nobody knows what is the matter of France", 2: "He asked: what is the capital of FRANCE, twice.",
             3: "carpe -- diem", 4: "carpe the diem", 5: None}
    items = [(1, "What is the capital of France?"), (2, "Carpe diem"), (3, "twice"), (4, "!"), (5, None)]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = contamination.find_leaks(docs, spark.createDataFrame(items, "item_id int, text string"))
    assert sorted((r.doc_id, r.item_id, r.score, r.first_word, r.last_word) for r in found.collect()) == [
        (2, 1, 1.0, 2, 7), (2, 3, 1.0, 8, 8), (3, 2, 1.0, 0, 1)]


def test_items_that_start_alike_are_found_in_time_that_grows_with_their_number():
    def seconds(count):
        rows = [(i, f"answer the next question with one word {i} {i * 7} {i * 11} end {i}".encode()) for i in range(count)]
        items = contamination.Items(rows, 3)
        text = b"please answer the next question with one word 5 35 55 end 5"
        start = time.process_time()
        assert [leak[0] for leak in contamination.leaks_in(items, text, 0.7)] == [5]
        return time.process_time() - start

    assert seconds(16_000) < 10 * seconds(4_000)
