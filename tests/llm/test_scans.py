"""Decontamination, near copies, top-k, languages and licences against direct computations."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from corpus_pipeline import known_language
from sunlit.llm import decontaminate, language, simhash
from sunlit.llm.components import min_labels
from sunlit.llm.decontaminate import remove_test_items
from sunlit.llm.language import fit_languages, identify_languages
from sunlit.llm.licenses import scan_licenses
from sunlit.llm.topk import top_products

from .conftest import sentence


def low_words(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_windows_of_items_are_found(spark, docs, no_docs, texts):
    items = [(1, texts[1]), (2, texts[3][-200:]), (3, "One, TWO"), (4, None), (5, ""), (6, "two"), (7, texts[1]), (12, "a " * 11)]
    found = remove_test_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    windows = {}
    for name, text in items:
        own = low_words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).add(str(name))
    for r in found.collect():
        own, hit, names = low_words(texts[r.row.doc_id]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if found_in := windows.get(tuple(own[i : i + size])):
                    hit |= set(range(i, i + size))
                    names |= found_in
        assert (r.n_words, r.n_hit, r.items) == (len(own), len(hit), sorted(names))
        assert low_words(r.kept) == [w for i, w in enumerate(own) if i not in hit]
    assert remove_test_items(no_docs, docs.selectExpr("doc_id item_id", "text")).count() == 0


def test_items_without_id_and_in_groups_are_removed(spark, docs, texts, monkeypatch):
    items = spark.createDataFrame([(1, texts[1]), (None, texts[3][-200:]), (3, "One, TWO"), (7, texts[7])], "item_id long, text string")
    want = {r.row.doc_id: r for r in remove_test_items(docs, items).collect()}
    assert want[3].n_hit > 0 and "None" not in str(want[3].items) and want[3].kept != texts[3]
    monkeypatch.setattr(decontaminate, "MAX_ITEM_BYTES", 100)
    assert {r.row.doc_id: r for r in remove_test_items(docs, items).collect()} == want


def test_near_copies_are_components(docs, no_docs, texts, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_SIZE", 8)
    monkeypatch.setattr(simhash, "_LEAF", 4)
    prints = {}
    for i, t in texts.items():
        own = (t or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(own[j : j + 3]), 42) for j in range(max(1, len(own) - 2))] if own else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    label = {i: i for i in prints}
    for _ in prints:
        label = {i: min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", label[i]) for i, p in prints.items()}
    assert simhash.near_duplicates(no_docs).count() == 0


def test_vantage_point_search_misses_no_link():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    near = base ^ (np.uint64(1) << rng.integers(0, 63, 300).astype(np.uint64))
    points = np.r_[base, near]
    a, b = simhash.near_links(points, np.arange(600), points, np.arange(600), 3)
    assert set(zip(a.tolist(), b.tolist())) == {(i + 300, i) for i in range(300)}


def test_long_chain_has_one_label(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (100, 99), (7, 7)], "a long, b long")
    assert {r.node: r.label for r in min_labels(links).collect()} == {**{i: 0 for i in range(1, 41)}, 100: 99}


@pytest.mark.parametrize("size", [3, 700])
def test_top_products_are_exact_with_ties(spark, size):
    rng = np.random.default_rng(size)
    vectors = {i: rng.integers(-4, 5, 6) for i in range(size)}
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()] + [(9999, None), (9998, [1, None, 2, 3, 4, 5])], "id long, vector array<int>")
    want = set()
    for q in range(0, size, 50):
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:5]
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert {tuple(r) for r in top_products(rows, rows.where("id % 50 = 0")).collect()} == want


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    alphabets = {"aa": "abcdef", "bb": "cdefgh"}
    rows = [(i, " ".join("".join(rng.choices(alphabets[lang], k=5)) for _ in range(40)), lang) for i in range(200) for lang in ("aa" if i % 2 else "bb",)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id < 150"))
    got = identify_languages(docs.where("doc_id >= 150"), model).collect()
    assert np.mean([r.lang_pred == r.row.lang for r in got]) > 0.95 and all(0 <= r.score <= 1 for r in got)
    odd = spark.createDataFrame([(None,), ("",), ("12 ½ --",), ("漢字",)], "text string")
    assert [r.lang_pred == "und" for r in identify_languages(odd, model).collect()] == [True, True, True, False]


def test_a_language_model_keeps_few_words_it_has_met(monkeypatch):
    monkeypatch.setattr(language, "_CACHED", 1 << 20)
    model = language.LanguageModel({"aa": {"abc": 3, "bad": 1}, "bb": {"cde": 2, "fed": 4}})
    texts = [" ".join(f"{a}{b}{c}" for c in "abcdefghijklmnop" for b in "abcdefghijklmnop") for a in map(chr, range(0x4E00, 0x4E00 + 80))]
    want = [model.predict(pa.array([t])) for t in texts]
    assert 100 * len(model.known) < 1 << 20
    found, score = model.predict(pa.array(texts))
    assert found == [f for f, _ in want for f in f] and np.allclose(score, [s[0] for _, s in want])


def test_texts_stay_without_any_language_label(spark):
    rows = [(1, "some text", None), (2, "漢字", None), (3, "12 ½ --", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in known_language(spark, docs, "").collect()} == {1, 2}


def test_licence_lines_are_named(spark, no_docs):
    long_text = sentence(random.Random(3), 3000)
    rows = {
        1: "some text\nReleased under the MIT License.\nmore",
        2: "LICENSED UNDER THE APACHE LICENSE -- VERSION 2.0",
        3: f"{long_text}\nThis work is licensed under the GNU General Public License, version 3.\nLicensed under CC BY-NC 4.0.",
        4: "This file is distributed under\nthe terms of the ISC License.",
        5: None, 6: "", 7: "The licence of the public is general.",
    }
    got = {r.doc_id: r.licenses for r in scan_licenses(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()}
    assert got == {1: ["MIT"], 2: ["Apache-2.0"], 3: ["CC-BY-NC-4.0", "GPL-3.0"], 4: ["ISC"], 5: [], 6: [], 7: []}
    assert scan_licenses(no_docs).count() == 0
