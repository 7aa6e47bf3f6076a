"""Repeat removal against a direct count of all windows."""

import random
import re
from collections import Counter

import numpy as np

from sunlit.llm import passages
from sunlit.llm.byte_repeats import remove_repeated_bytes
from sunlit.llm.fm_index import FMIndex
from sunlit.llm.word_repeats import remove_repeated_words

from .conftest import sentence


def test_words_of_earlier_documents_go(docs, texts):
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for j in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][j : j + 13]), i)
    got = {r.row.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_words(docs).collect()}
    for i, own in words.items():
        gone = {k for j in range(len(own) - 12) if first[tuple(own[j : j + 13])] < i for k in range(j, j + 13)}
        kept = b" ".join(w for k, w in enumerate(own) if k not in gone).decode()
        assert (*got[i][:2], " ".join(re.split("[ \t-\r]+", got[i][2])).strip(" ")) == (len(own), len(gone), kept), i
        assert gone or got[i][2] == (texts[i] or ""), i


def test_text_around_removed_words_keeps_its_layout(spark):
    shared = "\n".join(f"w{i}" for i in range(13))
    rows = [(1, f"def f():\n\treturn  1\n{shared}"), (2, f"{shared}\n\n  a\tb \n"), (3, shared), (4, f" x\n{shared}\r\n\ty")]
    got = {r.row.doc_id: r.kept for r in remove_repeated_words(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()}
    assert got == {1: rows[0][1], 2: "\n\n  a\tb \n", 3: "", 4: " x\n\r\n\ty"}


def test_bytes_that_start_elsewhere_go(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    times = Counter(d[j : j + 400] for d in data.values() for j in range(len(d) - 399))
    got = {r.row.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(docs).collect()}
    for i, own in data.items():
        gone = bytearray(len(own))
        for j in range(len(own) - 399):
            if times[own[j : j + 400]] > 1:
                gone[j : j + 400] = b"\1" * 400
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        assert got[i] == (len(own), sum(gone), spans, bytes(b for b, g in zip(own, gone) if not g)), i


def test_many_different_passages_at_one_anchor(spark, monkeypatch):
    rng = random.Random(8)
    header = sentence(rng, 130)
    texts = {i: f"{header} {sentence(rng, 100)}" for i in range(300)}
    texts |= {300 + i: texts[i] + " end" for i in range(0, 40, 3)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for remove in (remove_repeated_words, remove_repeated_bytes):
        monkeypatch.setattr(passages, "MANY_PASSAGES", 1 << 30)
        want = sorted(map(str, remove(docs).collect()))
        monkeypatch.setattr(passages, "MANY_PASSAGES", 0)
        reduced = remove(docs)
        assert sorted(map(str, reduced.collect())) == want
    data = {i: t.encode() for i, t in texts.items()}
    times = Counter(d[j : j + 400] for d in data.values() for j in range(len(d) - 399))
    for r in reduced.collect():
        own, gone = data[r.row.doc_id], set()
        for j in range(len(own) - 399):
            if times[own[j : j + 400]] > 1:
                gone.update(range(j, j + 400))
        assert bytes(r.kept) == bytes(b for k, b in enumerate(own) if k not in gone)


def test_ten_thousand_passages_at_the_end_of_a_header(spark):
    rng = random.Random(9)
    header = "".join(rng.choices("abcdefgh ", k=410))
    texts = [header + "".join(rng.choices("abcdefgh", k=30)) for _ in range(10_000)]
    texts += [t[5:] for t in texts[:50]]
    times = Counter(t[j : j + 400] for t in texts for j in range(len(t) - 399))
    for r in remove_repeated_bytes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        own, end = texts[r.row.doc_id], 0
        kept = []
        for j in range(len(own) - 399):
            if times[own[j : j + 400]] > 1:
                kept.append(own[end:j])
                end = j + 400
        assert r.kept.decode() == "".join(kept) + own[end:]


def test_repeated_ids_empty_tables_and_other_columns(spark, docs, no_docs):
    text = " ".join(f"w{i}" for i in range(20))
    twice = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeated_words(twice).collect()) == [0, 0, 20]
    assert remove_repeated_words(no_docs).count() == remove_repeated_bytes(no_docs).count() == 0
    assert remove_repeated_words(docs).select("row.*").columns == ["doc_id", "lang", "row", "kept", "batch"]


def test_matching_statistics_of_text_that_is_not_indexed():
    rng = np.random.default_rng(3)
    stored = np.r_[rng.integers(1, 4, 400), 0]
    asked = np.r_[rng.integers(1, 4, 300), -1, stored[50:80]]
    index = FMIndex(stored, 7)
    known = {tuple(stored[i : i + 7]) for i in range(394)}
    got = index.matching_blocks(asked, np.array([0]), np.array([len(asked)])) >= 0
    assert got.tolist() == [len(asked) - i >= 7 and tuple(asked[i : i + 7]) in known for i in range(len(asked))]
