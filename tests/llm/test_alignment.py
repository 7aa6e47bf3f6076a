"""Token alignment against both libraries, text by text."""

import hashlib
import os
from collections import Counter
from functools import reduce
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sunlit.llm import alignment
from sunlit.llm.alignment import align_tokens, alignment_digests, join_fragments, link_counts


@pytest.fixture(scope="module")
def pieces():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def expected(definition, pieces, texts):
    """By id: groups of (A ids, B ids) between common ends."""
    a, b, out = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=pieces), {}
    a.encode_special_tokens = True
    for key, text in texts.items():
        out[key] = []
        if not text:
            continue
        data = " " + text
        own = a.encode(data, add_special_tokens=False)
        # Character offsets become byte offsets; parts of a character end inside it.
        names = {i: t for t, i in a.get_vocab().items()}
        a_ends = list(accumulate(len(names[i]) for i in own.ids))
        other = b.encode(text)
        spelled = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in other]
        if b"".join(spelled) != data.encode() or a_ends[-1] != len(data.encode()):
            continue
        b_ends = list(accumulate(map(len, spelled)))
        i = j = 0
        for end in sorted(set(a_ends) & set(b_ends)):
            n, m = a_ends.index(end) + 1, b_ends.index(end) + 1
            out[key].append((own.ids[i:n], other[j:m]))
            i, j = n, m
    return out


ODD = ["a▁b", "日本語 text", "x  y \n", " lead", "<|endoftext|> <s>", "naïve\U0001f600 don't", "\x00\t", "<0x41>", "ﬁ é"]


@pytest.mark.parametrize("size", [1 << 20, 50])
def test_groups_and_links(spark, docs, texts, definitions, pieces, size):
    definition = definitions["byte_bpe_50k.json"]
    every = texts | dict(enumerate(ODD, 1000))
    more = spark.createDataFrame([(i, t, "en", "r", 1, i) for i, t in enumerate(ODD, 1000)], docs.schema)
    want = expected(definition, pieces, every)
    pairs = Counter((a[-1], b[-1]) for groups in want.values() for a, b in groups)
    highest = {}
    for (_, b), n in pairs.items():
        highest[b] = max(n, highest.get(b, 0))
    aligned = align_tokens(docs.unionByName(more), definition, pieces, range_bytes=size)
    counts = link_counts(aligned)
    assert {(r.a_id, r.b_id): r["count"] for r in counts.collect()} == pairs
    got = {r.row.doc_id: tuple(r)[1:] for r in alignment_digests(aligned, counts).collect()}
    assert got.keys() == every.keys()
    for key, groups in want.items():
        links = [(a[-1], b[-1]) for a, b in groups]
        spelled = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert got[key] == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(pairs[p] == highest[p[1]] for p in links), sum(pairs[p] for p in links),
            hashlib.sha256(spelled.encode()).hexdigest() if groups else "",
        )


def test_fragments_join_in_any_order():
    rng = np.random.default_rng(1)
    parts = []
    for _ in range(6):
        counts = rng.integers(1, 4, (2, rng.integers(1, 4)))
        parts.append((True, *(np.arange(n.sum()) for n in counts), *counts))
    left = reduce(join_fragments, parts)
    right = reduce(lambda a, b: join_fragments(b, a), reversed(parts))
    assert all(np.array_equal(x, y) for x, y in zip(left, right))


def test_no_documents(no_docs, definitions, pieces):
    aligned = align_tokens(no_docs, definitions["byte_bpe_50k.json"], pieces)
    assert alignment_digests(aligned, link_counts(aligned)).collect() == []


def test_few_aligned_texts_are_in_memory_at_once(spark, docs, definitions, pieces, monkeypatch):
    names = ("spark.sql.parquet.columnarReaderBatchSize", "spark.sql.execution.arrow.maxRecordsPerBatch")
    sizes, store = [], alignment.saved

    def watched(df, kind):
        sizes.append([int(spark.conf.get(n)) for n in names])
        return store(df, kind)

    aligned = align_tokens(docs, definitions["byte_bpe_50k.json"], pieces)
    before = [spark.conf.get(n) for n in names]
    monkeypatch.setattr(alignment, "saved", watched)
    assert alignment_digests(aligned, link_counts(aligned)).count() == docs.count()
    assert len(sizes) == 1 and sizes[0][0] <= 100 and sizes[0][1] <= 500
    assert [spark.conf.get(n) for n in names] == before
