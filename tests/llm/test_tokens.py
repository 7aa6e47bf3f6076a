"""Token files and packing: exact round trips of every id."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sunlit.llm.encoding import WordEncoder
from sunlit.llm.packing import pack_documents, piece_checksums, plan_packs
from sunlit.llm.token_files import TokenFile, read_token_files, write_token_files
from sunlit.llm.wavelet import WaveletMatrix

ODD = ["  a  b \n c\n\nd ", "it's  <|endoftext|> ok\n", "<|endoftext|>", "a<|EndOfText|> <|startoftext|>b c", " lead", "trail ", "tab\tx \t y", "İx 'S 12 3a4", "\n", "foo.bar,, .x 日本語 text", "a\x1cb c", None, "", "a. b, C!? d;\ne:", "İ###\nB$$", "\n. x", "a!!\n\nb&&,"]


def ids_of(definition, texts):
    model = Tokenizer.from_str(definition)
    return {i: [*model.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_words_give_the_tokenizers_ids(definitions, texts, name):
    some = dict(enumerate([*ODD, *texts.values()]))
    want, (got, counts) = ids_of(definitions[name], some), WordEncoder(definitions[name]).encode(pa.array(list(some.values()), pa.string()))
    assert counts.tolist() == [len(w) - 1 for w in want.values()]
    assert got.tolist() == [i for w in want.values() for i in w[:-1]]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_a_small_cache_changes_no_id(definitions, texts, name):
    model, encoder, every = Tokenizer.from_str(definitions[name]), WordEncoder(definitions[name], 300), [t or "" for t in texts.values()] * 3
    for i in range(0, len(every), 7):
        some = every[i : i + 7]
        assert encoder.encode(pa.array(some))[0].tolist() == [i for t in some for i in model.encode(t, add_special_tokens=False).ids]


def test_marks_and_line_ends_make_no_new_words(definitions):
    definition, words = definitions["byte_bpe_50k.json"], ["sunny", "État", "Полдень", "panel", "naïf"]
    texts = [f"{a} {a}{mark}{b} {b}" for a in words for b in words for mark in (",\n", ".\n", "!\n", ", ", ") (", "\t", "\r\n", "...\n\n", "7")]
    encoder = WordEncoder(definition)
    assert encoder.encode(pa.array(texts))[0].tolist() == [i for ids in ids_of(definition, dict(enumerate(texts))).values() for i in ids[:-1]]
    assert len(encoder.words) < 40


def test_wavelet_matrix_answers():
    values = np.random.default_rng(1).integers(0, 300, 5000)
    matrix, every = WaveletMatrix.of(values, 9), np.arange(5000)
    where = np.flatnonzero(values == values[7])
    assert (matrix.access(every) == values).all() and (matrix.decode() == values).all()
    assert (matrix.select(int(values[7]), np.arange(len(where))) == where).all()
    assert (matrix.rank(np.full(5000, values[7]), every) == np.cumsum(values == values[7]) - (values == values[7])).all()


def test_files_hold_every_id_in_order(spark, docs, no_docs, texts, definitions, tmp_path):
    definition = definitions["word_bpe_49k.json"]
    tokens = {r.partition: r.tokens for r in write_token_files(docs, str(tmp_path / "t"), definition).collect()}
    got, start = {r.doc_id: tuple(r)[1:] for r in read_token_files(spark, str(tmp_path / "t"), tokens).collect()}, 0
    for i, ids in sorted(ids_of(definition, texts).items()):
        assert got[i] == (start, len(ids), checksum(ids))
        start += len(ids)
    name = next(n for n in os.listdir(tmp_path / "t") if n.endswith(".tokens"))
    assert TokenFile((tmp_path / "t" / name).read_bytes()).tokens.access(np.array([0])).shape == (1,)
    assert write_token_files(no_docs, str(tmp_path / "none"), definition).count() == 0
    assert read_token_files(spark, str(tmp_path / "none"), {}).count() == 0


def test_packing_places_every_id_once(docs, no_docs, texts, definitions):
    definition = definitions["byte_bpe_50k.json"]
    want, by_doc, by_sequence = ids_of(definition, texts), defaultdict(list), defaultdict(list)
    sequences = pack_documents(docs, definition)
    for r in sequences.collect():
        assert r.ids == [i for p in r.pieces for i in want[p.doc_id][p.start : p.start + p.length]] and len(r.ids) <= 2048
    for r in piece_checksums(sequences).collect():
        assert r.ids_crc32 == checksum(want[r.doc_id][r.start : r.start + r.length]) and r.doc_tokens == len(want[r.doc_id])
        by_doc[r.doc_id].append((r.start, r.length))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for pieces, size in [*((by_doc[i], len(ids)) for i, ids in want.items()), *((p, None) for p in by_sequence.values())]:
        end = 0
        for start, length in sorted(pieces):
            assert start == end
            end += length
        assert end == size if size else end <= 2048
    assert pack_documents(no_docs, definition).count() == 0


def test_plan_has_room_for_all_and_little_padding():
    histogram = {n: 1 + 50_000 // n for n in range(1, 2049)}
    runs = plan_packs(histogram, 2048)
    sequences = 1 + max(first + histogram[n] - 1 if n == 2048 else first for n, _, first, _ in runs)
    assert sum(n * c for n, c in histogram.items()) > 0.95 * 2048 * sequences


@pytest.mark.parametrize("histogram, packs", [({600: 1000}, 334), ({2048: 3, 1024: 5}, 6), ({1500: 2, 500: 7}, 4), ({1: 5000}, 3)])
def test_pieces_of_equal_length_share_sequences(histogram, packs):
    used, taken = defaultdict(list), 0
    for n, many in histogram.items():
        runs = sorted(r[1:] for r in plan_packs(histogram, 2048) if r[0] == n)
        for (rank, first, offset), stop in zip(runs, [*(r[0] for r in runs[1:]), many]):
            for i in range(stop - rank):
                used[first + i].append((offset, n))
                taken += 1
    assert taken == sum(histogram.values()) and len(used) == 1 + max(used) == packs
    for pieces in used.values():
        ends = [0, *(offset + n for offset, n in sorted(pieces))]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 2048
