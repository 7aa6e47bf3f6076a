"""Align the tokens of two tokenizers over the same bytes.

Where a token of each ends at the same byte, both have read the same text: such ends cut the
tokens into groups. A stretch of a text, seen for itself, is a fragment: tokens before the
first common end (an open prefix), closed groups, and tokens after the last one (an open
suffix). Fragments join associatively, because a suffix and the following prefix simply make
up one group. So long texts are cut into byte ranges of a fixed size, wherever these fall,
which are encoded as tasks of their own and joined in a tree.

A token belongs to the range in which it ends. To see the same tokens as in the whole text, a
range is encoded from the last blank between letters or digits before it to the next one
after it: no token of either model spans the start of such a word.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .rolling import ranges, slices
from .storage import saved

#: Bytes of a range, and how many fragments one step of the tree joins.
RANGE_BYTES = 1 << 20
FAN = 16
#: Bytes of text encoded at once; each word among them is encoded once.
_BATCH = 2 << 20
_WORDS = 10_000
#: Texts handed to Python at once for encoding, and aligned texts for work on their tokens.
_TEXTS = 2000
_ROWS = 500
#: Aligned texts decoded at once from the files; each has thousands of numbers.
_DECODED = 64
#: White space that no model reads word by word.
_RUN = re.compile(r"\s (?:\s|\Z)|  ")
_WORD_START = re.compile(rb"(?<=[0-9A-Za-z]) (?=[0-9A-Za-z])")
_SIDES = "a_ids array<int>, b_ids array<int>, a_counts array<int>, b_counts array<int>"
_FRAGMENT = f"ok boolean, {_SIDES}"
_COUNTED = ("a_ids", "b_ids", "a_counts", "b_counts")


def _byte_values() -> dict[str, int]:
    """Bytes by the characters that byte-level models write for them: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@contextmanager
def _short_batches(spark: SparkSession, rows: int = _ROWS) -> Iterator[None]:
    """Jobs run inside read fewer rows from files, and hand fewer to Python, at once: aligned texts are four lists each."""
    sizes = {"spark.sql.execution.arrow.maxRecordsPerBatch": rows, "spark.sql.parquet.columnarReaderBatchSize": _DECODED}
    before = {name: spark.conf.get(name) for name in sizes}
    for name, size in sizes.items():
        spark.conf.set(name, str(size))
    try:
        yield
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)


class TokenPair:
    """A byte-level ``tokenizers`` model and a ``sentencepiece`` model, and the bytes of their tokens.

    The first one reads a text after a space; the second one adds that space itself.
    """

    def __init__(self, definition: str, pieces: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True
        values = _byte_values()
        entries = {i: bytes(values[c] for c in t) if all(c in values for c in t) else t.encode() for t, i in self.a.get_vocab().items()}
        self.a_bytes = np.array([entries.get(i, b"") for i in range(max(entries) + 1)], object)
        count = self.b.get_piece_size()
        words = [self.b.id_to_piece(i) for i in range(count)]
        self.b_bytes = np.array([bytes([int(w[3:-1], 16)]) if self.b.is_byte(i) else w.replace("▁", " ").encode() for i, w in enumerate(words)], object)
        self.space = self.b.piece_to_id("▁")
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side], np.int64) for side in (self.a_bytes, self.b_bytes))

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Both models' ids of each text."""
        a = self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)
        for own, other in zip(a, self.b.encode(texts, num_threads=1)):
            yield np.array(own.ids, np.int64), np.array(other, np.int64)

    def _words(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """Both models' ids of all words, how many each has, the words' bytes, and which are not spelled out."""
        data = [b" " + w.encode() for w in words]
        own = [e.ids for e in self.a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)]
        sides = (own, [ids or [self.space] for ids in self.b.encode(words, num_threads=1)])
        bad = np.zeros(len(words), bool)
        for spelled, side in zip((self.a_bytes, self.b_bytes), sides):
            if b"".join(spelled[np.fromiter(chain.from_iterable(side), np.int32)]) != b"".join(data):
                bad |= [b"".join(spelled[ids]) != d for ids, d in zip(side, data)]
        if bad.any():
            data, *sides = ([x[:0] if wrong else x for wrong, x in zip(bad, part)] for part in (data, *sides))
        ids = [np.fromiter(chain.from_iterable(side), np.int32) for side in sides]
        sizes = [np.fromiter(map(len, part), np.int64, len(words)) for part in (*sides, data)]
        return (*ids, *sizes, bad)

    def by_word(self, texts: list[str]) -> list[tuple]:
        """Whole texts as fragments, joined from those of their words, each with the space before it.

        The tokens of all different words are aligned in one go, as if they made up a text.
        """
        split = pc.split_pattern(pa.array(texts, pa.string()), " ")
        coded, bounds = split.values.dictionary_encode(), split.offsets.to_numpy()
        words, at = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        parts = [self._words(words[i : i + _WORDS]) for i in range(0, len(words), _WORDS)]
        a, b, a_sizes, b_sizes, lengths, bad = (np.concatenate(x) for x in zip(*parts))
        stops, ends = np.cumsum(lengths), [np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])]
        common = np.intersect1d(*ends, assume_unique=True)
        counts = [np.diff(np.searchsorted(e, common, side="right"), prepend=0) for e in ends]
        groups = np.diff(np.searchsorted(common, stops, side="right"), prepend=0)
        rows = []
        for values, size in zip((a, b, *counts), (a_sizes, b_sizes, groups, groups)):
            own, start = size[at], np.cumsum(size) - size
            rows.append(np.split(values[ranges(start[at], own)], np.r_[0, np.cumsum(own)][bounds[1:-1]]))
        wrong = np.r_[0, np.cumsum(bad[at])][bounds]
        return [_BROKEN if w else (True, x, y, np.r_[c, 0], np.r_[d, 0]) for w, x, y, c, d in zip(np.diff(wrong), *rows)]

    def fragment(self, a: np.ndarray, b: np.ndarray, text: bytes, start: int, stop: int) -> tuple:
        """The fragment of ``text`` between two of its bytes; both models' tokens must spell the text."""
        if b"".join(self.a_bytes[a]) != text or b"".join(self.b_bytes[b]) != text:
            return _BROKEN
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        if start > 0 or stop < len(text):
            (a, a_ends), (b, b_ends) = ((ids[own], ends[own]) for ids, ends in ((a, a_ends), (b, b_ends)) for own in [(ends > start) & (ends <= stop)])
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        sides = (np.diff(np.r_[0, np.searchsorted(ends, common, side="right"), len(ends)]) for ends in (a_ends, b_ends))
        return (True, a, b, *sides)


#: A stretch that the tokens of one model do not spell out.
_BROKEN = (False, *(np.zeros(n, np.int64) for n in (0, 0, 1, 1)))


def join_fragments(left: tuple, right: tuple) -> tuple:
    """One fragment of two adjacent ones.

    A fragment has the ids of both models and, for each, how many are in the open prefix, in
    every closed group and in the open suffix. Without a common end there is a single count
    for both: all tokens are open to either side.
    """
    if not (left[0] and right[0]):
        return _BROKEN
    ids = [np.r_[left[i], right[i]] for i in (1, 2)]
    return (True, *ids, *(np.r_[left[i][:-1], left[i][-1] + right[i][0], right[i][1:]] for i in (3, 4)))


@lru_cache(maxsize=1)
def _pair(definition: str, pieces: bytes) -> TokenPair:
    return TokenPair(definition, pieces)


def _windows(text: bytes, size: int) -> Iterator[tuple[bytes, int, int]]:
    """Byte ranges of a text as (what to encode, first byte, last byte), with whole words around them."""
    for start in range(0, len(text), size):
        stop = min(start + size, len(text))
        begin, reach = 0, 64
        while start and reach < 2 * start:  # look for the nearest start of a word, ever further back
            found = [m.start() for m in _WORD_START.finditer(text, max(start - reach, 0), start + 2)]
            if found:
                begin = found[-1]
                break
            reach *= 4
        after = _WORD_START.search(text, stop) if stop < len(text) else None
        yield text[begin : after.start() if after else len(text)], start - begin, stop - begin


def _table(rows: list[tuple], **columns) -> pa.RecordBatch:
    """Fragments as a batch, after the columns given."""
    lists = []
    for at in range(1, 5):
        sizes = [len(r[at]) for r in rows]
        values = np.concatenate([r[at] for r in rows]) if rows else np.empty(0)
        lists.append(pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(values, pa.int32())))
    names = [*columns, *(f.split()[0] for f in _FRAGMENT.split(", "))]
    return pa.RecordBatch.from_arrays([*columns.values(), pa.array([r[0] for r in rows], pa.bool_()), *lists], names)


def _fragments(batch: pa.RecordBatch) -> Iterator[tuple]:
    sides = [(c.offsets.to_numpy(), c.values.to_numpy()) for c in (batch[n] for n in _COUNTED)]
    known = batch["ok"].to_pylist() if "ok" in batch.schema.names else [True] * batch.num_rows
    for i, ok in enumerate(known):
        yield (ok, *(values[at[i] : at[i + 1]] for at, values in sides))


def align_tokens(docs: DataFrame, definition: str, pieces: bytes, text_col: str = "text", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per document: its other columns as ``row``, both models' ids and their groups; stored.

    ``a_counts`` and ``b_counts`` say how many ids each group has. Texts that are null or
    empty, or that the tokens of one model do not spell out after a space, have no ids and no
    groups. Repeated rows are aligned each for itself.
    """
    spark = docs.sparkSession
    models = spark.sparkContext.broadcast((definition, pieces))
    text = F.coalesce(F.col(text_col), F.lit(""))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows with a whole ``text``, or a window of one with its first and last byte."""
        pair = _pair(*models.value)
        for batch in batches:
            for first, last in slices(pc.binary_length(batch["text"]).to_numpy(), _BATCH):
                part = batch.slice(first, last - first)
                texts = part["text"].to_pylist()
                starts, stops = (part[c].to_pylist() for c in ("start", "stop"))
                plain = [i for i, t in enumerate(texts) if t and stops[i] is None and not _RUN.search(" " + t)]
                done = dict(zip(plain, pair.by_word([texts[i] for i in plain]))) if plain else {}
                others = [i for i, t in enumerate(texts) if t and i not in done]
                for i, (a, b) in zip(others, pair.encode([texts[i] for i in others])):
                    whole = b" " + texts[i].encode()
                    done[i] = pair.fragment(a, b, whole, starts[i] or 0, stops[i] or len(whole))
                rows = [done.get(i, _BROKEN) for i in range(len(texts))]
                yield _table(rows, **{n: part[n] for n in part.schema.names if n not in ("text", "start", "stop")})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Byte ranges of long texts, without the space that both models put before a text."""
        for batch in batches:
            for at, own in zip(batch["at"].to_pylist(), batch["text"].to_pylist()):
                for place, (window, start, stop) in enumerate(_windows(b" " + own.encode(), range_bytes)):
                    yield pa.RecordBatch.from_pylist([{"at": at, "place": place, "text": window[1:].decode(), "start": start, "stop": stop}])

    def joined(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by("place")
        batch = group.to_batches()[0]
        out = _table([reduce(join_fragments, _fragments(batch))], at=batch["at"][:1], place=pa.array([batch["place"][0].as_py() // FAN], pa.int64()))
        return pa.Table.from_batches([out])

    everything = docs.select(F.monotonically_increasing_id().alias("at"), F.struct(*others).alias("row"), text.alias("text"))
    is_long = F.octet_length("text") > range_bytes
    none = F.lit(None).cast("long")
    row = everything.schema["row"].dataType.simpleString()
    short = everything.where(~is_long).select("row", "text", none.alias("start"), none.alias("stop")).mapInArrow(lambda batches: _closed(encode(batches)), f"row {row}, {_SIDES}")
    long = saved(everything.where(is_long), "long-texts")
    keyed = f"at long, place long, {_FRAGMENT}"
    windows = long.select("at", "text").mapInArrow(cut, "at long, place long, text string, start long, stop long")
    level = saved(windows.repartition("at", "place").mapInArrow(encode, keyed), "fragments")
    while (last := level.agg(F.max("place")).first()[0]) is not None and last > 0:
        level = saved(level.groupBy("at", F.floor(F.col("place") / FAN)).applyInArrow(joined, keyed), "fragments")
    joined_texts = long.select("at", "row").join(level, "at").drop("at", "place").mapInArrow(_closed, f"row {row}, {_SIDES}")
    with _short_batches(spark, _TEXTS):
        return saved(short.unionByName(joined_texts), "alignment")


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, of which fewer are worked on at once."""
    return (batch.slice(i, _ROWS) for batch in batches for i in range(0, batch.num_rows, _ROWS))


def _closed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole texts: the prefix is their first group, and nothing is left open at the end."""
    for batch in _few(batches):
        rows = [(ok, a, b, x[:-1], y[:-1]) for ok, a, b, x, y in _fragments(batch)]
        yield _table(rows, row=batch["row"]).select(["row", *_COUNTED])


def _links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ids that end together, as one number each, and where each row's begin."""
    a, b, a_counts, b_counts = (batch[c].flatten().to_numpy() for c in _COUNTED)
    last_a, last_b = (ids[np.cumsum(counts) - 1].astype(np.int64) for ids, counts in ((a, a_counts), (b, b_counts)))
    return (last_a << 32) | last_b, np.r_[0, np.cumsum(batch["a_counts"].value_lengths().to_numpy())]


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids ends together in the whole corpus.

    Of two tokens that end together one spells the end of the other, so there are at most as
    many pairs as both vocabularies have bytes, however large the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _pair.cache_clear()  # the models are not needed any more
        keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in _few(batches):
            new, found = np.unique(_links(batch)[0], return_counts=True)
            keys, place = np.unique(np.r_[keys, new], return_inverse=True)
            counts = np.bincount(place, np.r_[counts, found], len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["pair", "count"])

    pairs = aligned.select(*_COUNTED).mapInArrow(count, "pair long, count long")
    summed = pairs.groupBy("pair").agg(F.sum("count").alias("count"))
    return summed.select(F.shiftright("pair", 32).cast("int").alias("a_id"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b_id"), "count")


def alignment_digests(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Per document: tokens, groups and links, how common its links are, and a digest of its groups."""
    with _short_batches(aligned.sparkSession):
        own = counts.select((F.shiftleft(F.col("a_id").cast("long"), 32) + F.col("b_id")).alias("pair"), "count").orderBy("pair").toPandas()
    shared = aligned.sparkSession.sparkContext.broadcast((own["pair"].to_numpy(np.int64), own["count"].to_numpy(np.int64)))
    columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    kind = aligned.schema["row"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, common = shared.value
        highest = np.zeros(int((pairs & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
        np.maximum.at(highest, pairs & 0xFFFFFFFF, common)
        for batch in _few(batches):
            links, bounds = _links(batch)
            count = common[np.searchsorted(pairs, links)]
            best = count == highest[links & 0xFFFFFFFF]
            groups = np.diff(bounds)
            sums = [np.diff(np.r_[0, np.cumsum(x)][bounds]) for x in (best, count)]
            numbers = [batch[c].value_lengths().to_numpy() for c in ("a_ids", "b_ids")] + [groups, groups, *sums]
            texts = [hashlib.sha256(_spelled(*row[1:])).hexdigest() if n else "" for row, n in zip(_fragments(batch), groups)]
            yield pa.RecordBatch.from_arrays([batch["row"], *(pa.array(n, pa.int64()) for n in numbers), pa.array(texts, pa.string())], ["row", *columns, "groups_sha256"])

    with _short_batches(aligned.sparkSession):
        return saved(aligned.mapInArrow(digest, f"row {kind}, {', '.join(f'{c} long' for c in columns)}, groups_sha256 string"), "alignment")


@lru_cache(maxsize=1)
def _decimals(count: int) -> np.ndarray:
    """Each number below ``count`` before a comma, a bar and a semicolon."""
    return np.array([f"{i}{mark}".encode() for i in range(count) for mark in ",|;"], object)


def _spelled(a: np.ndarray, b: np.ndarray, a_counts: np.ndarray, b_counts: np.ndarray) -> bytes:
    """Groups as ``a1,a2|b1;a3|b2,b3``."""
    out = np.empty(len(a) + len(b), np.int64)
    starts = np.cumsum(a_counts + b_counts) - a_counts - b_counts
    for ids, counts, first, mark in ((a, a_counts, starts, 1), (b, b_counts, starts + a_counts, 2)):
        codes = ids.astype(np.int64) * 3
        codes[np.cumsum(counts) - 1] += mark
        out[ranges(first, counts)] = codes
    size = 1 << max(int(out.max(initial=0) // 3).bit_length(), 16)
    return b"".join(_decimals(size)[out])[:-1]
