"""Tell a text's language word by word, falling back to shorter and shorter character n-grams."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
#: Texts the model is fitted on (about), with all of their words.
TRAIN_TEXTS = 20_000
LONGEST_GRAM = 4
#: Bytes a worker keeps for the text pieces it has met (about); beyond it starts anew.
_CACHED = 64 << 20
#: Bytes that a piece takes in a dictionary, besides its numbers.
_PIECE = 160
#: Texts that are scored at once.
_TEXTS = 500


def _sums(table: np.ndarray, columns: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """For each row of ``table``, its values at ``columns`` summed by group."""
    return np.array([np.bincount(group, row[columns], groups) for row in table]).reshape(len(table), groups)


class LanguageModel:
    """Log frequencies of words and character n-grams: a row of ``logs`` for each language."""

    def __init__(self, counts: dict[str, dict[str, int]]):
        self.languages = sorted(counts)
        tables: list[dict[str, np.ndarray]] = [defaultdict(lambda: np.zeros(len(self.languages))) for _ in range(LONGEST_GRAM + 1)]
        for column, language in enumerate(self.languages):
            for word, count in counts[language].items():
                tables[0][word][column] += count
                for size in range(1, LONGEST_GRAM + 1):
                    for gram in self.grams(word, size):
                        tables[size][gram][column] += count
        # Column 0 is for words of which nothing is known.
        blocks, at, self.places = [np.zeros((1, len(self.languages)))], 1, []
        for table in tables:
            self.places.append(dict(zip(table, range(at, at + len(table)))))
            if table:
                matrix = np.array(list(table.values())) + 0.5
                blocks.append(np.log(matrix / matrix.sum(axis=0)))
                at += len(table)
        self.logs = np.ascontiguousarray(np.concatenate(blocks).T)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pieces = np.empty((len(self.languages), 0))
        self.letters = np.empty(0, bool)

    @staticmethod
    def grams(word: str, size: int) -> list[str]:
        padded = f" {word} " if size > 1 else word
        return [padded[i : i + size] for i in range(len(padded) - size + 1)]

    def word(self, word: str) -> list[int]:
        """Columns whose mean scores a word: its own, or for an unseen one its longest known n-grams."""
        if (found := self.places[0].get(word)) is not None:
            return [found]
        for size in range(LONGEST_GRAM, 0, -1):
            places = self.places[size]
            if known := [places[g] for g in self.grams(word, size) if g in places]:
                return known
        return [0]

    def _learn(self, pieces: list[str]) -> None:
        """Score new pieces of text, each the sum of its words."""
        columns, sizes, owner, letters = [], [], [], np.zeros(len(pieces), bool)
        for number, piece in enumerate(pieces):
            for word in _LETTERS.findall(piece.lower()):
                found = self.word(word)
                columns += found
                sizes.append(len(found))
                owner.append(number)
                letters[number] |= word.isalpha() or any(map(str.isalpha, word))
        size = np.array(sizes, np.int64)
        words = _sums(self.logs, np.array(columns, np.int64), np.repeat(np.arange(len(size)), size), len(size)) / size
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.pieces = np.concatenate([self.pieces, _sums(words, np.arange(len(size)), np.array(owner, np.int64), len(pieces))], axis=1)
        self.letters = np.concatenate([self.letters, letters])

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its share of the likelihood."""
        if not self.languages or not len(texts):
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        if len(self.known) * (_PIECE + self.pieces.itemsize * len(self.languages)) > _CACHED:
            self._forget()
        split = pc.split_pattern(texts.fill_null(""), " ")
        coded = split.values.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := [p for p in distinct if p not in self.known]:
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        text = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
        logs = _sums(self.pieces, at, text, len(texts))
        share = np.exp(logs - logs.max(axis=0))
        some = np.bincount(text, self.letters[at], len(texts)) > 0
        best = share.argmax(axis=0)
        return [self.languages[i] if known else UNKNOWN for i, known in zip(best, some)], np.where(some, share.max(axis=0) / share.sum(axis=0), 0.0)


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on about ``TRAIN_TEXTS`` of the labelled texts, chosen by a hash of their id."""
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    parts = 1 << 20
    share = min(parts, int(parts * TRAIN_TEXTS / max(1, labelled.count())) + 1)
    chosen = labelled.where(F.pmod(F.xxhash64("id"), F.lit(parts)) < share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                found[lang].update(_LETTERS.findall(text.lower()))
        rows = [(lang, w, n) for lang, words in found.items() for w, n in words.items()]
        for i in range(0, len(rows), 50_000):
            yield pa.RecordBatch.from_arrays([pa.array(list(c)) for c in zip(*rows[i : i + 50_000])], ["lang", "word", "n"])

    words = chosen.select("text", "lang").mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counts: dict[str, dict[str, int]] = defaultdict(dict)
    for row in words.toLocalIterator():
        counts[row["lang"]][row["word"]] = row["n"]
    return LanguageModel(counts)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All columns in a struct ``row``, with ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    Null texts and texts without a letter are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, _TEXTS) for i in range(0, whole.num_rows, _TEXTS)):
                found, score = shared.value.predict(batch["text"])
                yield pa.RecordBatch.from_arrays([batch["row"], pa.array(found, pa.string()), pa.array(score)], ["row", "lang_pred", "score"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))
    return rows.mapInArrow(predict, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")


def crc_part(id_col: str, parts: int) -> Column:
    """A stable part number of each id: the crc32 of its text modulo ``parts``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts
