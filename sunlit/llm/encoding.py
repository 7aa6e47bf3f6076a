"""Token ids of whole texts; each distinct word is encoded once per worker."""

from __future__ import annotations

import json
import os
import re
import string
import unicodedata
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .rolling import ranges

#: Words that a worker keeps, and ids for each; beyond either it drops words that only one batch had.
CACHED_WORDS = 1_500_000
IDS_A_WORD = 20
#: What follows a letter and is neither letter, digit nor white space is a piece of its own.
_MARKS = string.punctuation
_UNITS = re.compile(r" ?\S+|\s+(?!\S)|\s+")
#: White space and controls that regular expression engines class differently.
_UNUSUAL = re.compile(r"[^\S \t\n]|[\x00-\x08\x0e-\x1f\x7f-\x9f]")
#: The same for a search in whole texts; returns are white space to all engines.
_UNUSUAL_IN_TEXT = r"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f-\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: A word after a space, of Latin or Cyrillic letters.
_SPACED = re.compile(r" [A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f\u0400-\u0481]+").fullmatch
#: Words that the model gets as one text.
_JOINT = 64
_OTHER, _SPACE, _BREAK, _LETTER, _DIGIT, _MARK, _QUOTE = range(7)


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """The class of each byte, and the pairs of classes between which a byte-level model always cuts."""
    kinds = np.full(256, _OTHER, np.uint8)
    for kind, characters in ((_SPACE, " "), (_BREAK, "\t\n\r"), (_LETTER, string.ascii_letters), (_DIGIT, string.digits), (_MARK, _MARKS), (_QUOTE, "'")):
        kinds[list(characters.encode())] = kind
    cuts = np.zeros((8, 8), bool)
    cuts[[_OTHER, _LETTER, _DIGIT, _MARK, _QUOTE], _SPACE : _BREAK + 1] = True
    cuts[_BREAK, [_OTHER, _LETTER, _DIGIT, _MARK, _QUOTE]] = True
    cuts[_LETTER, [_DIGIT, _MARK, _QUOTE]] = cuts[_DIGIT, [_LETTER, _MARK, _QUOTE]] = cuts[_MARK, [_LETTER, _DIGIT]] = True
    return kinds, cuts.ravel()


_KINDS, _CUTS = _byte_tables()


def byte_characters() -> list[str]:
    """The character that byte-level models write for each byte: printable ones stand for themselves."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def byte_level_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Parts of texts that byte-level models read each for itself, and where each text's begin, and the end.

    Such models part letters, digits, marks and white space, and put one space before what
    follows it. Not every such place is cut, but no other. A quote may belong to the letters
    after it. Texts hold no unusual white space.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    if offsets[0] == offsets[-1]:
        return pa.array([], pa.string()), np.zeros(len(texts) + 1, np.int64)
    held = texts.buffers()[2].slice(int(offsets[0]), int(offsets[-1] - offsets[0]))
    data, edges = np.frombuffer(held, np.uint8), offsets - offsets[0]
    kinds = _KINDS[data]
    pairs = kinds[:-1] * np.uint8(8) + kinds[1:]
    first = np.zeros(len(data) + 1, bool)
    first[1:-1] = _CUTS[pairs]
    # Marks after an accented Latin or a Cyrillic letter, which has two bytes.
    at = np.flatnonzero((pairs == _MARK) | (pairs == _QUOTE)) + 1
    lead, last = data[np.maximum(at - 2, 0)], data[at - 1]
    first[at] = (lead >= 0xC3) & (lead <= 0xC9) & ~((lead == 0xC3) & ((last == 0x97) | (last == 0xB7))) | (lead == 0xD0) | (lead == 0xD1)
    # Of several blanks before a word, the last one is apart.
    blank = (kinds == _SPACE) | (kinds == _BREAK)
    at = np.flatnonzero(blank[:-1] & blank[1:]) + 1
    ends = np.zeros(len(data) + 1, bool)
    ends[edges] = True
    first[at] = ~np.r_[blank, True][at + 1] & ~ends[at + 1]
    first |= ends
    starts = np.flatnonzero(first).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), held)
    return pieces, np.searchsorted(starts, edges)


def _ends_in_letter(text: str) -> bool:
    """Also once a model has lower-cased and composed it."""
    return unicodedata.normalize("NFC", text[-1:].lower()).isalpha()


def _pieces(word: str) -> list[str]:
    """Parts of a word that are encoded each for itself, whatever stands beside them."""
    out = []
    for unit in _UNITS.findall(word):
        core = unit.rstrip(_MARKS)
        out += [core, unit[len(core) :]] if core != unit and _ends_in_letter(core) else [unit]
    return out


class WordEncoder:
    """A ``tokenizers`` BPE model whose tokens never span the start of a word.

    Byte-level models attach one space to the word after it; models with word ends drop
    white space. In both, the ids of a text are those of its words in turn. ``words`` has
    the numbers of all words and pieces met.
    """

    def __init__(self, definition: str, cached_words: int = CACHED_WORDS):
        self.most = cached_words
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.model = Tokenizer.from_str(definition)
        settings = json.loads(definition)
        #: Texts with one of these are encoded as a whole.
        self.added = [t["content"] for t in settings["added_tokens"]]
        self.suffix = settings["model"].get("end_of_word_suffix") or ""
        vocabulary = settings["model"]["vocab"]
        self.edge = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, number in vocabulary.items():
            self.edge[number] = token.endswith(self.suffix) if self.suffix else token.startswith("Ġ")
        #: The same merges over words that are split and written in the model's characters already.
        self.merges = None
        if not self.suffix and not settings["normalizer"]:
            self.merges = Tokenizer(self.model.model)
            self.merges.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
            self.characters = dict(enumerate(byte_characters())) | {32: " Ġ"}
        self.words: dict[str, int] = {}
        self._clear()

    def _clear(self) -> None:
        """Room for ids; ``batches`` counts in how many a word was found."""
        self.pool, self.start, self.size, self.batches = np.empty(1 << 16, np.uint32), *(np.zeros(1 << 14, np.int64) for _ in range(3))
        self.used = self.count = 0

    def _forget(self) -> None:
        """Keep what several batches had, unless that is most of it."""
        kept = np.flatnonzero(self.batches[: self.count] > 1)
        if 2 * len(kept) > self.most or 2 * self.size[kept].sum() > self.most * IDS_A_WORD:
            kept = kept[:0]
        place = np.full(self.count, -1)
        place[kept] = np.arange(len(kept))
        ids, sizes = self._ids(kept), self.size[kept]
        self._clear()
        place[kept] += self._add(ids, sizes)
        self.words = {w: int(place[n]) for w, n in self.words.items() if place[n] >= 0}

    def _add(self, ids: np.ndarray, sizes: np.ndarray) -> int:
        """Keep the ids of further words; returns the first one's number."""
        while self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.empty_like(self.pool)])
        while self.count + len(sizes) > len(self.start):
            self.start, self.size, self.batches = (np.concatenate([x, np.zeros_like(x)]) for x in (self.start, self.size, self.batches))
        self.pool[self.used : self.used + len(ids)] = ids
        first, self.count = self.count, self.count + len(sizes)
        self.start[first : self.count] = self.used + np.cumsum(sizes) - sizes
        self.size[first : self.count] = sizes
        self.used += len(ids)
        return first

    def _ids(self, numbers: np.ndarray) -> np.ndarray:
        return self.pool[ranges(self.start[numbers], self.size[numbers])]

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.model.encode_batch_fast(texts, add_special_tokens=False)]

    def _joint(self, words: list[str]) -> list[str]:
        """Few texts that hold all of the words."""
        texts = [(" " if self.suffix else "").join(words[i : i + _JOINT]) for i in range(0, len(words), _JOINT)]
        return texts if self.suffix else [t.encode().decode("latin-1").translate(self.characters) for t in texts]

    def _encode_pieces(self, pieces: Iterable[str]) -> None:
        """Encode the new ones; many at a time where the tokens at their edges tell them apart."""
        new = [p for p in dict.fromkeys(pieces) if p not in self.words]
        joint = [p for p in new if p.isalpha()] if self.suffix else list(filter(_SPACED, new)) if self.merges else []
        for i in range(0, len(joint), 4096):
            some = joint[i : i + 4096]
            encoded = (self.model if self.suffix else self.merges).encode_batch_fast(self._joint(some), add_special_tokens=False)
            ids = np.fromiter(chain.from_iterable(e.ids for e in encoded), np.int64)
            edges = np.flatnonzero(self.edge[ids])
            if len(edges) == len(some):
                first = self._add(ids, np.diff(np.r_[0, edges + 1] if self.suffix else np.r_[edges, len(ids)]))
                self.words.update(zip(some, range(first, first + len(some))))
        if single := [p for p in new if p not in self.words]:
            encoded = self._encode(single)
            first = self._add(np.fromiter(chain.from_iterable(encoded), np.int64), np.array([len(e) for e in encoded], np.int64))
            self.words.update(zip(single, range(first, first + len(single))))

    def _learn(self, words: list[str]) -> None:
        """Encode new words, those of several pieces from the ids of these."""
        heads, tails, several = [], [], []
        for word in words:
            if word.isalpha() or len(pieces := _pieces(word) if not _UNUSUAL.search(word) else [word]) < 2:
                heads.append(word)
            else:
                heads.append(pieces[0])
                tails += pieces[1:]
                several.append((word, pieces))
        self._encode_pieces(heads)
        self._encode_pieces(tails)
        if several:
            numbers = np.array([self.words[p] for _, own in several for p in own])
            counts = np.array([len(p) for _, p in several])
            sizes = np.add.reduceat(self.size[numbers], np.cumsum(counts) - counts)
            first = self._add(self._ids(numbers), sizes)
            self.words.update(zip((w for w, _ in several), range(first, first + len(several))))

    def _numbers(self, words: pa.Array) -> np.ndarray:
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = list(map(self.words.get, distinct))
        if None in known:
            (self._learn if self.suffix else self._encode_pieces)([w for w, n in zip(distinct, known) if n is None])
            known = map(self.words.__getitem__, distinct)
        numbers = np.fromiter(known, np.int64, len(distinct))
        self.batches[numbers] += 1
        return numbers[coded.indices.to_numpy()]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in turn, and how many each text has. Null is empty."""
        if len(self.words) > self.most or self.used > self.most * IDS_A_WORD:
            self._forget()
        texts = texts.fill_null("")
        whole = pa.array(np.zeros(len(texts), bool))
        for token in self.added:
            whole = pc.or_(whole, pc.match_substring(texts, token, ignore_case=True))
        if not self.suffix:
            whole = pc.or_(whole, pc.match_substring_regex(texts, _UNUSUAL_IN_TEXT))
        # A text that is encoded as a whole counts as one word.
        plain = pc.if_else(whole, "\0", texts)
        if self.suffix:
            split = pc.split_pattern(pc.replace_substring(plain, "\n", " "), " ")
            words, bounds = split.values, split.offsets.to_numpy().astype(np.int64)
        else:
            words, bounds = byte_level_pieces(plain)
        at = self._numbers(words)
        for row in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            ids = np.array(self._encode([texts[row].as_py()])[0], np.int64)
            at[bounds[row]] = self._add(ids, np.array([len(ids)]))
        sums = np.r_[0, np.cumsum(self.size[at])]
        return self._ids(at), np.diff(sums[bounds])


@lru_cache(maxsize=2)
def encoder(definition: str, cached_words: int) -> WordEncoder:
    """The worker's encoder for a tokenizer's definition (the text of its JSON file)."""
    return WordEncoder(definition, cached_words)


def documents_with_end(definition: str, texts: pa.Array, end_id: int, cached_words: int = CACHED_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each followed by ``end_id``, as unsigned 32-bit; where each text's begin, and the end."""
    ids, counts = encoder(definition, cached_words).encode(texts)
    stops = np.cumsum(counts + 1)
    out = np.full(len(ids) + len(counts), end_id, "<u4")
    out[ranges(stops - counts - 1, counts)] = ids
    return out, np.r_[0, stops]
