"""Link documents whose SimHash fingerprints differ in few bits, through vantage-point trees.

Equal fingerprints are one class from the start, so copies cost nothing further. A tree of
vantage points, fitted on a bounded sample, deals the classes to shards by Hamming
distance; a class is also looked up in every shard that its search radius reaches, which
the triangle inequality decides. Each shard searches its own tree and reports links that
connect what it found, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connect, min_labels
from .rolling import ranges
from .storage import saved

#: Fingerprints that the upper tree is fitted on, and classes a shard should hold.
SAMPLE = 20_000
SHARD_SIZE = 10_000
_LEAF = 48
_NO_ID = np.iinfo(np.int64).max


def shingle_hashes(text: str | None, size: int) -> list[int]:
    """XXH64 (seed 42) of each run of ``size`` words, A-Z in lower case; fewer words are one run."""
    words = (text or "").encode().lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(joined, 42)]
    stops = list(accumulate(len(w) + 1 for w in words))
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a : b - 1], 42) for a, b in zip([0, *stops], stops[size - 1 :])]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of hashes, the bits set in more than half of them (no hashes: 0)."""
    blocks = -(-counts // 255)
    doc = np.repeat(np.arange(len(counts)), blocks)
    if not len(doc):
        return np.zeros(len(counts), np.uint64)
    start = np.repeat(np.cumsum(counts) - counts, blocks) + ranges(np.zeros_like(blocks), blocks) * 255
    first = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
    out = np.zeros(len(counts), np.uint64)
    for shift in range(8):
        spread = (hashes >> np.uint64(shift)) & np.uint64(0x0101010101010101)
        sums = np.add.reduceat(spread, start).view(np.uint8).reshape(-1, 8)
        ones = np.add.reduceat(sums.astype(np.int64), first, axis=0) * 2 > counts[doc[first], None]
        out[doc[first]] |= (ones.astype(np.uint64) << (np.arange(8, dtype=np.uint64) * np.uint64(8) + np.uint64(shift))).sum(axis=1, dtype=np.uint64)
    return out


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and its 64-bit ``fingerprint`` as a long. Null and blank texts have 0."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
                hashes = [np.array(shingle_hashes(t.as_py(), shingle), np.uint64) for t in batch["text"]]
                bits = majority_bits(np.concatenate(hashes), np.array([len(h) for h in hashes]))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(compute, "doc_id long, fingerprint long")


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int16)


def _split(points: np.ndarray, vantage: np.uint64, reach: int) -> int:
    """A radius near the median with as few points as possible within reach of it."""
    counts = np.bincount(distance(points, vantage), minlength=65 + reach)
    sums = np.r_[0, np.cumsum(counts)]
    low, high = np.searchsorted(sums[1:], (len(points) * 0.3, len(points) * 0.7))
    radii = np.arange(low, max(low, high) + 1)
    near = sums[np.minimum(radii + reach + 1, len(sums) - 1)] - sums[np.maximum(radii - reach + 1, 0)]
    return int(radii[np.argmin(near)])


def fit_tree(sample: np.ndarray, depth: int, reach: int) -> list:
    """Nested [vantage, radius, inside, outside]; a leaf is an empty list."""
    if depth == 0 or len(sample) < 2:
        return []
    best = min(sample[:: max(1, len(sample) // 8)], key=lambda v: _overlap(sample, v, reach))
    radius = _split(sample, best, reach)
    inside = distance(sample, best) <= radius
    if inside.all() or not inside.any():
        return []
    return [int(best), radius, fit_tree(sample[inside], depth - 1, reach), fit_tree(sample[~inside], depth - 1, reach)]


def _overlap(points: np.ndarray, vantage: np.uint64, reach: int) -> int:
    away = distance(points, vantage) - _split(points, vantage, reach)
    return int(((away > -reach) & (away <= reach)).sum()) + abs(int((away <= 0).sum()) * 2 - len(points)) // 4


def route(tree: list, points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Point, leaf and whether the leaf is its home, for every leaf within reach of a point."""
    out, leaves = [], 0

    def visit(node: list, at: np.ndarray, home: np.ndarray) -> None:
        nonlocal leaves
        if not node:
            out.append((at, np.full(len(at), leaves), home))
            leaves += 1
            return
        vantage, radius, inside, outside = node
        away = distance(points[at], np.uint64(vantage))
        near, far = away <= radius + reach, away > radius - reach
        visit(inside, at[near], (home & (away <= radius))[near])
        visit(outside, at[far], (home & (away > radius))[far])

    visit(tree, np.arange(len(points)), np.ones(len(points), bool))
    return tuple(np.concatenate(x) for x in zip(*out))


def near_links(stored: np.ndarray, stored_id: np.ndarray, asked: np.ndarray, asked_id: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all stored and asked points within ``reach`` bits of each other."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    held = 0
    todo = [(np.arange(len(stored)), np.arange(len(asked)))]
    while todo:
        own, queries = todo.pop()
        if not len(own) or not len(queries):
            continue
        vantage = stored[own[0]]
        away = distance(stored[own], vantage)
        if len(own) > _LEAF and away.any():
            radius = min(_split(stored[own], vantage, reach), int(away.max()) - 1)
            far = distance(asked[queries], vantage)
            todo.append((own[away <= radius], queries[far <= radius + reach]))
            todo.append((own[away > radius], queries[far > radius - reach]))
            continue
        for i in range(0, len(queries), 1 << 14):
            some = queries[i : i + (1 << 14)]
            q, s = np.nonzero(distance(asked[some, None], stored[None, own]) <= reach)
            a, b = asked_id[some[q]], stored_id[own[s]]
            found.append((a[a != b], b[a != b]))
            held += len(found[-1][0])
        if held > 1 << 20:
            found = [connect(*map(np.concatenate, zip(*found)))]
            held = len(found[0][0])
    return connect(*map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64),) * 2


def near_duplicates(docs: DataFrame, shingle: int = 3, reach: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Fingerprints that differ in at most ``reach`` bits are linked; a component's id is the
    smallest document id in it. Texts without words have fingerprint 0. Rows that repeat an
    id keep a row each; a null id gets the id of its component, if another row is in it.
    """
    prints = saved(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    classes = saved(prints.groupBy("fingerprint").agg(F.coalesce(F.min("doc_id"), F.lit(_NO_ID)).alias("id")), "classes")
    total = classes.count()
    share = min(1.0, SAMPLE / max(1, total))
    chosen = classes.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    sample = np.sort(np.array([r[0] for r in chosen.select("fingerprint").collect()], np.int64)).view(np.uint64)
    tree = fit_tree(sample, max(0, int(total / SHARD_SIZE)).bit_length(), reach)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy().view(np.uint64)
            at, leaf, home = route(tree, points, reach)
            yield pa.RecordBatch.from_arrays([pa.array(leaf.astype(np.int32)), pa.array(home), batch["fingerprint"].take(pa.array(at)), batch["id"].take(pa.array(at))], ["shard", "home", "fingerprint", "id"])

    def search(shard: pa.Table) -> pa.Table:
        home = shard["home"].to_numpy()
        points, ids = shard["fingerprint"].to_numpy().view(np.uint64), shard["id"].to_numpy()
        a, b = near_links(points[home], ids[home], points, ids, reach)
        return pa.table({"a": a, "b": b})

    links = classes.mapInArrow(deal, "shard int, home boolean, fingerprint long, id long").groupBy("shard").applyInArrow(search, "a long, b long")
    labels = min_labels(saved(links, "links"))
    known = classes.join(labels, classes["id"] == labels["node"], "left").select(
        "fingerprint", F.nullif(F.coalesce("label", "id"), F.lit(_NO_ID)).alias("component_id")
    )
    return prints.join(known, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
