"""Exact top-k inner products by reading sorted lists only in order.

Each block of vectors has one list per dimension, sorted by value. A query reads the lists
from the end that its weight favours. Every vector's score then has a lower bound (what was
read, and the worst value for the rest) and an upper bound (what was read, and the last
value read for the rest). Reading stops for a query when no outsider's upper bound reaches
the k-th lower bound; the few left get their final scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries in one task.
BLOCK_ROWS = 8192
BLOCK_QUERIES = 1024
_FIRST_DEPTH = 16


def block_top(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query, vector, score) of each query's ``k`` best vectors; ties go to smaller ids."""
    size = len(ids)
    order = np.argsort(-vectors, axis=0, kind="stable")
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.broadcast_to(np.arange(size)[:, None], order.shape), axis=0)
    lists = np.take_along_axis(vectors, order, axis=0)
    out, todo, depth = [], np.arange(len(queries)), min(size, max(k + 1, size // _FIRST_DEPTH))
    while len(todo):
        up, down = np.maximum(queries[todo], 0), np.minimum(queries[todo], 0)
        top, end = rank < depth, rank >= size - depth
        read = np.where(top, vectors, 0) @ up.T + np.where(end, vectors, 0) @ down.T
        lower = read + np.where(top, 0, lists[-1]) @ up.T + np.where(end, 0, lists[0]) @ down.T
        upper = read + np.where(top, 0, lists[depth - 1]) @ up.T + np.where(end, 0, lists[size - depth]) @ down.T
        own = ids[:, None] == query_ids[todo][None]
        lower[own] = upper[own] = -np.inf
        kth = np.partition(lower, size - k, axis=0)[size - k] if size > k else np.full(len(todo), -np.inf)
        open_ = (upper >= kth) & ~own
        done = (open_.sum(axis=0) <= 8 * k) | (depth == size)
        for column in np.flatnonzero(done):
            some = np.flatnonzero(open_[:, column])
            query = todo[column]
            score = (vectors[some] @ queries[query]).astype(np.int64)
            best = np.lexsort((ids[some], -score))[:k]
            out += [(int(query_ids[query]), int(ids[some[i]]), int(score[i])) for i in best]
        todo, depth = todo[~done], min(size, 2 * depth)
    return out


def top_products(rows: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` largest inner products over all rows but those with its own id.

    Both inputs have ``id`` (long) and ``vector`` (array<int>); rows whose vector is null or
    has null elements take no part, and vectors are compared within their dimension. Columns:
    ``query_id``, ``rank`` from 1, ``id``, ``score``. Queries meet all rows block by block.
    """
    usable = "id is not null and vector is not null and size(vector) > 0 and not exists(vector, x -> x is null)"
    rows, queries = rows.where(usable), queries.where(usable)
    row_blocks, query_blocks = rows.count() // BLOCK_ROWS + 1, queries.count() // BLOCK_QUERIES + 1

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        number = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own)
        return df.select("id", "vector", F.size("vector").alias("width"), number, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if own.num_rows and asked.num_rows:
            (ids, vectors), (query_ids, weights) = ((t["id"].to_numpy(), t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1).astype(float)) for t in (own, asked))
            for i in range(0, len(query_ids), 128):
                found += block_top(ids, vectors, query_ids[i : i + 128], weights[i : i + 128], k)
        return pa.table({n: pa.array([f[i] for f in found], pa.int64()) for i, n in enumerate(("query_id", "id", "score"))})

    keys = ["width", "r", "q"]
    best = dealt(rows, "r", row_blocks, "q", query_blocks).groupBy(*keys).cogroup(dealt(queries, "q", query_blocks, "r", row_blocks).groupBy(*keys))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.applyInArrow(search, "query_id long, id long, score long").withColumn("rank", F.row_number().over(order)).where(f"rank <= {k}").select("query_id", "rank", "id", "score")
