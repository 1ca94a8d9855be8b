"""Exact top-k search by inner product, reading sorted lists.

Every vector component is a list of all vectors, sorted by that component; a
query reads it from the end that raises its score.  After reading to some
depth, a component is either known or no better than the last one read, which
bounds every vector's score from above.  The vectors with the best bounds are
read to the end first.  Their k-th score bounds the answer from below, and
whoever cannot reach it is out.  If many remain, all lists are read further.
The scores of the rest are then resolved in whole numbers.

Queries and vectors are dealt into blocks, and each pair of blocks is a group
of its own, so work and memory of a task stay the same at any size.

Defined results: vectors that are null or hold a null, NaN or infinite
component take no part.  Missing components of shorter vectors count as 0.
Equal scores go to the smaller id.  Rows that share the query's id are not its
results; other repeated rows each count.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windowstats.plans.tables import table

K = 20
VECTORS = 8192
QUERIES = 4096
#: Parts of each list read before the bounds are looked at.
DEPTHS = (0.5, 0.75, 1.0)


def _matrix(block: pa.Table, scale: float, width: int) -> np.ndarray:
    lists = block.column("vector").combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(sizes), width))
    matrix[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * matrix)


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of matching rows, exact; those beyond 64 bits become the nearest long."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if largest < 2**62:
        return np.einsum("ij,ij->i", queries.astype(np.int64), vectors.astype(np.int64))
    whole = [sum(int(a) * int(b) for a, b in zip(q, v)) for q, v in zip(queries, vectors)]
    return np.array([max(-(2**63), min(2**63 - 1, s)) for s in whole], np.int64)


def _best(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's k best, ties to the smaller id."""
    order = np.lexsort((ids, -score.astype(object) if (score == -(2**63)).any() else -score, query))
    starts = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - starts < k]


def search_block(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best vectors of a block: query rows, vector rows, scores."""
    exact = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1] < 2**22
    kind = np.float32 if exact else np.float64
    slack = 0 if exact else 1e-9
    rising, falling = np.maximum(queries, 0).astype(kind), np.minimum(queries, 0).astype(kind)
    lists = np.sort(vectors, axis=0)
    rows, columns, n = [], [], len(vectors)
    waiting = np.arange(len(queries))
    for depth in DEPTHS:
        read = min(n - 1, int(depth * n))
        known = np.maximum(vectors, lists[n - 1 - read]), np.minimum(vectors, lists[read])
        bounds = rising[waiting] @ known[0].astype(kind).T
        bounds += falling[waiting] @ known[1].astype(kind).T
        bounds[query_ids[waiting][:, None] == ids[None, :]] = -np.inf
        first = np.argpartition(-bounds, min(k, n) - 1, axis=1)[:, : min(k, n)]
        at = np.repeat(waiting, first.shape[1])
        sure = _scores(queries[at], vectors[first.ravel()]).reshape(first.shape).astype(float)
        sure[np.isneginf(np.take_along_axis(bounds, first, 1))] = -np.inf
        least = sure.min(axis=1)
        able = bounds + slack * np.abs(bounds) >= (least - slack * np.abs(least))[:, None] if slack else bounds >= least[:, None]
        able &= ~np.isneginf(bounds)
        done = (able.sum(axis=1) <= max(10 * k, n // 50)) | (depth == DEPTHS[-1])
        query, vector = np.nonzero(able & done[:, None])
        rows.append(waiting[query])
        columns.append(vector)
        waiting = waiting[~done]
        if not len(waiting):
            break
    row, column = np.concatenate(rows), np.concatenate(columns)
    score = np.concatenate([_scores(queries[row[i : i + 65536]], vectors[column[i : i + 65536]]) for i in range(0, max(1, len(row)), 65536)])
    best = _best(row, score, ids[column], k)
    return row[best], column[best], score[best]


def _search(k: int, scale: float, queries: pa.Table, vectors: pa.Table) -> pa.Table:
    found = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(vectors):
        width = max(b.column("vector").combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max() for b in (queries, vectors))
        ask, have = _matrix(queries, scale, int(width)), _matrix(vectors, scale, int(width))
        ask_ids, have_ids = queries.column("vec_id").to_numpy(), vectors.column("vec_id").to_numpy()
        parts = []
        for start in range(0, len(ask), 512):
            row, column, score = search_block(ask[start : start + 512], ask_ids[start : start + 512], have, have_ids, k)
            parts.append((ask_ids[start + row], have_ids[column], score))
        found = dict(zip(found, map(np.concatenate, zip(*parts))))
    return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})


def top_k(
    vectors: DataFrame, is_query: Column, k: int = K, scale: float = 64.0, id_col: str = "vec_id", vector_col: str = "embedding",
    vectors_per_block: int = VECTORS, queries_per_block: int = QUERIES,
) -> DataFrame:
    """The k best other vectors for each row where ``is_query`` holds.

    Components are scaled and rounded down to whole numbers first.  Columns:
    ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks")
    )
    n, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = n // vectors_per_block + 1, asking // queries_per_block + 1

    def dealt(rows: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        own_block = F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias(own)
        each = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        return rows.select("vec_id", "vector", own_block, each.alias(other))

    asked = dealt(usable.filter("asks"), "asked", query_blocks, "block", blocks).groupBy("asked", "block")
    all_rows = dealt(usable, "block", blocks, "asked", query_blocks).groupBy("asked", "block")
    found = asked.cogroup(all_rows).applyInArrow(partial(_search, k, scale), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return top_k(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
