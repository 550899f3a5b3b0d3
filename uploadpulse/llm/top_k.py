"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are cut into blocks of consecutive rows, ordered by their largest component and then by
id, so that a block holds vectors that point the same way. Each block keeps the
largest and smallest value of every term (component). For a query these give a
bound that no score in the block exceeds. Blocks are visited from the highest
bound down and scored in full, until a bound falls below the k-th score so far.

Vectors that are null, or hold a null or non-finite component, take no part. A
shorter vector counts as padded with zeros. Equal scores go to the smaller id. Scores beyond 64
bits are cut to the largest or smallest long. A query never meets its own row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 256
SEGMENT_ROWS = 8192
QUERY_ROWS = 1024
EXACT = 2.0**53


def usable(vector: Column) -> Column:
    """Whether a vector takes part."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows of doubles, padded with zeros."""
    rows = [np.asarray(vector, float) for vector in vectors.to_pylist()]
    matrix = np.zeros((len(rows), max(map(len, rows), default=0)))
    for i, row in enumerate(rows):
        matrix[i, : len(row)] = row
    return matrix


def _scores(block: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact integer inner products, in doubles where these are exact."""
    n = min(block.shape[1], len(query))
    block, query = block[:, :n], query[:n]
    if not n or np.abs(block).max(initial=0) * np.abs(query).max(initial=0) * n < EXACT:
        return (block @ query).astype(np.int64)
    exact = [sum(int(a) * int(b) for a, b in zip(row, query, strict=True)) for row in block]
    return np.array([max(-(2**63), min(2**63 - 1, x)) for x in exact], np.int64)


def search_blocks(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, k: int,
                  highest: np.ndarray, lowest: np.ndarray) -> list[tuple[int, int]]:
    """The best (score, id) for one query; ``highest`` and ``lowest`` hold each block's extremes by term."""
    n = min(vectors.shape[1], len(query))
    bounds = np.maximum(highest[:, :n] * query[:n], lowest[:, :n] * query[:n]).sum(1)
    # Rounding can lower a bound of very large terms by a little.
    bounds += np.abs(bounds) * 1e-9
    best: list[tuple[int, int]] = []
    for block in np.argsort(-bounds, kind="stable"):
        if len(best) == k and bounds[block] < best[-1][0]:
            break
        rows = slice(block * BLOCK_ROWS, (block + 1) * BLOCK_ROWS)
        scores, names = _scores(vectors[rows], query), ids[rows]
        keep = names != query_id
        scores, names = scores[keep], names[keep]
        first = np.lexsort((names, ~scores))[:k] if len(scores) else []
        best = sorted(best + [(int(scores[i]), int(names[i])) for i in first], key=lambda x: (-x[0], x[1]))[:k]
    return best


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``id`` and ``score`` of each query's ``k`` best rows.

    Both frames have ``id`` (a unique long) and ``vector`` (whole numbers as doubles).
    """
    segments = max(1, -(-vectors.count() // SEGMENT_ROWS))
    batches = max(1, -(-queries.count() // QUERY_ROWS))
    leading = F.array_position("vector", F.array_max("vector"))
    # Vectors with one leading term stand together; each segment is a stretch of that order.
    dealt = (vectors.withColumn("leading", leading).repartitionByRange(segments, "leading", "id")
             .withColumn("segment", F.pmod(F.spark_partition_id(), F.lit(segments)))
             .withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1)))))
    asked = (queries.withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int"))
             .withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(segments - 1)))))

    def search(rows: pa.Table, questions: pa.Table) -> pa.Table:
        order = np.lexsort((rows["id"].to_numpy(), rows["leading"].to_numpy()))
        ids, matrix = rows["id"].to_numpy()[order], _matrix(rows["vector"])[order]
        starts = np.arange(0, len(ids), BLOCK_ROWS)
        highest, lowest = (f.reduceat(matrix, starts) if len(ids) else matrix for f in (np.maximum, np.minimum))
        found = [(int(name), other, score) for name, query in zip(questions["id"].to_numpy(), _matrix(questions["vector"]), strict=True)
                 for score, other in search_blocks(ids, matrix, int(name), query, k, highest, lowest)]
        return pa.table({name: pa.array([row[i] for row in found], pa.int64()) for i, name in enumerate(("query_id", "id", "score"))})

    best = dealt.groupBy("segment", "batch").cogroup(asked.groupBy("segment", "batch")).applyInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
