"""Approximate nearest neighbours with a forest of hash-prefix trees.

Each tree gives every vector a long string of sign bits and keeps the strings
in a sorted array.  A query descends to its longest matching prefix in every
tree; all trees then ascend together, one bit at a time, until their matching
ranges hold enough candidates.  Candidates are ranked by exact distance.

Vectors and queries are dealt into blocks of bounded size.  Each pair of blocks
has a forest of its own in one task, so no task's memory grows with the data,
and the best neighbours of all blocks are merged per query.  A query asks for a
share of each block, not a number, so recall does not fall as tables grow.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.session import materialize

TREES = 20
BITS = 32
# Matches summed over all trees, as a multiple of the block's vectors, at which ascending stops.
ENOUGH = 1.0
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 8192


class PrefixForest:
    """Sorted hash strings of one block of vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.centre = vectors.mean(0)
        self.planes = rng.normal(size=(vectors.shape[1], TREES * BITS))
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=0, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=0)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """One hash string per vector and tree, its first bit the most significant."""
        bits = ((vectors - self.centre) @ self.planes > 0).reshape(len(vectors), TREES, BITS)
        return bits @ (np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64))

    def candidates(self, queries: np.ndarray, enough: float, least: int = 1):
        """Per query the numbers of all vectors in the matching ranges, ``least`` of them if there are so many."""
        n, strings = len(self.order), self.strings(queries)
        low, high = np.zeros((2, len(queries), TREES), dtype=np.int64)
        open_queries = np.arange(len(queries))
        for dropped in range(BITS + 1):  # from the longest prefix to the empty one
            for tree in range(TREES):
                prefix = strings[open_queries, tree] >> np.uint64(dropped) << np.uint64(dropped)
                low[open_queries, tree] = np.searchsorted(self.sorted[:, tree], prefix)
                high[open_queries, tree] = np.searchsorted(
                    self.sorted[:, tree], prefix + np.uint64((1 << dropped) - 1), side="right"
                )
            held = high[open_queries] - low[open_queries]
            open_queries = open_queries[(held.sum(1) < enough * n) | (held.max(1) < least)]
            if not len(open_queries):
                break
        for query in range(len(queries)):
            found = np.zeros(n, dtype=bool)
            for tree in range(TREES):
                found[self.order[low[query, tree] : high[query, tree], tree]] = True
            yield np.flatnonzero(found)


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest candidates of every query in one block, ties to the smaller id."""
    forest, rows = PrefixForest(vectors), []
    for query_id, query, found in zip(query_ids, queries, forest.candidates(queries, ENOUGH, k + 1)):
        found = found[ids[found] != query_id]
        distance = np.sqrt(((vectors[found] - query) ** 2).sum(1))
        if len(found) > k:
            near = distance <= np.partition(distance, k - 1)[k - 1]
            found, distance = found[near], distance[near]
        best = np.lexsort((ids[found], distance))[:k]
        rows += [(query_id, ids[found[i]], distance[i]) for i in best]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def usable(vector: Column) -> Column:
    """False for vectors that are null, empty, zero or hold null, NaN or infinite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance, of the
    ``k`` nearest vectors found for every query.

    Both tables have the columns ``id_col`` and ``vector_col``.  A query's own id
    is never its neighbour; ties go to the smaller id.  Vectors that are null,
    zero, of another length than most or not finite take no part.  With fewer
    than ``k`` candidates all are returned.
    """

    def cleaned(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return rows.filter(F.col("id").isNotNull() & usable(F.col("vector")))

    base, asked = cleaned(vectors), cleaned(queries)
    length = base.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = length["n"] if length else 0
    base, asked = (t.filter(F.size("vector") == size) for t in (base, asked))
    vector_blocks = max(1, -(-base.count() // BLOCK_VECTORS))
    query_blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    by_base = base.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(vector_blocks))).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
    )
    by_query = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(vector_blocks - 1).cast("bigint")))
    )

    def search(held: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if held.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        return search_block(
            held["id"].to_numpy(), np.stack(held["vector"].to_list()), wanted["id"].to_numpy(),
            np.stack(wanted["vector"].to_list()), k,
        )

    found = by_base.groupBy("block", "part").cogroup(by_query.groupBy("block", "part")).applyInPandas(
        search, "query_id long, vec_id long, score double"
    )
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
