"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, and each
(shard, block) pair is searched in a separate task. Neither side is broadcast. Each task emits at most
k rows per query, and Spark merges the partial results.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from orderlens.llm.rows import as_matrix, is_finite_vector, deduplicate_by_id

_LONG = np.iinfo(np.int64)
_SMALLEST_SHARD = 512


def fixed_point(vector: Column, scale: int) -> Column:
    """Convert each component x to floor(scale * x). Return null for a null vector or any null or non-finite component."""
    return when(
        is_finite_vector(vector),
        transform(vector, lambda value: floor(value.cast("double") * scale)),
    )


class SortedLists:
    """An index over a shard of vectors, sorted by each dimension in descending and ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids = ids
        self._vectors = vectors
        ascending = np.argsort(vectors.T, axis=1).astype(np.int32)
        self._lists = np.stack([ascending[:, ::-1], ascending])
        self._largest = np.abs(vectors.astype(float)).max(axis=0)

    def search(
        self, query: np.ndarray, k: int, skip_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top-k ids and scores in descending score order, and the number of vectors scored.

        Each list is scanned in the direction given by the sign of the query component, and every vector
        encountered is scored. The last values read give an upper bound on the score of any unseen vector, so
        the search stops once that bound falls below the kth score. It continues when they are equal, because
        an unseen vector with a smaller id could still win the tie.
        """
        dimensions = np.flatnonzero(query) if query.any() else np.array([0])
        directions = (query[dimensions] < 0).astype(int)
        may_overflow = self._largest @ np.abs(query.astype(float)) >= _LONG.max / 2
        score_fn = _saturating_product if may_overflow else np.matmul

        unseen = self._ids != skip_id
        ids, scores = np.empty((2, 0), np.int64)
        depth = n_scored = 0
        while unseen.any():
            batch_indices = self._lists[directions, dimensions, depth : 2 * depth + k]
            depth += batch_indices.shape[1]
            in_batch = np.zeros_like(unseen)
            in_batch[batch_indices] = True
            new_indices = np.flatnonzero(in_batch & unseen)
            unseen[new_indices] = False
            n_scored += len(new_indices)
            ids, scores = _best(
                np.append(ids, self._ids[new_indices]),
                np.append(scores, score_fn(self._vectors[new_indices], query)),
                k,
            )
            upper_bound = score_fn(
                self._vectors[batch_indices[:, -1], dimensions][None], query[dimensions]
            )[0]
            if len(ids) == k and upper_bound < scores[-1]:
                break
        return ids, scores, n_scored


def _saturating_product(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.clip(
        vectors.astype(object) @ query.astype(object), _LONG.min, _LONG.max
    ).astype(np.int64)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        ids = ids[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((ids, ~scores))[:k]
    return ids[order], scores[order]


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    skip_own_id: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 8_192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer id and an integer vector (see :func:`fixed_point`), so scores are exact.
    Ties are broken by the smaller id, and a query with fewer than ``k`` candidates returns all of them. With
    ``skip_own_id``, the vector with the same id as the query is excluded.

    Both inputs are deduplicated by id, and rows with a null id, vector or component are dropped. Short and
    empty vectors are zero-padded. Scores saturate at the 64-bit limits. The result is empty if either input
    is empty, and other columns are ignored.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")

    def prepare_vectors(df: DataFrame) -> DataFrame:
        projected_df = df.select(
            col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
        )
        if projected_df.schema["vector"].dataType.elementType.typeName() not in (
            "byte",
            "short",
            "integer",
            "long",
        ):
            raise TypeError(
                f"{vector_col} must hold integers; convert it with fixed_point"
            )
        return deduplicate_by_id(projected_df, "id").filter(forall("vector", isnotnull))

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if shard.num_rows and block.num_rows:
            matrix = as_matrix(shard["vector"], np.int64)
            index = SortedLists(shard["id"].to_numpy(), matrix)
            width = matrix.shape[1]
            for query_id, query in zip(
                block["id"].to_numpy(), as_matrix(block["vector"], np.int64, width)
            ):
                ids, scores, _ = index.search(
                    query[:width], k, query_id if skip_own_id else None
                )
                results.append(np.stack([np.full_like(ids, query_id), ids, scores]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), np.hstack(results))))

    vectors = prepare_vectors(vectors)
    queries = prepare_vectors(queries)
    n_vectors = vectors.count()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    grid = {
        "shard": max(
            math.ceil(n_vectors / shard_rows),
            min(cores, n_vectors // _SMALLEST_SHARD),
            1,
        ),
        "block": max(math.ceil(queries.count() / block_rows), 1),
    }

    def partition_and_replicate(
        df: DataFrame, hash_axis: str, replica_axis: str
    ) -> GroupedData:
        hashed_df = df.withColumn(
            hash_axis, pmod(xxhash64("id"), lit(grid[hash_axis])).cast("int")
        )
        return hashed_df.withColumn(
            replica_axis, explode(sequence(lit(0), lit(grid[replica_axis] - 1)))
        ).groupBy(*grid)

    cogrouped = partition_and_replicate(vectors, "shard", "block").cogroup(
        partition_and_replicate(queries, "block", "shard")
    )
    candidates_df = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
