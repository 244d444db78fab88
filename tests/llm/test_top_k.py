"""Tests for the top-k threshold algorithm against brute-force scoring."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from orderlens.llm.top_k import SortedLists, top_k_search
from tests.llm.corpus import with_conflicting_columns
from tests.support.builders import collect_sorted_tuples


def make_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<long>")


def brute_force_top_k(ids, vectors, query, k, skip_id=None):
    scored = (
        (int(vec_id), int(vector @ query))
        for vec_id, vector in zip(ids, vectors)
        if vec_id != skip_id
    )
    return sorted(scored, key=lambda pair: (-pair[1], pair[0]))[:k]


@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 60), st.integers(1, 4)),
        elements=st.integers(-2, 2),
    ),
    st.integers(1, 5),
)
def test_shard_returns_exact_top_k_with_many_ties(vectors, k):
    ids = np.arange(len(vectors))[::-1]
    top_ids, scores, _ = SortedLists(ids, vectors).search(vectors[0], k, skip_id=ids[0])

    assert list(zip(top_ids, scores)) == brute_force_top_k(
        ids, vectors, vectors[0], k, ids[0]
    )


def test_search_stops_early_when_upper_bound_cannot_beat_kth_score():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (20_000, 3))
    ids = np.arange(len(vectors))
    query = np.array([5, -3, 2])
    top_ids, scores, n_scored = SortedLists(ids, vectors).search(query, 5)

    assert list(zip(top_ids, scores)) == brute_force_top_k(ids, vectors, query, 5)
    assert n_scored < len(vectors) / 3


def test_matches_brute_force_across_shards_and_query_blocks(spark):
    vectors = np.random.default_rng(2).integers(-3, 4, (120, 6))
    vectors[::3] = vectors[0]
    vectors_df = make_vectors_df(spark, list(enumerate(vectors.tolist())))
    expected = [
        (query_id, rank, *hit)
        for query_id in range(0, 120, 4)
        for rank, hit in enumerate(
            brute_force_top_k(range(120), vectors, vectors[query_id], 7, query_id), 1
        )
    ]

    assert (
        collect_sorted_tuples(
            top_k_search(
                vectors_df,
                vectors_df.filter("vec_id % 4 = 0"),
                7,
                shard_rows=16,
                block_rows=8,
            )
        )
        == expected
    )


def test_handles_duplicate_ids_mixed_dimensions_overflow_and_extra_columns(spark):
    rows = [
        (1, [2, 1]),
        (1, [2, 1]),
        (2, [3]),
        (3, []),
        (4, [2**62, 0, 5]),
        (5, None),
        (6, [1, None]),
        (None, [9, 9]),
    ]
    vectors_df = with_conflicting_columns(make_vectors_df(spark, rows))

    assert collect_sorted_tuples(
        top_k_search(vectors_df, vectors_df.filter("vec_id = 1"))
    ) == [(1, 1, 4, 2**63 - 1), (1, 2, 2, 6), (1, 3, 3, 0)]
    assert collect_sorted_tuples(
        top_k_search(vectors_df, vectors_df.filter("vec_id = 3"), 1, skip_own_id=False)
    ) == [(3, 1, 1, 0)]


def test_handles_empty_inputs_and_rejects_float_embeddings(spark):
    vectors_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])

    assert (
        collect_sorted_tuples(top_k_search(vectors_df, empty_df))
        == collect_sorted_tuples(top_k_search(empty_df, vectors_df))
        == []
    )
    with pytest.raises(TypeError, match="fixed_point"):
        top_k_search(
            vectors_df.selectExpr("vec_id", "array(0.5D) AS embedding"), vectors_df
        )
