"""Tests for product-quantized search against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest
from orderlens.llm.embedding_dedup import IndexSettings, embedding_near_duplicates
from orderlens.llm.product_quantizer import ProductQuantizer
from tests.llm.corpus import brute_force_components, with_conflicting_columns
from tests.support.builders import collect_sorted_tuples


def make_clustered_vectors(num_vectors, dim):
    """Generate clusters of unit vectors with cosine similarities on both sides of 0.98. A third share one cluster."""
    rng = np.random.default_rng(1)
    cluster_ids = np.where(
        np.arange(num_vectors) % 3, rng.integers(0, num_vectors // 5, num_vectors), 0
    )
    vectors = rng.normal(size=(num_vectors, dim))[cluster_ids] + 0.14 * rng.normal(
        size=(num_vectors, dim)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label string"
    )


def test_probes_and_table_lookups_prune_most_pairs_without_false_negatives():
    points = make_clustered_vectors(1500, 32)[np.arange(1500) % 3 > 0]
    quantizer = ProductQuantizer.fit(points[:600], lists=40, subspaces=8)
    list_ids, codes, errors = quantizer.encode(points)
    probe_mask = quantizer.probes(points, list_ids, 0.2)[:, list_ids]
    distances = np.sqrt(np.maximum(2 - 2 * points @ points.T, 0))
    approx_distances = np.empty_like(distances)
    for list_id in np.unique(list_ids):
        approx_distances[:, list_ids == list_id] = quantizer.distances(
            points, list_id, codes[list_ids == list_id]
        )

    assert ((distances <= 0.2) & (list_ids[:, None] != list_ids)).any()
    assert (probe_mask | probe_mask.T)[
        distances <= 0.2
    ].all() and probe_mask.mean() < 0.2
    assert (np.abs(approx_distances - distances) <= errors + 1e-6).all()
    assert (approx_distances <= 0.2 + errors).mean() < 0.02


def test_full_recall_with_many_lists_and_split_tiles(spark, without_broadcasts):
    vectors = make_clustered_vectors(450, 12)
    vectors[400:] = vectors[:50]
    embeddings = make_embeddings_df(
        spark,
        [(vec_id, vector, None) for vec_id, vector in enumerate(vectors.tolist())],
    )
    index = IndexSettings(sample_rows=100, rows_per_list=15, subspaces=5, block_rows=40)
    expected = brute_force_components(
        dict(enumerate(vectors)), lambda left, right: left @ right >= 0.98
    )

    assert (
        collect_sorted_tuples(
            embedding_near_duplicates(embeddings, index=index).drop("kept")
        )
        == expected
    )


def test_handles_edge_case_ids_vectors_and_labels(spark):
    duplicate_rows = [
        (1, [1.0, 0.0], "a"),
        (2, [1e300, 1e298], "a"),
        (3, [1.0, 0.0], "a"),
        (3, [1.0, 0.0], "a"),
    ]
    mixed_dim_rows = [
        (4, [1.0] + [0.0] * 20, "a"),
        (5, [2.0] + [0.01] * 20, "a"),
        (None, [1.0, 0.0], "a"),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [math.nan, 1.0],
        [math.inf, 0.0],
        [1.0, None],
    ] * 2
    rows = [
        *duplicate_rows,
        *mixed_dim_rows,
        (6, [1.0, 0.0], "b"),
        (7, [1.0, 0.0], None),
        (8, [1.0, 0.0], None),
    ]
    embeddings = make_embeddings_df(
        spark, rows + [(9 + i, vector, "a") for i, vector in enumerate(invalid_vectors)]
    )

    assert collect_sorted_tuples(
        embedding_near_duplicates(with_conflicting_columns(embeddings), within="label")
    ) == [
        *((vec_id, 2, 1, vec_id == 1) for vec_id in (1, 2, 3)),
        *((vec_id, 1, 4, vec_id == 4) for vec_id in (4, 5)),
        *((vec_id, 0, vec_id, True) for vec_id in range(6, 21)),
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert embedding_near_duplicates(make_embeddings_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="cosine"):
        embedding_near_duplicates(make_embeddings_df(spark, []), 1.5)
