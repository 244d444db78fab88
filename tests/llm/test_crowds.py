"""Tests that large near-duplicate clusters are linked exactly at linear cost. All input is synthetic."""

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orderlens.llm.crowds import seat_members
from orderlens.llm.embedding_dedup import (
    CosineGeometry,
    IndexSettings,
    embedding_near_duplicates,
)
from orderlens.llm.jaccard_join import jaccard_join
from orderlens.llm.rows import encode_utf8
from orderlens.llm.shingles import ShingleGeometry, SizeBands
from orderlens.llm.tables import CORPUS_TABLES
from tests.llm.corpus import (
    apply_random_edits,
    brute_force_components,
    generate_text,
    make_documents_df_from_texts,
)
from tests.support.builders import make_df, collect_sorted_tuples

ORIGINAL_TEXT = generate_text(1, 150)


def is_similar(one: set, other: set) -> bool:
    return 5 * len(one & other) >= 4 * len(one | other)


def five_word_shingles(text: str) -> set:
    words = text.split()
    return set(zip(*(words[offset:] for offset in range(5))))


@given(st.lists(st.sets(st.integers(0, 39), max_size=5), min_size=2, max_size=12))
def test_sets_near_centroid_are_pairwise_similar(perturbations):
    word_sets = [set(range(30)) ^ perturbation for perturbation in perturbations]
    texts = np.array(
        [" ".join(map(str, words)).encode() for words in word_sets], object
    )
    geometry = ShingleGeometry(1, SizeBands(0.8))
    centroid = geometry.centre(texts)

    central_sets = [
        words
        for words, text in zip(word_sets, texts)
        if geometry.is_central(text, centroid)
    ]

    assert all(is_similar(left, right) for left, right in combinations(central_sets, 2))


@given(st.integers(0, 2**32), st.sampled_from([-1.0, 0.5, 0.98, 1.0]))
def test_vectors_near_centroid_are_pairwise_similar(seed, threshold):
    vectors = [1.0, 0.0] + np.random.default_rng(seed).normal(
        size=(60, 2)
    ) * np.linspace(0, 1, 60)[:, None]
    geometry = CosineGeometry(threshold)
    centroid = geometry.centre(vectors)

    central_vectors = vectors[
        [geometry.is_central(vector, centroid) for vector in vectors]
    ]
    central_vectors /= np.linalg.norm(central_vectors, axis=1, keepdims=True)

    assert (central_vectors @ central_vectors.T >= threshold).all()


@pytest.mark.parametrize(("strangers", "tile_rows"), [(0, None), (3, 1_600 + 3 * 101)])
def test_clique_members_are_compared_only_with_non_members_in_their_bucket(
    spark, strangers, tile_rows
):
    texts = [f"{ORIGINAL_TEXT} visitor {i}" for i in range(1_600)] + [
        generate_text(9 + n) for n in range(strangers)
    ]
    points = make_documents_df_from_texts(spark, *texts).select(
        col("doc_id").alias("node"), encode_utf8("text").alias("point")
    )
    members = points.select("node", lit(2).alias("copies"), lit(0).alias("bucket"))

    block_assignments, clique_links = seat_members(
        members, ["bucket"], lit(1 / 16), points, ShingleGeometry(5, SizeBands(0.8))
    )

    assert block_assignments.agg(F.sum("partners")).first()[0] == tile_rows
    assert collect_sorted_tuples(clique_links) == [
        (node, 0, 2 * 1_599) for node in range(1_600)
    ]


def test_jaccard_join_matches_brute_force_across_similarity_levels(spark):
    texts = [
        apply_random_edits(original, seed, seed % 6)
        for original in (ORIGINAL_TEXT, generate_text(2, 97))
        for seed in range(150)
    ]
    texts += [*texts[:20], generate_text(3)]

    result = jaccard_join(make_documents_df_from_texts(spark, *texts), block_rows=24)

    expected = brute_force_components(
        dict(enumerate(map(five_word_shingles, texts))), is_similar
    )
    assert (
        collect_sorted_tuples(result, "doc_id", "n_links", "component_id") == expected
    )


def test_embedding_dedup_matches_brute_force_across_similarity_levels(
    spark, without_broadcasts
):
    rng = np.random.default_rng(1)
    vectors = (
        (1 + rng.normal(size=(300, 16)) * rng.choice([0.02, 0.1, 0.2], (300, 1)))
        .astype(np.float32)
        .tolist()
    )
    vectors += vectors[:20]
    rows = [
        {"vec_id": vec_id, "embedding": vector, "label": vec_id % 2}
        for vec_id, vector in enumerate(vectors)
    ]

    def is_linked(one, other):
        left = np.array(one["embedding"])
        right = np.array(other["embedding"])
        return one["label"] == other["label"] and left @ right >= 0.98 * np.linalg.norm(
            left
        ) * np.linalg.norm(right)

    embeddings = make_df(spark, CORPUS_TABLES["embeddings"], rows)
    index = IndexSettings(rows_per_list=100, block_rows=24)
    result = embedding_near_duplicates(embeddings, within="label", index=index)

    expected = brute_force_components(dict(enumerate(rows)), is_linked)
    assert (
        collect_sorted_tuples(result, "vec_id", "n_links", "component_id") == expected
    )
