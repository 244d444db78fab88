"""Tests for pairwise quality ranking: weight recovery, held-out accuracy and exact quantiles."""

import zlib

import numpy as np
import pytest
from orderlens.llm.quality import (
    STRENGTH_LIMIT,
    fit_bradley_terry,
    calibrate_drop_share,
    fit_ranker,
    preferences_from_labels,
    rank_documents,
    threshold_by_quantile,
)
from tests.llm.corpus import (
    generate_text,
    make_documents_df_from_texts,
    with_conflicting_columns,
)
from tests.support.builders import collect_sorted_tuples


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def make_strengths_df(spark, rows):
    return spark.createDataFrame(rows, "strength double, quality int")


def test_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(40_000, 3))
    first_wins = rng.random(len(differences)) < 1 / (
        1 + np.exp(-differences @ true_weights)
    )

    fitted_weights = fit_bradley_terry(
        np.where(first_wins[:, None], differences, -differences), penalty=1e-6
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.06)


def test_preferences_are_capped_and_favour_positive_label(spark):
    rows = [(doc_id, int(doc_id >= 3)) for doc_id in range(50)] * 2 + [
        (None, 1),
        (60, None),
        (61, 7),
    ]
    pairs = collect_sorted_tuples(
        preferences_from_labels(
            make_labels_df(spark, rows), max_per_label=10, opponents=2
        )
    )

    assert len(set(pairs)) == len(pairs) == 20
    assert all(3 <= winner < 50 and loser < 3 for winner, loser in pairs)
    assert preferences_from_labels(make_labels_df(spark, [(1, 1)])).isEmpty()


def test_pairwise_ranker_orders_unseen_and_edge_case_texts(spark):
    def generate_low_quality_text(seed):
        return generate_text(seed).upper().replace(" ", "!! ")

    train_df = make_documents_df_from_texts(
        spark,
        *(
            make_text(seed)
            for seed in range(10)
            for make_text in (generate_text, generate_low_quality_text)
        ),
    )
    pairs = [(doc_id, doc_id + 1) for doc_id in range(0, 20, 2)] + [(0, 999), (None, 1)]
    preferences_df = spark.createDataFrame(pairs, "winner int, loser int")
    ranker = fit_ranker(
        with_conflicting_columns(train_df.union(train_df)), preferences_df
    )

    texts = [
        generate_text(50),
        generate_text(50),
        generate_low_quality_text(51),
        generate_text(52, 150_000),
        " ",
        "",
        None,
    ]
    holdout_df = with_conflicting_columns(make_documents_df_from_texts(spark, *texts))
    good_strength, duplicate_strength, bad_strength, long_strength, *blank_strengths = (
        row[1]
        for row in collect_sorted_tuples(
            rank_documents(holdout_df, ranker), "doc_id", "strength"
        )
    )
    assert (
        good_strength == duplicate_strength > 0 > bad_strength
        and abs(long_strength) < STRENGTH_LIMIT
    )
    assert blank_strengths == [-STRENGTH_LIMIT] * 3


@pytest.mark.parametrize(
    ("share", "kept"), [(0, 10), (0.2, 8), (0.3, 8), (0.4, 8), (0.5, 5), (1, 0)]
)
def test_thresholds_at_quantile_without_splitting_ties(spark, share, kept):
    ranked_df = make_strengths_df(
        spark,
        [(float(strength), None) for strength in (-5, 1, 2, 2, 2, 3, 4, 5, 6, 100)],
    )
    rows = collect_sorted_tuples(
        threshold_by_quantile(ranked_df, share), "strength", "score", "kept"
    )

    assert [row[2] for row in rows] == [False] * (10 - kept) + [True] * kept
    assert all(
        0 <= score <= 1 and (score >= 0.5) == is_kept for _, score, is_kept in rows
    )


def test_calibrated_drop_share_splits_at_widest_gap_between_labels(spark):
    rows = [(-9.0, 0), (-8.0, None), (-7.0, None), (3.0, None), (4.0, 1)]

    assert calibrate_drop_share(make_strengths_df(spark, rows)) == 0.6
    assert calibrate_drop_share(make_strengths_df(spark, rows[1:])) == 0
