"""The Jaccard join against a comparison of all pairs."""

import random
import string
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm import jaccard_join as join
from orderlens.llm.components import connected_components
from orderlens.llm.jaccard_join import jaccard_join
from orderlens.llm.shingles import SizeBands, SortedSets
from tests.llm import corpus
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    apply_random_edits,
    generate_text,
    make_documents_df_from_texts,
)
from tests.support.builders import collect_sorted_tuples


def brute_force_jaccard_components(texts, width, threshold):
    def shingles(text):
        words = text.translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        ).split()
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
        }

    def is_linked(one, other):
        return Fraction(len(one & other), len(one | other)) >= Fraction(str(threshold))

    return corpus.brute_force_components(
        dict(enumerate(map(shingles, texts))), is_linked
    )


def make_near_duplicate_texts():
    """Families of near copies of many lengths, one of them a third of all, and a chain of growing texts."""
    texts = [
        apply_random_edits(generate_text(0, 150), seed, seed % 4) for seed in range(130)
    ]
    for words in (1, 3, 6, 9, 14, 22, 35, 52, 80, 120, 400):
        texts += [
            apply_random_edits(
                generate_text(words, words), seed, seed % (2 + words // 30)
            )
            for seed in range(20)
        ]
    texts += [
        " ".join(generate_text(7, 200).split()[:words]) for words in range(20, 200, 4)
    ]
    random.Random(1).shuffle(texts)
    return texts


@settings(max_examples=300)
@given(
    st.sampled_from([0.3, 0.5, 0.8, 0.85, 1.0]),
    st.integers(1, 400),
    st.floats(0, 1),
    st.integers(0, 99),
)
def test_sets_right_at_the_threshold_share_a_key(threshold, overlap, split, seed):
    differences = int(overlap / Fraction(str(threshold))) - overlap
    values = np.random.default_rng(seed).integers(
        0, 2**64, overlap + differences, np.uint64
    )
    only_first = round(split * differences)
    sets = np.sort(values[: only_first + overlap]), np.sort(values[only_first:])
    one, other = (
        SizeBands(threshold).keys(members, members % 3 > 0) for members in sets
    )

    assert set(one) & set(other)


@given(st.lists(st.sets(st.integers(0, 300)), min_size=2, max_size=6))
def test_bitmaps_bound_the_overlap_that_intersection_measures(sets):
    packed = SortedSets([np.array(sorted(members), np.uint64) for members in sets])
    bitmaps = packed.bitmaps()
    overlaps = packed.overlaps(0, np.arange(len(sets)))

    assert overlaps.tolist() == [len(sets[0] & members) for members in sets]
    assert all(
        2 * overlaps
        <= packed.sizes[0]
        + packed.sizes
        - np.bitwise_count(bitmaps[0] ^ bitmaps).sum(axis=1)
    )


def test_every_link_is_counted_once(spark):
    texts = make_near_duplicate_texts()
    linked = jaccard_join(make_documents_df_from_texts(spark, *texts))

    assert collect_sorted_tuples(
        linked, "doc_id", "n_links", "component_id"
    ) == brute_force_jaccard_components(texts, 5, 0.8)


def test_crowded_neighbourhoods_are_cut_into_tiles_without_losing_a_link(
    spark, without_broadcasts
):
    texts = make_near_duplicate_texts()
    linked = jaccard_join(
        make_documents_df_from_texts(spark, *texts),
        shingle_words=2,
        threshold=0.6,
        block_rows=16,
    )

    assert collect_sorted_tuples(
        linked, "doc_id", "n_links", "component_id"
    ) == brute_force_jaccard_components(texts, 2, 0.6)


def test_a_passage_shared_by_all_documents_sends_hardly_any_to_a_tile(
    spark, monkeypatch
):
    seats, seat = [], join.seat_members
    monkeypatch.setattr(
        join,
        "seat_members",
        lambda rows, *rest: seats.append(rows.count()) or seat(rows, *rest),
    )
    texts = make_documents_df_from_texts(
        spark,
        *(
            f"{generate_text(0, 100)} {generate_text(seed, 100)}"
            for seed in range(1, 400)
        ),
    )

    assert jaccard_join(texts).filter("n_links > 0").isEmpty()
    assert seats[0] < 0.05 * texts.count()


def test_odd_rows(spark):
    rows = [
        (1, None),
        (2, None),
        (3, " \n"),
        (4, ""),
        (5, "Two words"),
        (6, "two\tWORDS "),
        (6, "two\tWORDS "),
    ]
    rows += [
        (7, "É"),
        (8, "é"),
        (None, "é"),
        (-9, generate_text(1, 100_000)),
        (10, apply_random_edits(generate_text(1, 100_000), 1, 500)),
    ]
    linked = jaccard_join(
        corpus.with_conflicting_columns(
            make_documents_df(spark, (make_document(*row) for row in rows))
        )
    )

    assert collect_sorted_tuples(
        linked.selectExpr(
            "doc_id", "least(n_shingles, 9)", "n_links", "component_id", "kept"
        )
    ) == [
        (-9, 9, 1, -9, True),
        *((number, 0, 0, number, True) for number in (1, 2, 3, 4)),
        (5, 1, 1, 5, True),
        (6, 1, 1, 5, False),
        (7, 1, 0, 7, True),
        (8, 1, 0, 8, True),
        (10, 9, 1, -9, False),
    ]


def test_an_empty_table_and_impossible_parameters(spark):
    assert jaccard_join(make_documents_df_from_texts(spark)).isEmpty()
    for parameters in ({"threshold": 0}, {"threshold": 1.1}, {"shingle_words": 0}):
        with pytest.raises(ValueError):
            jaccard_join(make_documents_df_from_texts(spark), **parameters)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = random.Random(1).sample(range(80), 80)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 140)),
        (300, 300),
    ]
    roots = corpus.find_connected_components(
        {end for edge in edges for end in edge}, edges
    )
    found = connected_components(
        spark.createDataFrame([*edges, *edges[:5], (1, None)], "a long, b long")
    )

    assert collect_sorted_tuples(found) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
