"""Tests for sequence packing: exact round trips and optimality bounds for the linear program."""

import math
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from orderlens.llm.configurations import Knapsack, round_solution, solve_relaxation
from orderlens.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from orderlens.llm.tokenizer import TokenizerFile
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    generate_text,
    make_documents_df_from_texts,
    with_conflicting_columns,
)
from tests.support.builders import collect_sorted_tuples

FRAGMENT = (
    st.sampled_from([" ", "\n", "\xa0", "\x1c", "'s", "a", "1", "<|endoftext|>"])
    | st.text()
)


@pytest.fixture(scope="module")
def encode(tokenizer):
    return tokenizer.encoder()


def count_packed_sequences(capacity, length_counts):
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(length_counts)] = list(length_counts.values())
    sequences = round_solution(solve_relaxation(demand), demand)
    packed_counts = Counter()
    for configuration, count in sequences.items():
        assert 0 < sum(configuration) <= capacity
        for length in configuration:
            packed_counts[length] += count
    assert packed_counts == length_counts
    return sequences.total()


@settings(max_examples=500)
@given(st.lists(FRAGMENT).map("".join))
def test_fast_encoder_matches_tokenizers_library(encode, plain_ids, text):
    assert encode(text).tolist() == plain_ids(text)


@pytest.mark.parametrize("run", [" ", "\n", "ab"])
def test_fast_encoder_matches_library_on_long_runs(encode, plain_ids, run):
    text = f"x{run * (1_100_000 // len(run))}y"

    assert encode(text).tolist() == plain_ids(text)


def test_supports_other_tokenizer_types(tokenizer_dir):
    path = tokenizer_dir / "word_bpe_49k.json"
    text = "Two  Words, é"
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False)

    assert TokenizerFile(path).encoder()(text).tolist() == expected.ids


@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(0, 50)), min_size=1, max_size=25)
)
def test_knapsack_finds_optimal_configuration_after_prices_decrease(price_pairs):
    prices = np.array([0, *map(max, price_pairs)], float)
    knapsack = Knapsack(prices)
    prices[1:] = list(map(min, price_pairs))

    @cache
    def compute_max_value(capacity):
        return max(
            (
                prices[length] + compute_max_value(capacity - length)
                for length in range(1, capacity + 1)
            ),
            default=0,
        )

    configuration = knapsack.fill(len(price_pairs))
    assert sum(configuration) <= len(price_pairs) and prices[
        configuration
    ].sum() == compute_max_value(len(price_pairs))


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9) | st.integers(1, 10**11)))
def test_packs_each_piece_once_for_any_length_histogram(length_counts):
    total_tokens = sum(length * count for length, count in length_counts.items())

    assert (
        total_tokens / 30
        <= count_packed_sequences(30, Counter(length_counts))
        <= total_tokens / 15 + 1
    )


def test_linear_program_finds_optimum_on_best_fit_decreasing_worst_case():
    assert (
        count_packed_sequences(1024, Counter({513: 600, 258: 600, 257: 600, 254: 1200}))
        == 900
    )


def test_documents_round_trip_through_packed_sequences(
    spark, like_a_cluster, tokenizer, plain_ids
):
    texts = [
        None,
        "",
        " a" * 15,
        " a" * 16,
        " a" * 31,
        generate_text(1, 3_000),
        *[" a" * 4] * 40,
    ]
    texts += [generate_text(seed, seed % 9) for seed in range(60)]
    rows = [make_document(index, text) for index, text in enumerate(texts)]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, *rows[:7], make_document(None, "no id")])
    )
    packed_df = pack_pieces(
        tokenize_and_split(documents_df, tokenizer, end_id=7, capacity=16), 16
    )
    sequences = dict(
        collect_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )

    restored = defaultdict(list)
    for doc_id, piece, length, sequence_id, offset in collect_sorted_tuples(
        packed_df, "doc_id", "piece", "length", "sequence_id", "offset"
    ):
        assert piece == 0 or length == 16
        restored[doc_id] += struct.unpack_from(
            f"<{length}I", sequences[sequence_id], 4 * offset
        )
    assert restored == {
        index: [*plain_ids(text), 7] for index, text in enumerate(texts)
    }
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 4 * 16
    )
    assert sum(map(len, sequences.values())) == 4 * sum(map(len, restored.values()))


def test_handles_empty_input_and_rejects_oversized_piece(spark, tokenizer):
    assert pack_pieces(
        tokenize_and_split(make_documents_df_from_texts(spark), tokenizer, 2)
    ).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 4"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 5)], "doc_id long, piece int, length long"), 4
        )
