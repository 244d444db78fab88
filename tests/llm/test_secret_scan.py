"""Tests for secret detection and redaction. All credentials are fake and grant no access."""

import base64
import hashlib
import math
import random
import re
import time
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from orderlens.llm.secret_scan import (
    ALLOW_LIST,
    SecretRules,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from tests.llm.corpus import make_documents_df_from_texts, with_conflicting_columns
from tests.support.builders import collect_sorted_tuples

RANDOM_KEY = "q7Zx2LmP9vRt4KcW8nYb3HdF6sJg1TaE"
HEX_KEY = "3f9a1c7e5b2d8046af13c97e0b6d5824"


def found(text, rules=SecretRules()):
    return [(kind, text[start:end]) for kind, start, end in rules.find(text)]


def find_known_pattern_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@given(st.text("abc01", max_size=40), st.integers(1, 12))
def test_incremental_entropies_match_full_recomputation(text, window_size):
    window_counts = (
        Counter(text[start : start + window_size])
        for start in range(len(text) - window_size + 1)
    )
    expected = [
        -sum(
            count / window_size * math.log2(count / window_size)
            for count in counts.values()
        )
        for counts in window_counts
    ]

    assert list(window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f"use {RANDOM_KEY} here", [("entropy_base64", RANDOM_KEY)]),
        (f"id {HEX_KEY.upper()}.", [("entropy_hex", HEX_KEY.upper())]),
        ("seed JX4QZ7MW2KRP5TYV3NGH", [("entropy_base32", "JX4QZ7MW2KRP5TYV3NGH")]),
        (
            "0" * 300 + RANDOM_KEY,
            [("hex", "0" * 300), ("entropy_base64", "0" * 300 + RANDOM_KEY)],
        ),
        (f'𝄞 Token = "{HEX_KEY}"', [("assign", HEX_KEY), ("hex", HEX_KEY)]),
        ("token=short paſſword=longenough AKIA12345", []),
    ],
)
def test_reports_secret_kinds_and_spans(text, expected):
    assert found(text) == expected


@pytest.mark.parametrize(
    "encode",
    [base64.b64encode, base64.urlsafe_b64encode, base64.b32encode, base64.b16encode],
)
def test_detects_random_keys_with_high_recall(encode):
    rng = random.Random(1)

    assert (
        sum(
            bool(found(f"see {encode(rng.randbytes(24)).decode()} now"))
            for _ in range(500)
        )
        >= 490
    )


@pytest.mark.parametrize("size", [15, 16, 17])
@pytest.mark.parametrize("encode", [base64.b64encode, base64.urlsafe_b64encode])
def test_recall_does_not_drop_for_keys_shorter_than_window(encode, size):
    def measure_recall(size):
        rng = random.Random(1)
        keys = (encode(rng.randbytes(size)).decode().rstrip("=") for _ in range(2000))
        return sum(bool(found(f"see {key} now")) for key in keys) / 2000

    assert measure_recall(size) >= measure_recall(18) - 0.01 > 0.9


@pytest.mark.parametrize("length", [20, 21, 22, 23])
def test_short_key_is_fully_redacted(spark, length):
    redacted_df = redact_secrets(
        make_documents_df_from_texts(
            spark, f"use {RANDOM_KEY[:length]} not {RANDOM_KEY[:19]}"
        )
    )

    assert collect_sorted_tuples(redacted_df, "text") == [
        (f"use [SECRET] not {RANDOM_KEY[:19]}",)
    ]


@pytest.mark.parametrize(
    "harmless",
    [
        "1f0c9e27-5b3d-4a86-9c41-7d2e8b60fa35",
        "AbstractQuickJumpingFoxWidgetFactory2",
        "docs/Quick-Brown-Fox/jumps_over/v2/LAZY_DOGS",
        "pneumonoultramicroscopicsilicovolcanoconiosis",
        "4068516892505468-2024/11/30",
        f"sha256-{RANDOM_KEY}",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    ],
)
def test_allow_list_suppresses_false_positives(harmless):
    assert found(f"see {harmless} now") == found(f"value={harmless}") == []


@pytest.mark.parametrize(
    "name", ["EXAMPLE_SERVICE_KEY", "placeholder_signing", "sha256-hmac-key"]
)
def test_detects_key_assigned_to_allow_listed_name(name):
    assert found(f"{name}={RANDOM_KEY}") == [("entropy_base64", RANDOM_KEY)]


def test_allow_list_never_suppresses_known_patterns():
    rules = SecretRules(allow_list=[*ALLOW_LIST, RANDOM_KEY, HEX_KEY])

    assert found(f"{RANDOM_KEY} {HEX_KEY}", rules) == [("hex", HEX_KEY)]


def test_long_unbroken_strings_take_linear_time():
    start_time = time.process_time()
    for text in (
        "ab" * 100_000 + "1X",
        "aB" * 100_000,
        "a-" * 100_000 + "a1a",
        "token" * 40_000,
    ):
        found(text)

    assert time.process_time() - start_time < 20


def test_redaction_removes_all_secrets_and_preserves_clean_texts(spark):
    texts = [f'a token = "{HEX_KEY}" b {RANDOM_KEY}', "clean", "", None]
    redacted_df = redact_secrets(
        with_conflicting_columns(make_documents_df_from_texts(spark, *texts))
    )

    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == list(
        enumerate(['a token = "[SECRET]" b [SECRET]', *texts[1:]])
    )
    assert find_secrets(redacted_df).filter("size(secrets) > 0").isEmpty()


def test_handles_duplicate_rows_invalid_utf8_and_empty_input(spark):
    documents_df = make_documents_df_from_texts(spark, HEX_KEY).selectExpr(
        "concat(CAST(X'FF' AS STRING), text) AS text"
    )

    assert (
        collect_sorted_tuples(find_secrets(documents_df.union(documents_df)), "secrets")
        == [([("hex", 1, 33)],)] * 2
    )
    assert find_secrets(make_documents_df_from_texts(spark)).isEmpty()


def test_filtering_on_findings_evaluates_udf_once_without_shuffle(spark, capsys):
    find_secrets(make_documents_df_from_texts(spark, "a")).filter(
        "size(secrets) > 0"
    ).explain()
    plan = capsys.readouterr().out

    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
