"""Tests for seeded fuzzy search against brute-force edit distances. Misspellings are synthetic test data."""

import random
import re
import string

import pytest
from orderlens.llm.license_scan import NOTICES, Notice, NoticeFinder, find_notices
from tests.llm.corpus import make_documents_df_from_texts, with_conflicting_columns
from tests.support.builders import collect_sorted_tuples

FINDER = NoticeFinder(NOTICES)


def found(text):
    return [
        (label, text[start:end], edits)
        for label, _, _, start, end, edits, _ in FINDER(text)[1]
    ]


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("𝄞 é (MIT--License).", [("mit", "MIT--License", 0)]),
        ("the Apache Licence", [("apache", "Apache Licence", 1)]),
        ("GNU Genral Public\nLicnse, v3", [("gpl", "Genral Public\nLicnse", 2)]),
        ("mitlicense", [("mit", "mitlicense", 1)]),
        ("mit license mit license", [("mit", "mit license", 0)] * 2),
        ("Allrights reserved", [("all-rights-reserved", "Allrights reserved", 1)]),
        (
            "Development Kit License, a 64-bit license, the MlT license",
            [("mit", "MlT license", 1)],
        ),
        (
            "they admit licensed pilots and permit licenses; Genrl Publc Licnse; mit licenseholder",
            [],
        ),
    ],
)
def test_findings_report_spans_in_original_text(text, expected):
    assert found(text) == expected


@pytest.mark.parametrize(
    "notice",
    [notice for notice in NOTICES if len(notice.phrase) < 32],
    ids=lambda n: n.phrase,
)
def test_finds_closest_match_regardless_of_edit_positions(notice):
    rng = random.Random(notice.phrase)
    finder = NoticeFinder([notice])
    for _ in range(120):
        chars = list(notice.phrase)
        for _ in range(rng.randint(0, notice.max_edits + 1)):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randint(0, 1)] = rng.choices(
                "ex ", k=rng.randint(0, 1)
            )
        words = f"{rng.choice(['', 'so a'])} {''.join(chars)} {rng.choice(['', 'e to'])}".split()
        ngrams = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_distance = min(edit_distance(ngram, notice.phrase) for ngram in ngrams)

        edits = [finding[5] for finding in finder(" ".join(words))[1]]
        assert edits == (
            [min_distance] if min_distance <= notice.max_edits else []
        ), words


def test_notice_requires_max_edits_below_phrase_length():
    with pytest.raises(ValueError, match="edits"):
        Notice("x", "ab", 2)


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    documents_df = with_conflicting_columns(
        make_documents_df_from_texts(spark, "a MIT license")
    )
    scanned_df = find_notices(documents_df.union(documents_df)).selectExpr(
        "n_words", "notices.word", "`a.b`"
    )

    assert collect_sorted_tuples(scanned_df) == [(3, [1], "extra")] * 2
    assert find_notices(make_documents_df_from_texts(spark)).isEmpty()
