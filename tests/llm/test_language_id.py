"""Tests for language identification: held-out accuracy and rejection rules."""

import zlib

import pytest
from orderlens.llm.language_id import (
    CompressionClassifier,
    fit_dictionaries,
    identify_languages,
)
from tests.llm.corpus import (
    SYLLABLES,
    make_document,
    make_documents_df,
    generate_text,
    make_documents_df_from_texts,
    with_conflicting_columns,
)
from tests.support.builders import collect_sorted_tuples

LABELED_DOCUMENTS = [
    make_document(seed, generate_text(seed, 80, lang), lang)
    for seed, lang in enumerate(list(SYLLABLES) * 20)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    unusable_documents = [
        make_document(-1, generate_text(1), None),
        make_document(-2, None, "dd"),
        make_document(-3, "12 34", "ee"),
    ]
    return fit_dictionaries(
        with_conflicting_columns(
            make_documents_df(spark, LABELED_DOCUMENTS + unusable_documents)
        )
    )


def test_handles_edge_case_texts(spark, dictionaries):
    mostly_cc = f"{generate_text(1, 500, 'aa')} {generate_text(2, 100_000, 'cc')}"
    documents_df = make_documents_df_from_texts(
        spark,
        generate_text(99, 30, "bb").upper(),
        mostly_cc,
        "совсем другой язык",
        "1 + 2 = ³",
        "",
        None,
    )
    predictions_df = identify_languages(
        with_conflicting_columns(documents_df.union(documents_df)), dictionaries
    ).distinct()

    assert list(dictionaries) == ["aa", "bb", "cc"]
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            predictions_df, "doc_id", "lang_pred", "rejected"
        )
    ] == [
        ("bb", False),
        ("cc", False),
        ("aa", True),
        *[("und", True)] * 3,
    ]


def test_tie_is_broken_alphabetically_and_rejected(dictionaries):
    identical_dictionaries = dict.fromkeys(["zz", "yy"], dictionaries["aa"])

    assert CompressionClassifier(identical_dictionaries, 0.01)(generate_text(99)) == (
        "yy",
        0,
        True,
    )
    assert CompressionClassifier({"aa": dictionaries["aa"]}, 0.01)(
        generate_text(99)
    ) == ("aa", 1, False)


def test_fit_enforces_size_limits_and_ignores_duplicates_and_partitioning(spark):
    documents_df = make_documents_df(spark, LABELED_DOCUMENTS)
    duplicated_df = make_documents_df(
        spark, LABELED_DOCUMENTS + LABELED_DOCUMENTS[:1] * 30
    ).repartition(5)
    limits = {"texts_per_language": 5, "dictionary_bytes": 300}

    assert (fitted := fit_dictionaries(documents_df, **limits)) == fit_dictionaries(
        duplicated_df, **limits
    )
    assert all(280 < len(content) <= 300 for content in fitted.values())
    with pytest.raises(ValueError, match="over 2 values"):
        fit_dictionaries(documents_df, dictionary_bytes=2**25)


def test_language_is_undetermined_without_training_data(spark, dictionaries):
    assert fit_dictionaries(make_documents_df_from_texts(spark)) == {}
    assert collect_sorted_tuples(
        identify_languages(make_documents_df_from_texts(spark, "word"), {}),
        "lang_pred",
        "rejected",
    ) == [("und", True)]
    assert identify_languages(
        make_documents_df_from_texts(spark), dictionaries
    ).isEmpty()
