"""End-to-end pipeline tests. Each stage reads the previous stage's materialized output. The credential is fake."""

import struct
from collections import Counter

import pytest

import corpus_pipeline
from orderlens.session import materialize_as_table
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_document,
    make_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    write_corpus_table,
)
from tests.support.builders import collect_sorted_tuples

CLEAN_DOCUMENTS = [
    make_document(
        doc_id,
        generate_text(doc_id, 120, lang),
        lang,
        "hot" if doc_id < 40 else f"small{doc_id % 2}",
    )
    for doc_id, lang in enumerate(["aa", "bb", "cc"] * 20)
]
UNREADABLE_DOCUMENTS = [
    make_document(100, None),
    make_document(101, ""),
    make_document(102, "12 + 34"),
    make_document(103, "другой язык", None),
]
DUPLICATE_DOCUMENTS = [
    CLEAN_DOCUMENTS[42] | {"doc_id": 110},
    make_document(111, apply_random_edits(CLEAN_DOCUMENTS[45]["text"], 1, 1)),
    CLEAN_DOCUMENTS[50],
]
DOCUMENT_WITH_SECRET = make_document(
    120,
    f"{generate_text(120)} password = hunter2hunter2 {generate_text(121)}",
    source="small0",
)
UNLABELED_DOCUMENT = make_document(121, generate_text(122, 40_000, "bb"), None, None)
CORPUS = [
    *CLEAN_DOCUMENTS,
    *UNREADABLE_DOCUMENTS,
    *DUPLICATE_DOCUMENTS,
    DOCUMENT_WITH_SECRET,
    UNLABELED_DOCUMENT,
]


def ids(rows):
    return sorted(row["doc_id"] for row in rows)


@pytest.fixture(scope="module")
def results(spark):
    df = with_conflicting_columns(make_documents_df(spark, CORPUS))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        df = materialize_as_table(stage(spark, df, ""))
        results[name] = df.toArrow().to_pylist()
    return results


def test_drops_documents_with_unidentified_language(results):
    assert ids(results["language_id"]) == ids(
        row for row in CORPUS if row not in UNREADABLE_DOCUMENTS
    )
    assert [row["lang"] for row in results["language_id"] if row["doc_id"] == 121] == [
        "bb"
    ]


def test_keeps_one_document_per_duplicate_cluster(results):
    assert ids(results["near_duplicates"]) == ids(
        [*CLEAN_DOCUMENTS, DOCUMENT_WITH_SECRET, UNLABELED_DOCUMENT]
    )


def test_redacts_only_the_secret(results):
    redacted_text = DOCUMENT_WITH_SECRET["text"].replace("hunter2hunter2", "[SECRET]")
    changed_rows = [
        row for row in results["secret_scan"] if row not in results["near_duplicates"]
    ]

    assert ids(results["secret_scan"]) == ids(results["near_duplicates"])
    assert [(row["doc_id"], row["text"], row["n_chars"]) for row in changed_rows] == [
        (120, redacted_text, len(redacted_text))
    ]


def test_downsamples_dominant_source_and_preserves_extra_columns(results):
    mixed_rows = results["source_mixing"]
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, "extra")

    # "hot" keeps 17 rows: the mean source size (16) plus the first slot of a period the other sources cannot fill.
    assert Counter(row["source"] for row in mixed_rows) == {
        "hot": 17,
        "small0": 11,
        "small1": 10,
        None: 1,
    }
    assert all(
        row == CLEAN_DOCUMENTS[row["doc_id"]] | extra_columns
        for row in mixed_rows
        if row["doc_id"] < 60
    )


def test_packed_tokens_match_mixed_and_redacted_texts(results, plain_ids):
    tokens_by_doc = dict.fromkeys(ids(results["source_mixing"]), ())
    for piece in sorted(results["packing"], key=lambda piece: piece["piece"]):
        tokens_by_doc[piece["doc_id"]] += struct.unpack(
            f"<{piece['length']}I", piece["ids"]
        )

    assert tokens_by_doc == {
        row["doc_id"]: (*plain_ids(row["text"]), 2) for row in results["source_mixing"]
    }


def test_run_without_broadcasts_gives_same_result(
    spark, without_broadcasts, results, tmp_path
):
    packed_df = corpus_pipeline.run(
        spark, write_corpus_table(tmp_path, "documents", CORPUS)
    )

    assert collect_sorted_tuples(packed_df) == sorted(
        tuple(piece.values()) for piece in results["packing"]
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus_table(tmp_path, "documents", [])
    ).isEmpty()


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 3, 3]),
        ("near_duplicates", [1, 2, 3]),
        ("secret_scan", [None, 1, 2, 3, 3]),
        ("source_mixing", [1, 2, 3]),
        ("packing", [1, 2, 3]),
    ],
)
def test_each_stage_handles_nulls_and_duplicates_in_isolation(spark, name, kept):
    documents_df = make_documents_df(
        spark,
        [
            {"doc_id": 1},
            make_document(2, ""),
            *[make_document(3, "word")] * 2,
            make_document(None, "other"),
        ],
    )

    assert collect_sorted_tuples(
        dict(corpus_pipeline.STAGES)[name](spark, documents_df, ""), "doc_id"
    ) == [(doc_id,) for doc_id in kept]
