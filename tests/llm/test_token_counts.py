"""Tests for incrementally maintained token totals against a full recount of the current documents."""

from collections import Counter

import pytest

from orderlens.llm.token_counts import TokenLedger
from orderlens.llm.tokenizer import TokenizerFile
from orderlens.sources.tables import PartitionedTable
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    generate_text,
    make_documents_df_from_texts,
    with_conflicting_columns,
)
from tests.support.builders import collect_sorted_tuples


@pytest.fixture
def ledger(spark, storage):
    return TokenLedger(spark, storage)


def test_totals_reflect_inserts_deletes_and_updates(
    spark, like_a_cluster, ledger, tokenizer, plain_ids
):
    initial_rows = [
        make_document(
            doc_id, generate_text(doc_id), source="web" if doc_id else "books"
        )
        for doc_id in range(9)
    ]
    edge_case_rows = [
        make_document(20, None, None, None),
        make_document(21, "", None),
        make_document(22, generate_text(1, 50_000)),
    ]
    batches = [
        (
            [
                *initial_rows,
                *edge_case_rows,
                initial_rows[1],
                make_document(None, "no id"),
            ],
            [],
        ),
        (
            [
                make_document(1, "shorter"),
                make_document(2, generate_text(2), "bb", "code"),
                make_document(30, "new"),
            ],
            [0, 3, 3, 99, None],
        ),
        (
            [
                make_document(0, "back again"),
                make_document(1, "deleted and inserted at once"),
            ],
            [1, 2, 3, 20],
        ),
        ([], []),
    ]
    current_documents, expected_totals = {}, {}
    for batch_id, (upserts, deletes) in enumerate(batches):
        changes = {
            "upserts": upserts,
            "deletes": [make_document(doc_id, None) for doc_id in deletes],
        }
        change_dfs = {
            change_type: with_conflicting_columns(make_documents_df(spark, rows))
            for change_type, rows in changes.items()
        }
        assert ledger.apply(str(batch_id), [tokenizer], **change_dfs)

        current_documents = {
            doc_id: row
            for doc_id, row in current_documents.items()
            if doc_id not in deletes
        }
        current_documents |= {
            row["doc_id"]: row for row in upserts if row["doc_id"] is not None
        }
        doc_counts, token_counts = Counter(), Counter()
        for row in current_documents.values():
            doc_counts[row["source"], row["lang"]] += 1
            token_counts[row["source"], row["lang"]] += len(plain_ids(row["text"]))
        expected_totals[str(batch_id)] = {
            (*group, tokenizer.version, doc_counts[group], token_counts[group])
            for group in doc_counts
        }

    assert {
        batch_id: set(collect_sorted_tuples(ledger.totals(as_of=batch_id)))
        for batch_id in expected_totals
    } == expected_totals
    assert collect_sorted_tuples(ledger.journal().filter("doc_id = 3"), "n_docs") == [
        (-1,),
        (1,),
    ]


def test_batches_are_atomic_and_idempotent(spark, ledger, tokenizer, monkeypatch):
    original_commit = PartitionedTable.commit

    def fail_before_final_commit(table, draft):
        if table.path.endswith("batches"):
            raise RuntimeError("stopped on purpose")
        original_commit(table, draft)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(PartitionedTable, "commit", fail_before_final_commit)
        ledger.apply(
            "a", [tokenizer], upserts=make_documents_df_from_texts(spark, "one two")
        )
    assert ledger.totals().isEmpty() and ledger.journal().isEmpty()
    with pytest.raises(KeyError):
        ledger.totals(as_of="a")

    assert ledger.apply(
        "a", [tokenizer], upserts=make_documents_df_from_texts(spark, "one two")
    )
    assert ledger.apply(
        "b", [tokenizer], upserts=make_documents_df_from_texts(spark, "one two three")
    )
    assert not ledger.apply(
        "a", [tokenizer], upserts=make_documents_df_from_texts(spark, "one two")
    )
    assert collect_sorted_tuples(ledger.totals(), "n_docs", "n_tokens") == [(1, 3)]


def test_tracks_totals_per_tokenizer_and_applies_deletes_to_all(
    spark, ledger, tokenizer, tokenizer_dir
):
    new_tokenizer = TokenizerFile(tokenizer_dir / "word_bpe_49k.json")
    documents_df = make_documents_df_from_texts(spark, "one   two", "three")
    ledger.apply("old", [tokenizer], upserts=documents_df)
    ledger.apply("new", [new_tokenizer], upserts=documents_df)
    ledger.apply("delete", [], deletes=documents_df.filter("doc_id = 1"))

    assert collect_sorted_tuples(ledger.totals().drop("source", "lang")) == [
        (tokenizer.version, 1, 4),
        (new_tokenizer.version, 1, 2),
    ]
