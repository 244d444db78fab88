"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas.

Each batch tokenizes only its upserted texts. Counts for deleted or replaced documents are retracted using
a journal of earlier counts, so a delete requires only an id::

    ledger = TokenLedger(spark, "/data/token_counts")
    ledger.apply("crawl-1", [TokenizerFile()], upserts=crawl)
    ledger.apply("takedown-7", [TokenizerFile()], deletes=ids)
    ledger.totals().show()
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, inline, lit
from pyspark.sql.types import ArrayType

from orderlens.llm.rows import TextAnnotator, annotate, deduplicate_by_id
from orderlens.llm.tokenizer import TokenizerFile
from orderlens.operators.frames import (
    literal_rows,
    prepare_lookup_join,
    repartition_small_input,
)
from orderlens.schemas import LONG, STRING, record
from orderlens.sources.tables import PartitionedTable

GROUP_KEY = ("source", "lang", "tokenizer_version")
TOTALS_SCHEMA = record(
    source=STRING, lang=STRING, tokenizer_version=STRING, n_docs=LONG, n_tokens=LONG
)
DELTA_SCHEMA = record(TOTALS_SCHEMA, doc_id=LONG)

_DOCUMENT_SCHEMA = record(doc_id=LONG, text=STRING, source=STRING, lang=STRING)


class TokenLedger:
    """Manages three tables under ``path``: a journal of per-document deltas, the totals, and the committed batches.

    A batch writes its deltas and new totals first, then commits by writing its id. Nothing is visible until
    the commit, so a failed batch can safely be retried. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._journal = PartitionedTable(spark, f"{path}/journal", DELTA_SCHEMA)
        self._totals = PartitionedTable(spark, f"{path}/totals", TOTALS_SCHEMA)
        self._batches = PartitionedTable(
            spark, f"{path}/batches", record(batch_id=STRING)
        )

    def apply(
        self,
        batch_id: str,
        tokenizers: Sequence[TokenizerFile],
        *,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Commit a batch idempotently. Return True if applied, or False if ``batch_id`` was already committed.

        ``deletes`` (``doc_id``) are removed from the totals of every tokenizer version; unknown ids are ignored.
        Then ``upserts`` (``doc_id``, ``text``, ``source``, ``lang``) are counted with each of the ``tokenizers``: a
        new id is inserted, and an existing id has its count and group replaced for those versions.

        Texts are counted without truncation or added special tokens; a null or empty text is a document with zero
        tokens. A null source or language forms its own group. Rows with a null id are dropped and the rest
        deduplicated by id. Empty inputs leave the totals unchanged, and other columns are ignored.
        """
        if self._part_of(batch_id) is not None:
            return False
        empty_df = literal_rows(self._spark, _DOCUMENT_SCHEMA)
        upserts_df = deduplicate_by_id(
            (empty_df if upserts is None else upserts).select(*_DOCUMENT_SCHEMA.names),
            "doc_id",
        )
        deletes_df = (empty_df if deletes is None else deletes).select("doc_id")
        tokenizers_by_version = {
            tokenizer.version: tokenizer for tokenizer in tokenizers
        }

        partition_id = self._batches.next_part()
        deltas_df = _compute_token_deltas(upserts_df, tokenizers_by_version)
        if partition_id > 1:
            deltas_df = deltas_df.unionByName(
                self._retractions(upserts_df, deletes_df, list(tokenizers_by_version))
            )
        self._journal.put(deltas_df, partition_id)
        changes_df = self._journal.read([partition_id]).drop("doc_id")
        self._totals.put(
            _sum_deltas(self.totals().unionByName(changes_df), GROUP_KEY), partition_id
        )
        self._batches.put(
            literal_rows(self._spark, self._batches.schema, [{"batch_id": batch_id}]),
            partition_id,
        )
        return True

    def totals(self, as_of: str | None = None) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per non-empty group after batch ``as_of`` (default: the latest)."""
        if as_of is None:
            return self._totals.read(self._batches.parts()[-1:])
        if (partition_id := self._part_of(as_of)) is None:
            raise KeyError(f"no batch {as_of!r} has been committed")
        return self._totals.read([partition_id])

    def journal(self) -> DataFrame:
        """Return all committed deltas. Summing them by group reproduces the totals."""
        return self._journal.read(self._batches.parts())

    def _part_of(self, batch_id: str) -> int | None:
        batch = (
            self._batches.read(numbered=True)
            .filter(col("batch_id") == batch_id)
            .first()
        )
        return batch["part"] if batch else None

    def _retractions(
        self, upserts_df: DataFrame, deletes_df: DataFrame, versions: Sequence[str]
    ) -> DataFrame:
        """Return the negated current counts of a batch's documents, aggregating only their journal entries."""
        changes_df = deletes_df.withColumn("deleted", lit(True)).union(
            upserts_df.select("doc_id", lit(False))
        )
        affected_ids_df = prepare_lookup_join(
            changes_df.groupBy("doc_id").agg(bool_or("deleted").alias("deleted"))
        )
        entries_df = self.journal().join(affected_ids_df, "doc_id")
        current_df = _sum_deltas(
            entries_df.filter(col("deleted") | col("tokenizer_version").isin(versions)),
            [*GROUP_KEY, "doc_id"],
        )
        return current_df.withColumns(
            {"n_docs": -col("n_docs"), "n_tokens": -col("n_tokens")}
        )


def _compute_token_deltas(
    documents: DataFrame, tokenizers: dict[str, TokenizerFile]
) -> DataFrame:
    """Return one positive delta per document and tokenizer."""

    def make_counter() -> TextAnnotator:
        encoders = {
            version: tokenizer.encoder() for version, tokenizer in tokenizers.items()
        }
        return lambda text: (
            [(version, 1, len(encode(text))) for version, encode in encoders.items()],
        )

    counts_schema = record(
        counts=ArrayType(record(tokenizer_version=STRING, n_docs=LONG, n_tokens=LONG))
    )
    counts_df = annotate(
        repartition_small_input(documents), "text", counts_schema, make_counter
    )
    return counts_df.select("doc_id", "source", "lang", inline("counts"))


def _sum_deltas(deltas_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    totals_df = deltas_df.groupBy(*keys).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    return totals_df.filter(col("n_docs") != 0)
