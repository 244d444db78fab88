"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes ``(spark, documents, data_dir)`` and depends only on its input documents, so it can be
rerun from the previous stage's stored output. All stages except the last preserve the input columns, and
extra columns pass through unchanged regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, size, struct, when

from orderlens.llm.components import Lookup
from orderlens.llm.jaccard_join import jaccard_join
from orderlens.llm.language_id import fit_dictionaries, identify_languages
from orderlens.llm.mixing import capped_weights, mix_sources
from orderlens.llm.packing import tokenize_and_split, pack_pieces
from orderlens.llm.plans import END_OF_DOCUMENT_ID
from orderlens.llm.rows import deduplicate_by_id
from orderlens.llm.secret_scan import redact_secrets
from orderlens.llm.tokenizer import TokenizerFile
from orderlens.operators.frames import repartition_small_input


def _select_with_row_struct(documents: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct of all input columns, so operator outputs cannot overwrite them."""
    return documents.select(*columns, struct("*").alias("row"))


def keep_identified_languages(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified by dictionaries fitted on the tagged documents.

    Null or empty texts, texts with no letters and ties between languages are dropped. If no document is tagged,
    all rows are dropped. A null ``lang`` is filled with the predicted language. Duplicate rows are kept.
    """
    identified_df = identify_languages(
        _select_with_row_struct(repartition_small_input(documents), "text"),
        fit_dictionaries(documents),
    )
    tagged_row = col("row").withField("lang", coalesce("row.lang", "lang_pred"))
    return (
        identified_df.filter(~col("rejected"))
        .withColumn("row", tagged_row)
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster linked by a Jaccard similarity of at least 0.8 on 5-word shingles.

    Null and blank texts never match and are kept. Rows with a null id are dropped and the rest deduplicated by id.
    """
    documents = deduplicate_by_id(documents, "doc_id")
    duplicate_ids = Lookup(
        jaccard_join(documents).filter(~col("kept")).select("doc_id")
    )
    deduplicated_df = _select_with_row_struct(documents, "doc_id").join(
        duplicate_ids.side(), "doc_id", "left_anti"
    )
    return deduplicated_df.select("row.*")


def mask_secrets(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Mask every secret and update ``n_chars``. No rows are dropped, and rows without secrets are unchanged."""
    redacted_df = redact_secrets(
        _select_with_row_struct(repartition_small_input(documents), "text")
    )
    masked_row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return redacted_df.withColumn(
        "row", when(size("secrets") > 0, masked_row).otherwise(col("row"))
    ).select("row.*")


def balance_sources(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Return documents in mixture order, with each source's weight capped at the mean source size.

    Excess documents from larger sources are dropped. A null source is treated as its own source, and the text
    is not used. Rows with a null id are dropped and the rest deduplicated by id.
    """
    documents = deduplicate_by_id(documents, "doc_id")
    slots = Lookup(
        mix_sources(documents, capped_weights(documents))
        .filter("selected")
        .select("doc_id", "slot")
    )
    return (
        _select_with_row_struct(documents, "doc_id")
        .join(slots.side(), "doc_id")
        .orderBy("slot")
        .select("row.*")
    )


def pack_sequences(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token ``ids``, checksum and sequence position.

    A null or empty text produces only the end-of-document token. Rows with a null id are dropped and the
    rest deduplicated by id.
    """
    pieces_df = tokenize_and_split(documents, TokenizerFile(), END_OF_DOCUMENT_ID)
    packed_df = pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")))
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )
