"""Declared schemas and a reader for the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, FloatType

from orderlens.schemas import INT, LONG, STRING, record
from orderlens.sources.parquet import read_parquet, table_path

CORPUS_TABLES = {
    "documents": record(
        doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
    ),
    "embeddings": record(vec_id=LONG, embedding=ArrayType(FloatType()), label=INT),
    "labels": record(doc_id=LONG, quality=INT, toxic=INT),
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the declared columns of a table in ``CORPUS_TABLES``, keeping their stored data types."""
    return read_parquet(spark, table_path(data_dir, table_name), None).select(
        *CORPUS_TABLES[table_name].names
    )
