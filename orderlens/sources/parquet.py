"""Readers for Parquet inputs with explicit schemas."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from orderlens.errors import MissingSourceError
from orderlens.schemas import INPUT_TABLE_SCHEMAS, SOURCE_LINE_SCHEMA
from orderlens.sources.decoding import normalize_header

logger = logging.getLogger(__name__)


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None
) -> DataFrame:
    """Read a Parquet file or directory. Missing columns are null; the schema is inferred if ``schema`` is None."""
    try:
        return spark.read.load(path, "parquet", schema)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingSourceError(f"there is no source at {path}") from error
        raise


def read_source(spark: SparkSession, path: str) -> DataFrame:
    """Read raw invoice lines, keeping source column names and applying declared types to matching columns.

    Name matching ignores case and surrounding whitespace. Files in a directory may use different variants
    of a name or omit columns. A table without an invoice date column is rejected, because it would be read
    as all nulls and empty the warehouse.
    """
    base_schema = read_parquet(spark, path, None).schema
    base_names = {name.lower() for name in base_schema.names}
    extra_fields = [
        field
        for field in _infer_merged_schema(spark, path)
        if field.name.lower() not in base_names
    ]
    source_schema = StructType([*base_schema, *extra_fields])
    headers = [normalize_header(name) for name in source_schema.names]
    if "invoicedate" not in headers:
        raise MissingSourceError(
            f"{path} holds no invoice lines: it has no invoicedate column"
        )
    declared_types = {field.name: field.dataType for field in SOURCE_LINE_SCHEMA}
    fields = [
        StructField(field.name, declared_types.get(header, field.dataType))
        for field, header in zip(source_schema, headers)
    ]
    lines = read_parquet(spark, path, StructType(fields))
    for field, header in zip(extra_fields, headers[len(base_schema) :]):
        canonical_name = source_schema.names[headers.index(header)]
        if header in declared_types and field.name != canonical_name:
            lines = lines.withColumn(
                canonical_name, coalesce(canonical_name, field.name)
            ).drop(field.name)
    return lines


def _infer_merged_schema(spark: SparkSession, path: str) -> StructType:
    """Merge the schemas of all files, reading footers on the executors. Return an empty schema if types conflict."""
    try:
        return spark.read.parquet(path, mergeSchema=True).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        logger.warning(
            "the files at %s differ in their types, so only one file's column names are read",
            path,
        )
        return StructType()


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in ``INPUT_TABLE_SCHEMAS`` from a data directory."""
    return read_parquet(spark, table_path(data_dir, name), INPUT_TABLE_SCHEMAS[name])


def create_file_stream_reader(
    spark: SparkSession, files_per_trigger: int
) -> DataStreamReader:
    """Create a file stream reader that overrides Spark's default of skipping files older than a week."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_trigger, maxFileAge="36500d"
    )
