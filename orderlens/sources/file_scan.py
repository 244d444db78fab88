"""Parse delivered workbooks and CSV files into typed invoice lines.

Spark has no workbook data source, and its CSV source applies one header to all files. Tasks therefore
decode their files into cell text, in bounded Arrow batches, and Spark handles casting and validation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    lit,
    lower,
    min_by,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from orderlens.functions.parsing import excel_serial_to_timestamp
from orderlens.functions.text import file_extension
from orderlens.operators.alignment import coerce_cells, extra_headers, missing_headers
from orderlens.operators.frames import prepare_lookup_join
from orderlens.schemas import (
    CELL_TEXT_SCHEMA,
    BOOLEAN,
    INT,
    LONG,
    SOURCE_COLUMNS,
    STRING,
    record,
)
from orderlens.session import materialize_as_table
from orderlens.sources import decoding

WORKBOOK, CSV = ".xlsx", ".csv"
LANDED = "landed"
REFUSED = "refused"
IGNORED = "ignored"

# Serialize the decoders with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(decoding)

_ROWS_PER_BATCH = 10_000
_DECODED_ROW_SCHEMA = record(
    record(file_id=LONG, row_no=INT),
    CELL_TEXT_SCHEMA,
    serial_date=BOOLEAN,
    headers=ArrayType(STRING),
    error=STRING,
)


@dataclass(frozen=True)
class FileScan:
    """Scan result: ``lines`` from valid files, keyed by ``file_id`` and ``row_no``, and one ``log`` row per file."""

    lines: DataFrame
    log: DataFrame


def get_file_extension() -> Column:
    """Return the lowercase extension of the ``file_name`` column."""
    return lower(file_extension(col("file_name")))


def scan_files(files_df: DataFrame) -> FileScan:
    """Parse the workbooks and CSV files in ``files_df``, skipping other file types.

    Each file is accepted or rejected as a whole. It is rejected if it cannot be fully read, contains
    a malformed value, or has no row with a non-null source column.
    """
    cells_df = _decode_files(files_df, headers_only=False)
    date_text = col("invoicedate")
    date_from_serial = when(
        col("serial_date"),
        excel_serial_to_timestamp(date_text.try_cast("double")).cast("string"),
    )
    typed_df = materialize_as_table(
        coerce_cells(
            cells_df.withColumn("invoicedate", coalesce(date_from_serial, date_text))
        )
    )

    has_value = greatest(*(col(name).isNotNull() for name in SOURCE_COLUMNS))
    malformed_row = when(col("malformed_columns") != "", col("row_no"))
    file_stats_df = typed_df.groupBy("file_id").agg(
        count_if(has_value).alias("rows"),
        F.max("invoicedate").alias("latest"),
        F.min(malformed_row).alias("malformed_row"),
        min_by("malformed_columns", malformed_row).alias("malformed_columns"),
        F.max("headers").alias("headers"),
        F.max("error").alias("error"),
    )
    rejection_reason = coalesce(
        "error",
        concat(
            lit("malformed "), "malformed_columns", lit(" in row "), "malformed_row"
        ),
        when(col("rows") == 0, "no rows"),
    )
    is_valid = rejection_reason.isNull()
    log_df = materialize_as_table(
        file_stats_df.select(
            "file_id",
            when(is_valid, LANDED).otherwise(REFUSED).alias("status"),
            rejection_reason.alias("reason"),
            when(is_valid, col("rows")).otherwise(0).alias("landed_rows"),
            when(is_valid, col("latest")).alias("latest_invoicedate"),
            missing_headers(col("headers")).alias("missing_columns"),
            extra_headers(col("headers")).alias("extra_columns"),
        )
    )
    rejected_ids_df = prepare_lookup_join(
        log_df.where(col("status") == REFUSED).select("file_id")
    )
    lines_df = typed_df.where(has_value).join(rejected_ids_df, "file_id", "left_anti")
    return FileScan(lines_df.select("file_id", "row_no", *SOURCE_COLUMNS), log_df)


def scan_headers(files_df: DataFrame) -> DataFrame:
    """Return the normalized ``headers`` of each workbook and CSV file with a readable header row."""
    return (
        _decode_files(files_df, headers_only=True)
        .where(col("headers").isNotNull())
        .select("file_id", "headers")
    )


def _decode_files(files_df: DataFrame, headers_only: bool) -> DataFrame:
    """Decode each file into its data rows, followed by a trailer record with its headers and any error."""
    readers = {WORKBOOK: decoding.iter_workbook_rows, CSV: decoding.iter_csv_rows}
    arrow_schema = to_arrow_schema(_DECODED_ROW_SCHEMA)

    def iter_records(file_id: int, kind: str, content: bytes | None) -> Iterator[dict]:
        trailer = {"file_id": file_id, "error": None if content else "no content"}
        col_indices: dict[str, int] = {}
        try:
            for row_no, cells in readers[kind](content) if content else ():
                if row_no == 1:
                    headers = [
                        (decoding.normalize_header(cells[col_index]), col_index)
                        for col_index in sorted(cells)
                    ]
                    trailer["headers"] = [name for name, _ in headers]
                    col_indices = {
                        name: col_index
                        for name, col_index in reversed(headers)
                        if name in SOURCE_COLUMNS
                    }
                if headers_only:
                    break
                if row_no > 1:
                    line = {
                        name: cells.get(col_index)
                        for name, col_index in col_indices.items()
                    }
                    is_serial_date = isinstance(
                        line.get("invoicedate"), decoding.NumericCell
                    )
                    yield line | {
                        "file_id": file_id,
                        "row_no": row_no,
                        "serial_date": is_serial_date,
                    }
        except decoding.DECODING_ERRORS as error:
            trailer["error"] = f"unreadable: {error}"
        yield trailer

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (file for batch in batches for file in batch.to_pylist())
        for rows in batched(
            (row for file in files for row in iter_records(**file)), _ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    supported_df = files_df.select(
        "file_id", get_file_extension().alias("kind"), "content"
    ).where(col("kind").isin(*readers))
    return supported_df.mapInArrow(decode_batches, _DECODED_ROW_SCHEMA)
