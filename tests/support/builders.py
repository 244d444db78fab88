"""Builders for small test rows, tables and files. All data is synthetic."""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlens.schemas import INPUT_TABLE_SCHEMAS, SOURCE_COLUMNS

_SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def parse_timestamp(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def make_raw_line(
    invoiceno: str | None = "100",
    time: str | None = "2024-01-05 10:00",
    price: str | None = "1",
    **overrides,
) -> dict:
    """Build a raw order line with valid defaults."""
    return {
        "invoiceno": invoiceno,
        "stockcode": "A1",
        "description": "X",
        "quantity": 1,
        "invoicedate": parse_timestamp(time),
        "unitprice": price and Decimal(price),
        "customerid": 1,
        "country": "uk",
    } | overrides


def make_warehouse_line(
    customerid: int, invoiceno: str, time: str, revenue: str = "1", stockcode: str = "A"
) -> dict:
    """Build a warehouse order line with revenue and a placeholder row hash."""
    row_key = f"{customerid}/{invoiceno}/{time}/{stockcode}"
    warehouse_fields = {"revenue": Decimal(revenue), "row_hash": row_key}
    return (
        make_raw_line(invoiceno, time, customerid=customerid, stockcode=stockcode)
        | warehouse_fields
    )


def make_delivered_file(
    file_id: int,
    file_name: str,
    content: bytes | None,
    time: str = "2024-12-01",
    feed: str = "Main Desk",
) -> dict:
    return {
        "file_id": file_id,
        "file_name": file_name,
        "feed_name": feed,
        "received_at": parse_timestamp(time),
        "content": content,
    }


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_table(data_dir: Path, name: str, rows: Iterable[Mapping]) -> str:
    path = str(data_dir / f"{name}.parquet")
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLE_SCHEMAS[name])),
        path,
    )
    return path


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def workbook_from_xml(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build an XLSX workbook with the given rows in its first sheet.

    That sheet is stored as sheet2.xml to catch readers that assume sheet1.xml comes first.
    """
    parts = {
        "xl/workbook.xml": f"""<workbook xmlns="{_SHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>
            <sheet name="Lines" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"""<Relationships>
            <Relationship Id="a" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="b" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="/xl/worksheets/sheet2.xml"/>
            <Relationship Id="c" Type="{_RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="sharedStrings.xml"/></Relationships>""",
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SHEET_NAMESPACE}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f"""<worksheet xmlns="{_SHEET_NAMESPACE}">
            <sheetData>{rows_xml}</sheetData></worksheet>""",
        "xl/sharedStrings.xml": f'<sst xmlns="{_SHEET_NAMESPACE}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def row_xml(row_no: int, values: Sequence) -> str:
    def build_cell_xml(address: str, value: object) -> str:
        if isinstance(value, datetime):
            value = (value - datetime(1899, 12, 30)).total_seconds() / 86_400
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value, {"\r": "&#13;"})}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    cells = (
        build_cell_xml(f"{chr(ord('A') + index)}{row_no}", value)
        for index, value in enumerate(values)
    )
    return f'<row r="{row_no}">{"".join(cells)}</row>'


def make_workbook(*rows: Sequence) -> bytes:
    return workbook_from_xml(
        "".join(row_xml(row_no, values) for row_no, values in enumerate(rows, 1))
    )


def workbook_from_lines(lines: Iterable[Mapping]) -> bytes:
    return make_workbook(
        SOURCE_COLUMNS, *([row[name] for name in SOURCE_COLUMNS] for row in lines)
    )


def csv_from_lines(lines: Iterable[Mapping]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [SOURCE_COLUMNS, *([row[name] for name in SOURCE_COLUMNS] for row in lines)]
    )
    return buffer.getvalue().encode()
