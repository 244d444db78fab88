"""Naive regex-based reference parser for delivered files. It shares no code with the file scanner."""

from __future__ import annotations

import csv
import html
import io
import re
import zipfile
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from orderlens.schemas import SOURCE_COLUMNS, TEXT_COLUMNS

_NUMERIC_LIMITS = {"quantity": 2**31, "customerid": 2**63, "unitprice": 10**12}


def parse_file_source(file: dict) -> tuple[str, str, str]:
    stem, dot, extension = file["file_name"].rpartition(".")
    return (
        stem.lower(),
        dot + extension,
        re.sub("[^a-z0-9_]", "", file["feed_name"].strip().lower().replace(" ", "_")),
    )


def _extract_xml_text(xml: str) -> str:
    return html.unescape(re.sub("<[^>]*>", "", xml))


def _parse_sheet(content: bytes) -> dict[int, dict]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    relationship_id = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        rf'Id="{relationship_id}"[^>]*Target="([^"]+)"',
        parts["xl/_rels/workbook.xml.rels"],
    )[1]
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    rows: dict[int, dict] = {}
    cells = re.findall(
        r'<c r="(\D+)(\d+)"([^>/]*)>(.*?)</c>', parts[f"xl/{sheet_path}"], re.DOTALL
    )
    for column, row_no, attributes, body in cells:
        text = _extract_xml_text(
            shared_strings[int(_extract_xml_text(body))]
            if 't="s"' in attributes
            else body
        )
        rows.setdefault(int(row_no), {})[column] = (
            text if " t=" in attributes else Decimal(text)
        )
    return rows


def _read_cell_grid(file: dict) -> dict[int, dict]:
    """Return cells keyed by row number and column, or an empty dict if the file cannot be opened."""
    name = file["file_name"].lower()
    content = file["content"] or b""
    if name.endswith(".csv"):
        records = csv.reader(
            io.StringIO(content.decode("utf-8-sig", "replace"), newline="")
        )
        return {
            row_no: dict(enumerate(fields))
            for row_no, fields in enumerate(filter(None, records), 1)
        }
    return (
        _parse_sheet(content)
        if name.endswith(".xlsx") and zipfile.is_zipfile(io.BytesIO(content))
        else {}
    )


def read_headers(file: dict) -> dict:
    cells = _read_cell_grid(file).get(1, {})
    return {
        column: text.strip().lower().replace(" ", "_")
        for column, text in cells.items()
        if text
    }


def _cast_cell(name: str, cell: str | Decimal | None) -> object:
    if name in TEXT_COLUMNS:
        return None if cell in (None, "") else str(cell)
    if cell is None or not str(cell).strip(" "):
        return None
    if name == "invoicedate" and isinstance(cell, Decimal):
        return datetime(1899, 12, 30) + timedelta(seconds=round(cell * 86_400))
    if name == "invoicedate":
        return datetime.fromisoformat(cell)
    number = Decimal(cell)
    if (
        abs(number) >= _NUMERIC_LIMITS[name]
        or not str(cell).isascii()
        or (name != "unitprice" and number % 1)
    ):
        raise ValueError(cell)
    return (
        number.quantize(Decimal("0.000001"), ROUND_HALF_UP)
        if name == "unitprice"
        else int(number)
    )


def read_typed_lines(file: dict) -> dict[int, dict]:
    """Return typed order lines keyed by row number, or an empty dict if the file should be rejected."""
    grid = _read_cell_grid(file)
    columns = {name: column for column, name in reversed(read_headers(file).items())}
    try:
        if file["file_name"].lower().endswith(".csv") and grid:
            file["content"].decode()
            if len({len(cells) for cells in grid.values()}) > 1:
                return {}
        rows = {
            row_no: {
                name: _cast_cell(name, cells.get(columns.get(name)))
                for name in SOURCE_COLUMNS
            }
            for row_no, cells in grid.items()
            if row_no > 1
        }
    except (ValueError, ArithmeticError):
        return {}
    return {
        row_no: row
        for row_no, row in rows.items()
        if any(value is not None for value in row.values())
    }
