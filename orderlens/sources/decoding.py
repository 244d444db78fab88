"""Extract cell text from a workbook or CSV file. Casting, validation and rejection happen in Spark.

This module runs on executors and imports only the standard library.
"""

from __future__ import annotations

import codecs
import csv
import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

DECODING_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    csv.Error,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
"""Exceptions that the readers can raise on corrupt input."""

# Only LF and CRLF terminate a record, but the csv module also splits on a bare CR. Mask bare CRs
# with a surrogate code point, which cannot occur in decoded UTF-8.
_BARE_CR_PATTERN = re.compile(r"\r(?!\n|\Z)")
_CR_PLACEHOLDER = "\ud800"

Row = tuple[int, dict[int, str]]
"""A row number and the row's non-empty cells, keyed by column index."""


class NumericCell(str):
    """String value of a cell that the workbook stores as a number rather than as text."""


def normalize_header(header: str) -> str:
    """Trim and lowercase a header, replacing spaces with underscores."""
    return header.strip().lower().replace(" ", "_")


def iter_csv_rows(content: bytes) -> Iterator[Row]:
    """Yield the records of a UTF-8 CSV file, numbered from 1. Each must match the header's field count."""
    csv.field_size_limit(sys.maxsize)
    lines = (
        _BARE_CR_PATTERN.sub(_CR_PLACEHOLDER, line.decode())
        for line in io.BytesIO(content.removeprefix(codecs.BOM_UTF8))
    )
    field_count = None
    for row_no, fields in enumerate(filter(None, csv.reader(lines, strict=True)), 1):
        field_count = field_count or len(fields)
        if len(fields) != field_count:
            raise csv.Error(
                f"record {row_no} has {len(fields)} fields, the header has {field_count}"
            )
        yield row_no, {
            col_index: text.replace(_CR_PLACEHOLDER, "\r")
            for col_index, text in enumerate(fields)
            if text
        }


def iter_workbook_rows(content: bytes) -> Iterator[Row]:
    """Lazily yield the rows of a workbook's first sheet (by tab order)."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_part, strings_part = _locate_parts(archive)
        shared_strings = (
            [
                _extract_rich_text(item)
                for item in _iter_elements(archive, strings_part, "si")
            ]
            if strings_part
            else []
        )
        row_no = 0
        for row in _iter_elements(archive, sheet_part, "row"):
            row_no = int(row.get("r", row_no + 1))
            cells, col_index = {}, -1
            for cell in row:
                col_index = (
                    _parse_column_index(cell.get("r"))
                    if cell.get("r")
                    else col_index + 1
                )
                if text := _extract_cell_text(cell, shared_strings):
                    cells[col_index] = text
            yield row_no, cells


def _locate_parts(archive: zipfile.ZipFile) -> tuple[str, str | None]:
    """Return the archive paths of the first sheet and the optional shared strings table."""
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    parts = {
        rel.attrib["Id"]: posixpath.normpath(
            posixpath.join("/xl", rel.attrib["Target"])
        )[1:]
        for rel in rels
    }
    first_sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )[0]
    sheet_rel_id = {_local_name(name): value for name, value in first_sheet.items()}[
        "id"
    ]
    strings_parts = (
        parts[rel.attrib["Id"]]
        for rel in rels
        if rel.attrib["Type"].endswith("/sharedStrings")
    )
    return parts[sheet_rel_id], next(
        (name for name in strings_parts if name in archive.namelist()), None
    )


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag_name: str
) -> Iterator[ElementTree.Element]:
    suffix = "}" + tag_name
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


def _parse_column_index(cell_ref: str) -> int:
    col_no = 0
    for letter in cell_ref.rstrip("0123456789"):
        col_no = col_no * 26 + ord(letter) - ord("A") + 1
    return col_no - 1


def _extract_rich_text(item: ElementTree.Element) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic guides."""
    nodes = (
        node
        for child in item
        if not child.tag.endswith("}rPh")
        for node in child.iter()
    )
    return "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))


def _extract_cell_text(
    cell: ElementTree.Element, shared_strings: list[str]
) -> str | None:
    for child in cell:
        if child.tag.endswith("}is"):
            return _extract_rich_text(child)
        if child.tag.endswith("}v") and child.text:
            match cell.get("t", "n"):
                case "s":
                    return shared_strings[int(child.text)]
                case "n":
                    return _normalize_number(child.text)
                case "b":
                    return "TRUE" if child.text == "1" else "FALSE"
                case _:
                    return child.text
    return None


def _normalize_number(raw_value: str) -> NumericCell:
    """Convert a number to its shortest plain decimal form: ``1.2E3`` to 1200, ``0.51300000000000001`` to 0.513."""
    integer_part, _, fractional_part = raw_value.partition(".")
    if integer_part.removeprefix("-").isdigit() and not fractional_part.strip("0"):
        return NumericCell(int(integer_part))
    return NumericCell(format(Decimal(repr(float(raw_value))).normalize(), "f"))
