"""Tests for reading and archiving delivered files. Corrupt files are synthetic."""

import re
from decimal import Decimal

import pytest
from pyspark.errors import PythonException

from orderlens.errors import MissingSourceError
from orderlens.jobs.file_load import open_file_log, run_workbook_load
from orderlens.jobs.snapshots import SnapshotArchive
from orderlens.jobs.source_loads import run_source_loads
from orderlens.operators.snapshots import compute_file_digests
from orderlens.plans import files
from orderlens.schemas import DELIVERED_FILE_SCHEMA, SOURCE_COLUMNS
from orderlens.sources.drop_folder import DropFolder, with_content
from orderlens.sources.file_scan import scan_files, scan_headers
from orderlens.sources.parquet import read_table
from tests.support.builders import (
    parse_timestamp,
    csv_from_lines,
    make_delivered_file,
    make_df,
    make_raw_line,
    row_xml,
    read_table_rows,
    collect_sorted_tuples,
    make_workbook,
    workbook_from_xml,
    workbook_from_lines,
    write_table,
)


def scan_contents(spark, *named_contents):
    return scan_files(
        make_df(
            spark,
            DELIVERED_FILE_SCHEMA,
            (
                make_delivered_file(file_id, *file)
                for file_id, file in enumerate(named_contents)
            ),
        )
    )


@pytest.mark.parametrize(
    ("plan", "name", "encode"),
    [
        (files.workbook_scan, "a.XLSX", workbook_from_lines),
        (files.csv_scan, "a.Csv", csv_from_lines),
    ],
)
def test_dirty_lines_round_trip_through_files(
    spark, tiny_dir, tmp_path, plan, name, encode
):
    lines = read_table_rows(tiny_dir, "raw_orders")
    write_table(
        tmp_path,
        "source_files",
        [make_delivered_file(i, name, encode(lines[i::3])) for i in range(3)],
    )
    normalized_rows = (
        tuple(None if row[column] == "" else row[column] for column in SOURCE_COLUMNS)
        for row in lines
    )
    expected = [
        cells for cells in normalized_rows if any(cell is not None for cell in cells)
    ]

    assert sorted(
        collect_sorted_tuples(plan(spark, str(tmp_path)), *SOURCE_COLUMNS), key=repr
    ) == sorted(expected, key=repr)


def test_parses_all_workbook_cell_types(spark):
    header_xml = row_xml(
        1,
        [
            " InvoiceNo ",
            "Description",
            None,
            "UNITPRICE",
            "invoicedate",
            "quantity",
            "invoiceno",
        ],
    )
    rows_xml = """
        <row r="2"><c r="A2"><v>5.36365E5</v></c><c r="B2" t="s"><v>0</v></c><c r="D2"><v>1.0000005</v></c>
            <c r="E2"><v>45296.999999</v></c><c r="F2"><v>12.0</v></c><c r="G2"><v>1</v></c></row>
        <row r="3"><c r="B3" t="s"><v>1</v></c><c r="C3"><v>9</v></c><c r="F3" t="str"><v> </v></c></row>
        <row r="7"><c t="b"><v>1</v></c><c/><c/><c><v>4E-3</v></c><c t="str"><v>2024-01-05T10:00</v></c></row>"""
    shared_strings_xml = "<si><r><t> red</t></r><r><t>\nmug </t></r><rPh><t>reading aid</t></rPh></si><si><t/></si>"
    lines_df = scan_contents(
        spark, ("a.xlsx", workbook_from_xml(header_xml + rows_xml, shared_strings_xml))
    ).lines

    assert collect_sorted_tuples(
        lines_df,
        "row_no",
        "invoiceno",
        "description",
        "unitprice",
        "invoicedate",
        "quantity",
        "country",
    ) == [
        (
            2,
            "536365",
            " red\nmug ",
            Decimal("1.000001"),
            parse_timestamp("2024-01-06"),
            12,
            None,
        ),
        (
            7,
            "TRUE",
            None,
            Decimal("0.004"),
            parse_timestamp("2024-01-05 10:00"),
            None,
            None,
        ),
    ]


def test_csv_quoting_line_endings_and_byte_order_mark(spark):
    content = '﻿\r\n"Description",Quantity\r\n"a,""b""\r\nc", +3 \n\n5" nail,\n,\nbare\rreturn,1'.encode()

    assert collect_sorted_tuples(
        scan_contents(spark, ("a.csv", content)).lines, "description", "quantity"
    ) == [
        ('5" nail', None),
        ('a,"b"\r\nc', 3),
        ("bare\rreturn", 1),
    ]


def test_invalid_file_is_rejected_entirely_with_reason(spark):
    valid_workbook = workbook_from_lines([make_raw_line()])
    rejection_cases = [
        ("a.xlsx", None, "no content"),
        ("a.csv", b"", "no content"),
        ("a.xlsx", valid_workbook[:-30], "unreadable"),
        (
            "a.xlsx",
            workbook_from_xml(row_xml(1, ["country"]) + row_xml(2, ["uk"]) + "<row>"),
            "unreadable",
        ),
        ("a.xlsx", make_workbook(SOURCE_COLUMNS), "no rows"),
        ("a.xlsx", make_workbook(["remark"], ["only unknown columns"]), "no rows"),
        (
            "a.xlsx",
            make_workbook(["quantity"], [1], [2.5]),
            "malformed quantity in row 3",
        ),
        (
            "a.xlsx",
            make_workbook(["invoicedate"], [1e300]),
            "malformed invoicedate in row 2",
        ),
        (
            "a.xlsx",
            make_workbook(["invoicedate"], ["45296"]),
            "malformed invoicedate in row 2",
        ),
        ("a.csv", b"country\nuk\n\xff\n", "unreadable"),
        ("a.csv", b"country,quantity\nuk,1\nuk\n", "unreadable: record 3 has 1 fields"),
        ("a.csv", b'country\nuk\n"cut sho', "unreadable"),
    ]
    result = scan_contents(
        spark,
        *(case[:2] for case in rejection_cases),
        ("a.xlsx", valid_workbook),
        ("a.txt", valid_workbook),
    )
    *rejected_entries, landed_entry = collect_sorted_tuples(
        result.log, "file_id", "status", "landed_rows", "reason"
    )

    for (_, status, row_count, reason), (_, _, expected_reason) in zip(
        rejected_entries, rejection_cases, strict=True
    ):
        assert (status, row_count) == ("refused", 0) and reason.startswith(
            expected_reason
        )
    assert landed_entry == (len(rejection_cases), "landed", 1, None)
    assert collect_sorted_tuples(result.lines, "file_id") == [(len(rejection_cases),)]


def test_headers_are_reported_regardless_of_data_rows(spark, tmp_path):
    write_table(
        tmp_path,
        "source_files",
        [
            make_delivered_file(
                1,
                "a.xlsx",
                make_workbook(
                    [*SOURCE_COLUMNS[:6], "Customer ID", None, " COUNTRY\t", "country"]
                ),
            ),
            make_delivered_file(
                2, "a.csv", ",".join(SOURCE_COLUMNS).encode() + b"\n\xff,ragged"
            ),
            make_delivered_file(3, "a.csv", b""),
            make_delivered_file(4, "a.xlsx", b"not a workbook"),
            make_delivered_file(5, "a.txt", b"country"),
        ],
    )
    common_headers = ",".join(SOURCE_COLUMNS[:6])

    assert collect_sorted_tuples(files.header_alignment(spark, str(tmp_path))) == [
        (
            1,
            f"{common_headers},customer_id,country,country",
            "customerid",
            "customer_id,country",
        ),
        (2, f"{common_headers},customerid,country", "", ""),
    ]


def test_drop_folder_round_trips_delivered_files(spark, awkward_dir, tmp_path):
    source_files_df = read_table(spark, awkward_dir, "source_files")
    folder = DropFolder(spark, str(tmp_path / "drop here"))
    with pytest.raises(MissingSourceError):
        folder.listing()
    folder.deliver(source_files_df)

    assert collect_sorted_tuples(
        with_content(folder.listing()), *DELIVERED_FILE_SCHEMA.names
    ) == collect_sorted_tuples(source_files_df)


def test_plain_folder_is_loaded_snapshotted_and_logged(spark, tmp_path, storage):
    feed_dir = tmp_path / "drop" / "Main Desk"
    feed_dir.mkdir(parents=True)
    contents = {
        "North Shop.xlsx": workbook_from_lines(
            [make_raw_line("1"), make_raw_line("2")]
        ),
        "south.xlsx": make_workbook(["till"], [4]),
    }
    for name, content in contents.items():
        (feed_dir / name).write_bytes(content)

    assert run_workbook_load(spark, str(feed_dir.parent), storage).warehouse_rows == 2
    assert collect_sorted_tuples(
        SnapshotArchive(spark, storage).snapshots(),
        "source_name",
        "feed_slug",
        "content",
    ) == [
        ("north shop", "main_desk", contents["North Shop.xlsx"]),
        ("south", "main_desk", contents["south.xlsx"]),
    ]
    assert collect_sorted_tuples(
        open_file_log(spark, storage).read(),
        "status",
        "missing_columns",
        "extra_columns",
    ) == [
        ("landed", [], []),
        ("refused", list(SOURCE_COLUMNS), ["till"]),
    ]


def test_snapshots_resume_from_storage_and_are_idempotent(spark, storage):
    versions = (
        make_delivered_file(file_id, "a.csv", text.encode())
        for file_id, text in enumerate("AABBA")
    )
    listing_df = files.restore_drop_folder(
        make_df(spark, DELIVERED_FILE_SCHEMA, versions)
    ).listing()
    archive = SnapshotArchive(spark, storage)
    for batch_df in (listing_df.filter("file_id < 3"), listing_df, listing_df):
        archive.record(batch_df)

    assert collect_sorted_tuples(
        archive.sightings(), "file_id", "snapshot_no", "snapshot_file_id"
    ) == [
        (0, 1, 0),
        (1, 1, 0),
        (2, 2, 2),
        (3, 2, 2),
        (4, 3, 4),
    ]
    assert collect_sorted_tuples(archive.snapshots(), "snapshot_no", "content") == [
        (1, b"A"),
        (2, b"B"),
        (3, b"A"),
    ]


def test_second_run_skips_processed_files(spark, tmp_path, storage, like_a_cluster):
    folder = DropFolder(spark, str(tmp_path / "drop"))
    archive = SnapshotArchive(spark, storage)
    for file_id in (1, 2):
        folder.deliver(
            make_df(
                spark,
                DELIVERED_FILE_SCHEMA,
                [
                    make_delivered_file(
                        file_id,
                        "a.xlsx",
                        workbook_from_lines([make_raw_line(str(file_id))]),
                    )
                ],
            )
        )
        archive.record(folder.listing())
        assert collect_sorted_tuples(
            run_source_loads(spark, folder.path, storage), "file_id", "status"
        ) == [(file_id, "success")]
        for processed_file in tmp_path.glob("drop/files/*/*"):
            processed_file.write_bytes(b"opening this would fail the run")

    assert collect_sorted_tuples(archive.snapshots(), "snapshot_no") == [(1,), (2,)]


def test_detects_file_overwritten_after_listing(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(b"old")
    listing_df = DropFolder(spark, str(tmp_path)).listing()
    assert collect_sorted_tuples(with_content(listing_df), "content") == [(b"old",)]

    (tmp_path / "a.csv.gz").write_bytes(b"new")
    assert collect_sorted_tuples(with_content(listing_df, lenient=True), "content") == [
        (None,)
    ]
    with pytest.raises(PythonException, match="overwritten"):
        with_content(listing_df).collect()


def test_file_content_is_not_shuffled(spark, awkward_dir, like_a_cluster, capsys):
    listing_df = files.restore_drop_folder(
        read_table(spark, awkward_dir, "source_files")
    ).listing()
    selected_df = with_content(
        listing_df.join(listing_df.filter("file_id = 1"), "file_id", "left_anti")
    )

    for result_df in (scan_headers(selected_df), compute_file_digests(selected_df)):
        result_df.explain()
        plan_after_read, _ = capsys.readouterr().out.split("ArrowEvalPython")
        assert not re.search("Exchange|Sort|Join", plan_after_read)
