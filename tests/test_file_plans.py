"""Tests that compare the file-reading plans with the reference parser on the delivered files."""

from collections import Counter, defaultdict

import pytest

from orderlens.plans import files, loads, streams
from tests.support import brute_force
from tests.support.builders import read_table_rows, collect_sorted_tuples
from tests.support.plain_files import read_headers, read_typed_lines, parse_file_source


@pytest.fixture(scope="module")
def delivered(medium_dir):
    """Return all source files in arrival order, each with its parsed ``lines``."""
    source_files = sorted(
        read_table_rows(medium_dir, "source_files"),
        key=lambda file: (file["received_at"], file["file_id"]),
    )
    return [file | {"lines": read_typed_lines(file)} for file in source_files]


def filter_by_extension(source_files, extension):
    return [
        file for file in source_files if file["file_name"].lower().endswith(extension)
    ]


def test_workbook_scan(spark, medium_dir, delivered):
    workbooks = filter_by_extension(delivered, ".xlsx")
    expected = [
        (file["file_id"], row_no, *row.values())
        for file in workbooks
        for row_no, row in file["lines"].items()
    ]

    assert collect_sorted_tuples(files.workbook_scan(spark, medium_dir)) == sorted(
        expected
    )


def test_csv_scan(spark, medium_dir, delivered):
    csv_files = filter_by_extension(delivered, ".csv")
    expected = Counter(
        (file["file_id"], *row.values())
        for file in csv_files
        for row in file["lines"].values()
    )

    assert Counter(collect_sorted_tuples(files.csv_scan(spark, medium_dir))) == expected


def test_file_report(spark, medium_dir, delivered):
    report_df = files.file_report(spark, medium_dir).selectExpr(
        "file_id", "landed_rows", "reason IS NULL"
    )
    scanned_files = filter_by_extension(delivered, (".xlsx", ".csv"))

    assert collect_sorted_tuples(report_df) == sorted(
        (file["file_id"], len(file["lines"]), bool(file["lines"]))
        for file in scanned_files
    )


def test_header_alignment(spark, medium_dir, delivered):
    expected = [
        (file["file_id"], ",".join(headers.values()))
        for file in delivered
        if (headers := read_headers(file))
    ]

    assert collect_sorted_tuples(
        files.header_alignment(spark, medium_dir), "file_id", "headers"
    ) == sorted(expected)


def test_file_intake(spark, medium_dir, delivered):
    def get_max_invoice_date(file):
        return max(
            filter(None, (row["invoicedate"] for row in file["lines"].values())),
            default=None,
        )

    expected = [
        (file["file_id"], len(file["lines"]), get_max_invoice_date(file))
        for file in delivered
    ]
    assert collect_sorted_tuples(
        streams.stream_file_intake(spark, medium_dir).drop("status")
    ) == sorted(expected)


def test_load_from_latest_workbooks(spark, medium_dir, delivered):
    latest_by_source = {
        parse_file_source(file): file
        for file in filter_by_extension(delivered, ".xlsx")
        if file["content"] is not None
    }
    warehouse = brute_force.ReferenceWarehouse()
    warehouse.load(
        [row for file in latest_by_source.values() for row in file["lines"].values()]
    )

    assert (
        collect_sorted_tuples(loads.load_job_from_workbooks(spark, medium_dir))
        == warehouse.daily()
    )


def test_load_per_source(spark, medium_dir, delivered):
    warehouses = defaultdict(brute_force.ReferenceWarehouse)
    expected = []
    for file in filter_by_extension(delivered, ".xlsx"):
        warehouse, lines = warehouses[parse_file_source(file)], list(
            file["lines"].values()
        )
        mode, _, inserted_count = warehouse.load(lines) if lines else (None, 0, 0)
        status = "success" if lines else "failed"
        expected.append(
            (
                file["file_id"],
                status,
                mode,
                inserted_count,
                len(warehouse.rows),
                warehouse.watermark,
            )
        )

    assert collect_sorted_tuples(
        loads.load_job_per_source(spark, medium_dir)
    ) == sorted(expected)
    expected_daily_sales = [
        (*source, *row)
        for source, warehouse in warehouses.items()
        for row in warehouse.daily()
    ]
    assert collect_sorted_tuples(
        loads.source_sales_by_shop(spark, medium_dir)
    ) == sorted(expected_daily_sales)
