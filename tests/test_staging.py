"""Tests for cleaning rules and data quality checks, using hand-written lines."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import upper

from orderlens.errors import MalformedValueError, QualityGateError
from orderlens.operators import quality, staging
from orderlens.operators.alignment import align_columns, coerce_cells
from orderlens.operators.sales import aggregate_daily_sales
from orderlens.schemas import (
    CELL_TEXT_SCHEMA,
    DELIVERED_LINE_SCHEMA,
    SOURCE_LINE_SCHEMA,
)
from tests.support.builders import (
    parse_timestamp,
    make_df,
    make_raw_line,
    collect_sorted_tuples,
)

LINES = [
    make_raw_line(
        "100", "2024-01-05 10:00:40", "1.5", description="RED MUG", quantity=2
    ),
    make_raw_line(
        "100",
        "2024-01-05 10:00:05",
        "1.5",
        description=" red \t mug ",
        quantity=2,
        stockcode="a1",
    ),
    make_raw_line("C101"),
    make_raw_line("c102"),
    make_raw_line(None),
    make_raw_line("103", price="-1", quantity=-1),
    make_raw_line("104", price="0"),
    make_raw_line("105", customerid=None),
    make_raw_line("106", price="0.004", description=None),
    make_raw_line("106", price="0.125", stockcode="B2"),
    make_raw_line("12", stockcode="3"),
    make_raw_line("1", stockcode="23"),
]


@pytest.fixture
def raw(spark):
    return make_df(
        spark, DELIVERED_LINE_SCHEMA, (row | {"batch_no": 1} for row in LINES)
    )


def test_deduplication_keeps_earliest_row_and_breaks_ties_by_smallest_value(raw):
    conformed_df = staging.conform_lines(staging.stage_lines(raw))

    assert collect_sorted_tuples(
        conformed_df, "invoiceno", "stockcode", "description", "invoicedate", "revenue"
    ) == [
        ("1", "23", "X", parse_timestamp("2024-01-05 10:00"), Decimal("1.00")),
        (
            "100",
            "A1",
            "RED MUG",
            parse_timestamp("2024-01-05 10:00:05"),
            Decimal("3.00"),
        ),
        ("106", "A1", "", parse_timestamp("2024-01-05 10:00"), Decimal("0.00")),
        ("106", "B2", "X", parse_timestamp("2024-01-05 10:00"), Decimal("0.13")),
        ("C102", "A1", "X", parse_timestamp("2024-01-05 10:00"), Decimal("1.00")),
    ]
    assert collect_sorted_tuples(aggregate_daily_sales(conformed_df)) == [
        (date(2024, 1, 5), 4, 6, Decimal("5.13"))
    ]


def test_row_hash_is_md5_of_concatenated_fields(spark):
    line = make_raw_line("7", "2024-01-05 10:00:59", "0.5", description="straße")
    staged_df = staging.stage_lines(make_df(spark, SOURCE_LINE_SCHEMA, [line]))

    assert (
        staged_df.first().row_hash
        == hashlib.md5(b"7A1STRASSE12024-01-05 10:000.5000001UK").hexdigest()
    )


def test_separator_prevents_hash_collisions_across_field_boundaries(raw):
    assert staging.stage_lines(raw, separator="|").count() == 6
    assert collect_sorted_tuples(
        staging.find_duplicate_groups(raw), "copies", "variants"
    ) == [(2, 1), (2, 2)]


def test_staging_accepts_custom_filter_condition(raw):
    cancellations_df = staging.stage_lines(raw, keep=upper("invoiceno").startswith("C"))

    assert collect_sorted_tuples(cancellations_df, "invoiceno") == [
        ("C101",),
        ("C102",),
    ]


def test_rejected_lines_report_first_failed_rule(raw):
    assert collect_sorted_tuples(
        staging.get_rejected_lines(raw), "invoiceno", "reason"
    ) == [
        (None, "no_invoice"),
        ("103", "bad_quantity"),
        ("104", "bad_price"),
        ("105", "no_customer"),
        ("C101", "cancelled"),
    ]


def test_quality_gate_reports_all_failed_checks(raw):
    with pytest.raises(QualityGateError, match=r"duplicate_row_hash \(2\)") as exc_info:
        quality.enforce_quality(quality.prepare_raw_for_checks(raw))

    assert exc_info.value.violations == {
        "null_invoiceno": 1,
        "null_customerid": 1,
        "duplicate_row_hash": 2,
        "quantity_not_positive": 1,
        "revenue_not_positive": 1,
        "unitprice_negative": 1,
    }
    quality.enforce_quality(staging.stage_lines(raw))


def test_empty_input_passes_all_quality_checks(raw):
    report_df = quality.build_quality_report(
        quality.prepare_raw_for_checks(raw.limit(0))
    )

    assert collect_sorted_tuples(report_df, "violations", "passed") == [(0, True)] * 13


def test_columns_are_aligned_by_normalized_header(spark):
    source_df = spark.sql(
        "SELECT 'n' AS `Till No.`, 536365 AS ` InvoiceNo `, 'late' AS INVOICENO, 3 AS `Customer ID`"
    )
    aligned_df = align_columns(source_df)

    assert aligned_df.dtypes == make_df(spark, SOURCE_LINE_SCHEMA, []).dtypes
    assert collect_sorted_tuples(aligned_df) == [("536365", *[None] * 7)]


def test_strict_coercion_reports_malformed_columns(spark):
    cells_df = make_df(
        spark,
        CELL_TEXT_SCHEMA,
        [{"quantity": "12.0"}, {"quantity": "12.5", "unitprice": "1,5"}],
    )

    with pytest.raises(MalformedValueError, match=r"quantity \(1\), unitprice \(1\)"):
        coerce_cells(cells_df, strict=True)
    assert (
        coerce_cells(cells_df.filter("unitprice IS NULL"), strict=True).first().quantity
        == 12
    )


def test_whitespace_is_normalized_without_rlike(spark, capsys):
    lines = [
        make_raw_line(str(i), description=f"a{whitespace}b")
        for i, whitespace in enumerate([*"\t\n\v\f\r", "  ", "\xa0"])
    ]
    normalized_df = staging.normalize_and_hash_lines(
        make_df(spark, SOURCE_LINE_SCHEMA, lines).repartition(2)
    )
    normalized_df.explain()

    assert collect_sorted_tuples(normalized_df, "description") == [("A B",)] * 6 + [
        ("A\xa0B",)
    ]
    assert "RLIKE" not in capsys.readouterr().out
