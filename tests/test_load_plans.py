"""Compare the multi-run load plans with a row-by-row Python reference implementation."""

import pytest

from orderlens.errors import EmptyInputError
from orderlens.plans import loads
from tests.support import brute_force
from tests.support.builders import (
    make_delivered_file,
    make_raw_line,
    read_table_rows,
    collect_sorted_tuples,
    make_workbook,
    workbook_from_lines,
    write_table,
)


def test_incremental_runs(spark, tiny_dir):
    raw_rows = read_table_rows(tiny_dir, "raw_orders")
    warehouse = brute_force.ReferenceWarehouse()
    expected = []
    for batch_no in sorted({row["batch_no"] for row in raw_rows}):
        source_rows = [row for row in raw_rows if row["batch_no"] <= batch_no]
        mode, staged, inserted = warehouse.load(source_rows)
        load_state = (len(warehouse.rows), warehouse.watermark, warehouse.boundary)
        expected.append(
            (
                batch_no,
                mode,
                len(source_rows),
                staged,
                inserted,
                staged - inserted,
                *load_state,
            )
        )

    assert {run[1] for run in expected[1:]} == {"append", "rebuild"}
    assert (
        collect_sorted_tuples(loads.load_job_incremental(spark, tiny_dir)) == expected
    )


def test_restated_runs(spark, tiny_dir):
    source_rows, revised_rows = read_table_rows(
        tiny_dir, "raw_orders"
    ), read_table_rows(tiny_dir, "revised_orders")
    warehouse = brute_force.ReferenceWarehouse()
    expected = []
    for run_no, revision_no in enumerate(
        [None, *sorted({row["revision_no"] for row in revised_rows})], 1
    ):
        revision = [row for row in revised_rows if row["revision_no"] == revision_no]
        reissued_invoices = {row["invoiceno"] for row in revision} - {None}
        source_rows = [
            row for row in source_rows if row["invoiceno"] not in reissued_invoices
        ] + revision
        mode, _, inserted = warehouse.load(source_rows)
        totals = (
            sum(row[name] for row in warehouse.rows.values())
            for name in ("quantity", "revenue")
        )
        expected.append((run_no, mode, inserted, len(warehouse.rows), *totals))

    assert collect_sorted_tuples(loads.load_job_restated(spark, tiny_dir)) == expected


def test_restarted_load_matches_uninterrupted_load(spark, awkward_dir, like_a_cluster):
    raw_rows = read_table_rows(awkward_dir, "raw_orders")
    warehouse = brute_force.ReferenceWarehouse()
    warehouse.load([row for row in raw_rows if row["batch_no"] < 6])
    warehouse.load(raw_rows)

    assert (
        collect_sorted_tuples(loads.load_job_restart(spark, awkward_dir))
        == warehouse.daily()
    )


def test_failed_quality_gate_preserves_published_totals(spark, tiny_dir):
    raw_rows = read_table_rows(tiny_dir, "raw_orders")
    warehouse = brute_force.ReferenceWarehouse()
    warehouse.load(raw_rows)
    null_date_count = sum(
        row["invoicedate"] is None for row in brute_force.staged(raw_rows).values()
    )
    published_totals = (
        len(warehouse.rows),
        len(warehouse.daily()),
        sum(day[3] for day in warehouse.daily()),
    )

    assert collect_sorted_tuples(loads.load_job_gate_stop(spark, tiny_dir)) == [
        (1, "success", 0, *published_totals),
        (2, "failed", null_date_count, *published_totals),
        (3, "success", 0, *published_totals),
    ]


def test_strict_runs_publish_nothing_when_a_value_is_out_of_range(spark, tmp_path):
    lines = [
        make_raw_line(batch_no=1),
        make_raw_line(price="100000000", batch_no=1),
        make_raw_line(time=None, batch_no=1),
    ]
    write_table(tmp_path, "raw_orders", lines)

    assert collect_sorted_tuples(loads.load_job_gate_stop(spark, str(tmp_path))) == [
        (1, "failed", 0, 0, 0, 0),
        (2, "failed", 1, 0, 0, 0),
        (3, "failed", 0, 0, 0, 0),
    ]


def test_loads_only_latest_workbook_per_source(spark, tmp_path):
    shared = make_raw_line("1", price="2")
    newer = make_raw_line("2", "2024-01-06", price="3")
    outdated = make_raw_line("3", price="50")
    write_table(
        tmp_path,
        "source_files",
        [
            make_delivered_file(1, "north.xlsx", workbook_from_lines([outdated])),
            make_delivered_file(
                2,
                "NORTH.xlsx",
                workbook_from_lines([shared, newer]),
                feed=" main desk! ",
            ),
            make_delivered_file(3, "north.xlsx", None, "2024-12-09"),
            make_delivered_file(4, "south.XLSX", workbook_from_lines([shared])),
            make_delivered_file(5, "east.xlsx", workbook_from_lines([outdated])),
            make_delivered_file(
                6, "east.xlsx", workbook_from_lines([outdated])[:200], "2024-12-02"
            ),
            make_delivered_file(
                7,
                "west.xlsx",
                make_workbook(["invoiceno", "quantity", "unitprice"], ["9", 1, 1]),
            ),
            make_delivered_file(8, "note.txt", b"call back"),
        ],
    )
    warehouse = brute_force.ReferenceWarehouse()
    warehouse.load([shared, newer])

    assert (
        collect_sorted_tuples(loads.load_job_from_workbooks(spark, str(tmp_path)))
        == warehouse.daily()
    )


def test_load_fails_without_valid_workbook(spark, tmp_path):
    write_table(
        tmp_path,
        "source_files",
        [make_delivered_file(1, "north.xlsx", b"not a workbook")],
    )

    with pytest.raises(EmptyInputError):
        loads.load_job_from_workbooks(spark, str(tmp_path))


def test_feeds_are_loaded_independently(spark, tmp_path):
    orders_by_batch = {
        1: [(1, 1), (2, None), (3, -3)],
        2: [(4, 1), (1, 2), (5, -4)],
        5: [(2, 7), (6, 2)],
    }
    raw_rows = [
        make_raw_line(f"{n}", f"2024-01-0{day}", customerid=customer_id, batch_no=n)
        for n in orders_by_batch
        for day, customer_id in orders_by_batch[n]
    ]
    write_table(tmp_path, "raw_orders", raw_rows)
    expected = []
    for feed, customer_ids in (("even", (2, -4)), ("rest", (1, None, -3, 7))):
        warehouse = brute_force.ReferenceWarehouse()
        for batch_no in orders_by_batch:
            run = ("failed", *[None] * 5)
            if source_rows := [
                row
                for row in raw_rows
                if row["batch_no"] <= batch_no and row["customerid"] in customer_ids
            ]:
                mode, _, inserted = warehouse.load(source_rows)
                run = (
                    "success",
                    mode,
                    inserted,
                    len(warehouse.rows),
                    warehouse.watermark,
                    warehouse.boundary,
                )
            expected.append((feed, batch_no, *run))

    assert {run[3] for run in expected} == {None, "rebuild", "append"}
    assert (
        collect_sorted_tuples(loads.load_job_per_feed(spark, str(tmp_path))) == expected
    )
