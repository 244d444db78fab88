"""Loading many sources at once must match loading each source's files sequentially."""

import random
from collections import defaultdict

from orderlens.jobs.source_loads import SourceStore, run_source_loads
from orderlens.plans.loads import load_job_per_source
from orderlens.schemas import DAILY_SALES_SCHEMA, DELIVERED_FILE_SCHEMA
from orderlens.sources.drop_folder import DropFolder
from tests.support import brute_force
from tests.support.awkward import generate_raw_line
from tests.support.builders import (
    parse_timestamp,
    make_delivered_file,
    make_df,
    make_raw_line,
    collect_sorted_tuples,
    workbook_from_lines,
    write_table,
)

RUN_COLUMNS = (
    "file_id",
    "status",
    "load_mode",
    "inserted_rows",
    "warehouse_rows",
    "watermark",
)


def generate_shop_histories(seed):
    """Yield ``(shop, lines)`` for each version of each shop's file; ``lines`` is ``None`` for an invalid file."""
    rng = random.Random(seed)
    for shop, num_versions in enumerate([30, 8, 8, 4, 4, 2, 1]):
        lines, days_back = [], 40
        for _ in range(num_versions):
            change_type = rng.choice(
                ["grow", "grow", "grow", "same", "late", "drop", "broken"]
            )
            if change_type == "grow" or not lines:
                days_back -= rng.choice([0, 1, 3])
                lines = lines + [generate_raw_line(rng, (days_back,)) for _ in range(6)]
            elif change_type == "late":
                lines = [*lines, generate_raw_line(rng, (days_back + 5, 300))]
            elif change_type == "drop":
                lines = rng.sample(lines, len(lines) - 1)
            yield f"shop{shop}", None if change_type == "broken" else lines


def nullify_empty_strings(lines):
    """Replace empty strings with ``None``, since empty cells are read back as null."""
    return [
        {name: None if value == "" else value for name, value in row.items()}
        for row in lines
    ]


def simulate_sequential_loads(files):
    warehouses = defaultdict(brute_force.ReferenceWarehouse)
    runs = []
    for file_id, (shop, lines) in enumerate(files):
        warehouse = warehouses[shop]
        load_mode, _, inserted_count = (
            warehouse.load(nullify_empty_strings(lines)) if lines else (None, 0, 0)
        )
        status = "success" if lines else "failed"
        runs.append(
            (
                file_id,
                status,
                load_mode,
                inserted_count,
                len(warehouse.rows),
                warehouse.watermark,
            )
        )
    return runs, warehouses


def make_delivered_files(files):
    return [
        make_delivered_file(
            file_id, f"{shop}.xlsx", lines and workbook_from_lines(lines)
        )
        for file_id, (shop, lines) in enumerate(files)
    ]


def test_loads_resume_from_stored_state_across_invocations(
    spark, tmp_path, storage, like_a_cluster
):
    files = list(generate_shop_histories(seed=3))
    expected_runs, expected_warehouses = simulate_sequential_loads(files)
    first_batch_ids = {*range(14), *range(30, 34), 38, *range(46, 50)}
    drop_folder = DropFolder(spark, str(tmp_path / "drop"))
    for is_first_batch in (True, False):
        batch_files = (
            row
            for row in make_delivered_files(files)
            if (row["file_id"] in first_batch_ids) == is_first_batch
        )
        drop_folder.deliver(make_df(spark, DELIVERED_FILE_SCHEMA, batch_files))
        run_source_loads(spark, drop_folder.path, storage)

    store = SourceStore(spark, storage)
    assert {run[2] for run in expected_runs} == {"append", "rebuild", None}
    assert collect_sorted_tuples(store.runs(), *RUN_COLUMNS) == expected_runs
    assert collect_sorted_tuples(
        store.runs().filter("status = 'failed'").select("error_message").distinct()
    ) == [("no content",)]
    assert collect_sorted_tuples(
        store.daily(), "source_name", *DAILY_SALES_SCHEMA.names
    ) == [
        (shop, *day)
        for shop, warehouse in expected_warehouses.items()
        for day in warehouse.daily()
    ]
    assert collect_sorted_tuples(
        store.warehouse(), "source_name", "invoicedate"
    ) == sorted(
        (shop, row["invoicedate"])
        for shop, warehouse in expected_warehouses.items()
        for row in warehouse.rows.values()
    )


def test_duplicates_in_latest_minute_advance_watermark_on_each_run(spark, tmp_path):
    seconds_by_invoice = {"a": (5, 20), "b": (10, 30), "c": (2, 25, 40)}
    lines = [make_raw_line("old", "2024-01-04")]
    lines += [
        make_raw_line(invoice, f"2024-01-05 10:00:{second:02}")
        for invoice in seconds_by_invoice
        for second in seconds_by_invoice[invoice]
    ]
    cancelled_lines = [make_raw_line("C1", "2024-01-04"), make_raw_line("C2")]
    files = (
        [("shop", lines)] * 5
        + [("undated", [make_raw_line(time=None)])] * 2
        + [("void", cancelled_lines)] * 2
    )
    write_table(tmp_path, "source_files", make_delivered_files(files))
    expected_runs, _ = simulate_sequential_loads(files)

    assert [run[-1] for run in expected_runs[:4]] == [
        parse_timestamp(f"2024-01-05 10:00:{second}") for second in (10, 25, 30, 40)
    ]
    assert (
        collect_sorted_tuples(load_job_per_source(spark, str(tmp_path)))
        == expected_runs
    )
