"""Test partitioned staging and loading: bounded task sizes, a single shuffle of the lines and unchanged results."""

import re
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, spark_partition_id

from orderlens.errors import QualityGateError
from orderlens.jobs.load import LoadOptions, LoadRun, run_load
from orderlens.jobs.sales_store import SalesStore
from orderlens.operators import slices, staging
from orderlens.operators.quality import enforce_quality
from orderlens.operators.warehouse import filter_new_lines
from orderlens.plans import staging as staging_plans
from orderlens.plans import warehouse as warehouse_plans
from orderlens.schemas import SOURCE_LINE_SCHEMA, TEXT_COLUMNS
from orderlens.streaming.load import Inbox, start_load
from tests.support.builders import (
    make_df,
    make_raw_line,
    make_warehouse_line,
    collect_sorted_tuples,
    write_table,
)
from tests.support.sessions import SINGLE_TASK_LIMIT

SLICE_SIZE = 20
JANUARY_LINES = [
    make_raw_line(f"{day}-{minute}", f"2024-01-{day:02} 10:{minute:02}")
    for day in range(1, 11)
    for minute in range(10)
]
MARCH_LINES = [
    make_raw_line(f"m{minute}", f"2024-03-01 10:{minute:02}") for minute in range(60)
]


@pytest.fixture(autouse=True)
def small_slices(like_a_cluster, monkeypatch):
    monkeypatch.setattr(slices, "LINES_PER_SLICE", SLICE_SIZE)


def get_max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_sort_size_per_task_is_bounded_despite_date_skew_and_duplicates(spark, capsys):
    staged_df = staging.stage_lines(
        make_df(spark, SOURCE_LINE_SCHEMA, JANUARY_LINES + MARCH_LINES)
    )
    staged_df.explain()
    pre_shuffle_plan = capsys.readouterr().out.split("- Exchange")[1]

    assert not re.search("Sort|md5", pre_shuffle_plan)
    assert (
        staged_df.count() == 160
        and get_max_partition_rows(staged_df) <= 1.5 * SLICE_SIZE
    )

    deduplicated_df = staging.stage_lines(
        make_df(spark, SOURCE_LINE_SCHEMA, JANUARY_LINES + MARCH_LINES[:1] * 500)
    )
    deduplicated_df.explain()
    assert re.search(r"WindowGroupLimit .*Partial", capsys.readouterr().out)
    assert deduplicated_df.count() == 101


def test_heavily_duplicated_lines_are_aggregated_before_hashing_or_sorting(
    spark, capsys
):
    duplicates = [
        make_raw_line(invoice, f"2024-03-01 10:00:{second:02}")
        for invoice in ("m", " M")
        for second in range(59, 4, -1)
    ]
    staged_df = staging.stage_lines(
        make_df(
            spark,
            SOURCE_LINE_SCHEMA,
            [*JANUARY_LINES, *duplicates, make_raw_line("m", "2024-03-01 10:01")],
        )
    )
    staged_df.explain()
    pre_hash_plan = capsys.readouterr().out.rpartition("md5")[2]

    assert "HashAggregate" in pre_hash_plan and "Sort" not in pre_hash_plan
    assert collect_sorted_tuples(
        staged_df.filter("invoiceno = 'M'").select(
            F.minute("invoicedate"), F.second("invoicedate")
        )
    ) == [
        (0, 5),
        (1, 0),
    ]


@pytest.mark.parametrize("separator", ["", "|", ":"])
def test_partitioning_colocates_duplicates_with_different_dates(
    spark, monkeypatch, separator
):
    duplicates = [
        make_raw_line("9", "2024-01-01", country="Y12024-03-20 00:001.0000001Z"),
        make_raw_line(
            "9",
            "2024-03-20 00:00:30",
            description="X12024-01-01 00:001.0000001Y",
            country="Z",
        ),
        make_raw_line("8", "2024-01-02 10:11", "5"),
        make_raw_line("8", None, "15", description="X12024-01-02 10:"),
        *(
            make_raw_line("7", f"1969-12-31 23:59:{second}")
            for second in ("00", "59.5")
        ),
        *[make_raw_line("6", None)] * 2,
    ]
    raw_df = make_df(
        spark,
        SOURCE_LINE_SCHEMA,
        JANUARY_LINES + MARCH_LINES + MARCH_LINES[:9] + duplicates,
    )
    partitioned_rows = collect_sorted_tuples(
        staging.stage_lines(raw_df, separator=separator)
    )
    monkeypatch.setattr(SINGLE_TASK_LIMIT, 2**63)

    assert partitioned_rows == collect_sorted_tuples(
        staging.stage_lines(raw_df, separator=separator)
    )
    assert len(partitioned_rows) == (166 if separator else 164)


def test_text_columns_are_packed_losslessly_for_shuffle(spark, monkeypatch, capsys):
    # Synthetic text values: null, blank, containing tabs, and multibyte characters.
    text_combinations = product(
        [None, " \t", "\ta\tb\t", "ßé語"], repeat=len(TEXT_COLUMNS)
    )
    lines = (
        make_raw_line(customerid=customer_id, **dict(zip(TEXT_COLUMNS, values)))
        for customer_id, values in enumerate(text_combinations)
    )
    raw_df = make_df(spark, SOURCE_LINE_SCHEMA, lines)
    partitioned_df = staging.stage_lines(raw_df)
    partitioned_df.explain("formatted")
    shuffle_input = re.search(r"\) Exchange\nInput.*", capsys.readouterr().out).group()
    monkeypatch.setattr(SINGLE_TASK_LIMIT, 2**63)

    assert not re.search("|".join(TEXT_COLUMNS), shuffle_input)
    assert (
        collect_sorted_tuples(partitioned_df)
        == collect_sorted_tuples(staging.stage_lines(raw_df))
        and partitioned_df.count() == 192
    )


def test_conformed_lines_are_staged_as_one_file_per_partition(spark, tmp_path):
    write_table(tmp_path, "raw_orders", JANUARY_LINES)
    conformed_df = staging_plans.conform_warehouse(spark, str(tmp_path))

    assert (
        collect_sorted_tuples(conformed_df.groupBy(input_file_name()).count(), "count")
        == [(SLICE_SIZE,)] * 5
    )


def test_conforming_deduplicates_but_keeps_lines_equal_only_after_rounding(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_return(df):
        df.explain()
        return df

    monkeypatch.setattr(staging_plans, "materialize_as_table", explain_and_return)
    write_table(
        tmp_path,
        "raw_orders",
        [
            make_raw_line(price="0.125001"),
            make_raw_line(price="0.125002"),
            make_raw_line(time=None),
        ]
        * 100,
    )
    conformed_df = staging_plans.conform_warehouse(spark, str(tmp_path))

    assert "HashAggregate" in capsys.readouterr().out.rpartition("Sort")[2]
    assert (
        collect_sorted_tuples(conformed_df, "unitprice", "revenue")
        == [(Decimal("0.125"), Decimal("0.13"))] * 2
    )


def test_skewed_day_delivered_twice_is_not_sorted_or_aggregated_before_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(staging_plans, "materialize_as_table", lambda df: df)
    write_table(tmp_path, "raw_orders", MARCH_LINES * 2)
    conformed_df = staging_plans.conform_warehouse(spark, str(tmp_path))
    conformed_df.explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("- Exchange")[2]

    assert pre_shuffle_plan and not re.search("Sort|Aggregate", pre_shuffle_plan)
    assert collect_sorted_tuples(conformed_df, "invoiceno") == sorted(
        (row["invoiceno"].upper(),) for row in MARCH_LINES
    )


@pytest.mark.parametrize("copies", [3 * SLICE_SIZE, 100 * SLICE_SIZE])
def test_hot_key_is_deduplicated_separately_from_rest_of_skewed_day(
    spark, tmp_path, monkeypatch, copies
):
    original_deduplicate = staging._without_repeats
    captured_rows = []

    def deduplicate_spy(lines, per):
        captured_rows.extend(collect_sorted_tuples(lines, "customerid"))
        return original_deduplicate(lines, per)

    monkeypatch.setattr(staging, "_without_repeats", deduplicate_spy)
    skewed_day_lines = [
        make_raw_line(customerid=customer_id) for customer_id in range(1000)
    ]
    write_table(
        tmp_path, "raw_orders", skewed_day_lines + skewed_day_lines[:1] * copies
    )
    conformed_df = staging_plans.conform_warehouse(spark, str(tmp_path))

    assert captured_rows.count((0,)) == copies + 1 and len(set(captured_rows)) <= 3
    assert collect_sorted_tuples(conformed_df, "customerid") == [
        (customer_id,) for customer_id in range(1000)
    ]


def test_null_date_lines_are_distributed_across_partitions(spark, tmp_path):
    write_table(
        tmp_path,
        "raw_orders",
        (
            make_raw_line(time=None, customerid=customer_id)
            for customer_id in range(600)
        ),
    )
    quarantined_df = staging_plans.quarantined_lines(spark, str(tmp_path))

    assert (
        quarantined_df.count() == 600
        and get_max_partition_rows(quarantined_df) <= 2 * SLICE_SIZE
    )


def test_null_date_lines_differing_only_in_text_are_not_treated_as_duplicates(
    spark, tmp_path, capsys
):
    write_table(
        tmp_path,
        "raw_orders",
        (make_raw_line(str(invoice_no), time=None) for invoice_no in range(600)),
    )
    quarantined_df = staging_plans.quarantined_lines(spark, str(tmp_path))
    quarantined_df.explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("- Exchange")[2]

    assert pre_shuffle_plan and not re.search("Sort|Aggregate", pre_shuffle_plan)
    assert (
        quarantined_df.count() == 600
        and get_max_partition_rows(quarantined_df) <= 2 * SLICE_SIZE
    )


def read_parquet_footers(directory):
    return [pq.read_metadata(file) for file in Path(directory).rglob("*.parquet")]


def test_rebuild_writes_one_file_per_partition(spark, storage):
    run_load(
        spark,
        make_df(spark, SOURCE_LINE_SCHEMA, JANUARY_LINES),
        storage,
        LoadOptions(land=False),
    )

    assert [
        footer.num_rows for footer in read_parquet_footers(f"{storage}/orders_clean")
    ] == [SLICE_SIZE] * 5


def test_landing_and_warehouse_files_use_zstd_compression(spark, storage):
    run_load(spark, make_df(spark, SOURCE_LINE_SCHEMA, JANUARY_LINES), storage)
    footers = read_parquet_footers(f"{storage}/landed_lines") + read_parquet_footers(
        f"{storage}/orders_clean"
    )

    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_large_append_shuffles_only_keys_and_preserves_line_partitioning(spark):
    stored_df = staging.stage_lines(
        make_df(spark, SOURCE_LINE_SCHEMA, JANUARY_LINES[::2])
    )
    incoming_df = staging.stage_lines(
        make_df(spark, SOURCE_LINE_SCHEMA, JANUARY_LINES), with_slice=True
    ).persist()
    new_lines_df = filter_new_lines(incoming_df, stored_df, incoming_df.count())
    actual = collect_sorted_tuples(
        new_lines_df.select("invoiceno", spark_partition_id() == col(slices.LINE_SLICE))
    )
    incoming_df.unpersist()

    assert actual == sorted((row["invoiceno"], True) for row in JANUARY_LINES[1::2])


def test_streaming_load_preserves_partitioning_and_keeps_line_from_earliest_batch(
    spark, tmp_path, storage
):
    inbox_dir = str(tmp_path / "inbox")
    first_line = make_raw_line("1-0", "2024-01-01 10:00:30")
    for batch_no, lines in enumerate([[first_line], JANUARY_LINES[:-1]], 1):
        Inbox(spark, inbox_dir).deliver(
            make_df(spark, SOURCE_LINE_SCHEMA, lines), batch_no
        )
    start_load(spark, inbox_dir, storage).awaitTermination()

    stored_df = SalesStore(spark, storage).warehouse()
    assert collect_sorted_tuples(
        stored_df.filter("invoiceno = '1-0'"), "invoicedate"
    ) == [(first_line["invoicedate"],)]
    assert sorted(
        footer.num_rows for footer in read_parquet_footers(f"{storage}/orders_clean")
    ) == [19, 20, 20, 20, 20]


def test_merge_writes_new_lines_without_repartitioning(
    spark, tmp_path, storage, monkeypatch
):
    monkeypatch.setattr(warehouse_plans, "scratch_folder", lambda *_: storage)
    write_table(tmp_path, "raw_orders", JANUARY_LINES)
    existing_hash = (
        staging.stage_lines(make_df(spark, SOURCE_LINE_SCHEMA, JANUARY_LINES[:1]))
        .first()
        .row_hash
    )
    write_table(
        tmp_path,
        "orders_clean",
        [make_warehouse_line(1, "1", "2023-06-01") | {"row_hash": existing_hash}],
    )
    report_df = warehouse_plans.warehouse_append(spark, str(tmp_path))

    assert collect_sorted_tuples(
        report_df, "inserted_rows", "skipped_rows", "stored_rows"
    ) == [(0, 0, 1), (99, 1, 99)]
    assert sorted(
        footer.num_rows for footer in read_parquet_footers(f"{storage}/part=2")
    ) == [19, 20, 20, 20, 20]


def test_quality_gate_detects_duplicate_hashes_and_null_dates_in_partitioned_input(
    spark,
):
    staged_df = staging.stage_lines(
        make_df(spark, SOURCE_LINE_SCHEMA, [*JANUARY_LINES, make_raw_line(time=None)]),
        with_slice=True,
    )
    with pytest.raises(QualityGateError) as exc_info:
        enforce_quality(staged_df.union(staged_df.filter("invoiceno LIKE '3-%'")))

    assert exc_info.value.violations == {
        "null_invoicedate": 1,
        "duplicate_row_hash": 10,
    }


def test_restarted_partitioned_append_writes_each_line_exactly_once(spark, storage):
    run_load(spark, make_df(spark, SOURCE_LINE_SCHEMA, JANUARY_LINES), storage)
    updated_source_df = make_df(spark, SOURCE_LINE_SCHEMA, JANUARY_LINES + MARCH_LINES)
    interrupted_run = LoadRun(spark, storage)
    staged_df = interrupted_run.stage(updated_source_df)
    interrupted_run.write_warehouse(staged_df)
    restarted_run = run_load(spark, updated_source_df, storage)

    assert slices.LINE_SLICE in staged_df.columns
    assert (
        restarted_run.load_mode,
        restarted_run.rows_loaded_to_dwh,
        restarted_run.rows_skipped_in_dwh,
    ) == ("append", 60, 1)
    assert collect_sorted_tuples(
        SalesStore(spark, storage).warehouse(), "row_hash"
    ) == collect_sorted_tuples(staging.stage_lines(updated_source_df), "row_hash")
