"""Tests for load job state: watermarks, fingerprints, publishing, failure and recovery."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from orderlens.errors import (
    EmptyInputError,
    StorageOwnershipError,
    MissingSourceError,
    QualityGateError,
)
from orderlens.jobs.load import LoadOptions, LoadRun, compact_warehouse, run_load
from orderlens.jobs.sales_store import (
    LoadRecord,
    SalesStore,
    WarehouseTable,
    open_warehouse,
)
from orderlens.operators.alignment import align_columns
from orderlens.operators.history import compute_history_marks
from orderlens.operators.ledger import get_resume_points, build_run_records
from orderlens.plans.history import history_digest
from orderlens.schemas import SOURCE_LINE_SCHEMA, WAREHOUSE_LINE_SCHEMA
from orderlens.sources.parquet import read_source
from tests.support.builders import (
    parse_timestamp,
    make_df,
    make_raw_line,
    make_warehouse_line,
    collect_sorted_tuples,
    write_table,
)

NO_LANDING_OPTIONS = LoadOptions(land=False)
HISTORY = [
    make_raw_line("1", "2024-01-01"),
    make_raw_line("2", "2024-03-01"),
    make_raw_line("3", "2024-03-10"),
]


@pytest.fixture
def load(spark, storage):
    return lambda lines, options=NO_LANDING_OPTIONS: run_load(
        spark, make_df(spark, SOURCE_LINE_SCHEMA, lines), storage, options
    )


@pytest.fixture
def store(spark, storage):
    return SalesStore(spark, storage)


def summarize_load(record):
    return (
        record.load_mode,
        record.rows_in_stg,
        record.rows_loaded_to_dwh,
        record.warehouse_rows,
    )


def test_load_appends_unless_look_back_data_changes(load, store):
    extended_lines = [
        *HISTORY,
        make_raw_line("4", "2024-03-12"),
        make_raw_line("too old to notice", "2024-01-02"),
    ]
    restated_lines = [
        row | {"quantity": 5} if row["invoiceno"] == "2" else row
        for row in extended_lines
    ]

    assert summarize_load(load(HISTORY)) == ("rebuild", 3, 3, 3)
    assert summarize_load(append_record := load(extended_lines)) == ("append", 2, 1, 4)
    assert summarize_load(load(restated_lines)) == ("rebuild", 5, 5, 5)
    assert summarize_load(
        last_record := load([*restated_lines, make_raw_line("C5", "2024-03-15")])
    ) == ("append", 1, 0, 5)
    assert (last_record.watermark_value, last_record.boundary_date) == (
        parse_timestamp("2024-03-12"),
        parse_timestamp("2024-03-15"),
    )
    assert store.ledger.last_success() == last_record
    assert store.warehouse().count() == store.daily().count() == 5
    assert store.warehouse(as_of=append_record).count() == 4


def test_quality_gate_failure_is_recorded_and_publishes_nothing(load, store):
    first_record = load(HISTORY)
    with pytest.raises(QualityGateError):
        load(
            [make_raw_line(time=None), make_raw_line(price="100000000")],
            LoadOptions(strict=True, force_rebuild=True),
        )

    assert store.ledger.last_success() == first_record
    assert store.warehouse().count() == store.daily().count() == 3
    assert collect_sorted_tuples(
        build_run_records(store.ledger.events()), "load_id", "status", "error_message"
    ) == [
        (1, "success", None),
        (2, "failed", "quality checks failed: null_invoicedate (1), oversized (1)"),
    ]
    assert collect_sorted_tuples(
        get_resume_points(store.ledger.events()), "load_id", "historical_hash"
    ) == [(1, first_record.historical_hash)]


def test_interrupted_append_is_not_published_and_retry_adds_no_duplicates(
    spark, storage, load, store
):
    extended_lines = [
        *HISTORY,
        make_raw_line("3", "2024-03-10 09:00"),
        make_raw_line("4", "2024-04-02"),
    ]
    load(HISTORY)
    interrupted_run = LoadRun(spark, storage, NO_LANDING_OPTIONS)
    interrupted_run.write_warehouse(
        interrupted_run.stage(make_df(spark, SOURCE_LINE_SCHEMA, extended_lines))
    )
    assert store.warehouse().count() == 3

    assert summarize_load(load(extended_lines)) == ("append", 3, 2, 5)
    assert (
        store.warehouse().count()
        == store.warehouse().select("row_hash").distinct().count()
        == 5
    )
    assert collect_sorted_tuples(store.daily())[2:] == [
        (date(2024, 3, 10), 1, 2, 2),
        (date(2024, 4, 2), 1, 1, 1),
    ]
    statuses = dict(
        collect_sorted_tuples(
            build_run_records(store.ledger.events()), "load_id", "status"
        )
    )
    assert statuses == {1: "success", 2: "running", 3: "success"}


def test_raw_lines_land_unchanged_and_invalid_lines_are_quarantined(spark, load, store):
    lines = [
        make_raw_line(" a "),
        make_raw_line(" a "),
        make_raw_line("C1"),
        make_raw_line("2", None),
        make_raw_line("3", price="600", quantity=2_000_000_000),
    ]
    record = load(lines, LoadOptions())

    assert (record.rows_in_source, record.rows_quarantined, record.warehouse_rows) == (
        5,
        2,
        1,
    )
    assert collect_sorted_tuples(store.landing.read()) == collect_sorted_tuples(
        make_df(spark, SOURCE_LINE_SCHEMA, lines)
    )
    assert collect_sorted_tuples(store.quarantine.read(), "invoiceno", "reason") == [
        ("2", "undated"),
        ("3", "oversized"),
    ]


def test_empty_staging_preserves_tables_on_append_and_clears_them_on_rebuild(
    load, store
):
    first_record = load(HISTORY)
    append_record = load([*HISTORY[:2], make_raw_line("C4", "2024-03-11")])
    assert summarize_load(append_record) == ("append", 0, 0, 3)
    assert (append_record.watermark_value, append_record.daily_part) == (
        first_record.watermark_value,
        first_record.daily_part,
    )

    rebuild_record = load([make_raw_line("C1")])
    assert (rebuild_record.load_mode, rebuild_record.watermark_value) == (
        "rebuild",
        None,
    )
    assert store.warehouse().isEmpty() and store.daily().isEmpty()


def test_append_deduplicates_by_row_hash_across_dates(load):
    existing_line = make_raw_line(
        "9", "2024-01-01", description="X", country="Y12024-03-20 00:001.0000001Z"
    )
    same_hash_line = make_raw_line(
        "9", "2024-03-20", description="X12024-01-01 00:001.0000001Y", country="Z"
    )
    load([*HISTORY, existing_line])

    assert summarize_load(load([*HISTORY, existing_line, same_hash_line])) == (
        "append",
        2,
        0,
        4,
    )


def test_append_reads_only_timestamps_from_old_source_partitions(
    spark, storage, tmp_path, load
):
    source_dir = tmp_path / "source"
    load(HISTORY)
    # Write January's quantity with the wrong type so the test fails if that column is read.
    wrong_type_df = make_df(spark, SOURCE_LINE_SCHEMA, HISTORY[:1]).withColumn(
        "quantity", lit("unreadable")
    )
    wrong_type_df.write.parquet(f"{source_dir}/order_month=2024-01-01")
    make_df(
        spark, SOURCE_LINE_SCHEMA, [*HISTORY[1:], make_raw_line("4", "2024-03-12")]
    ).write.parquet(f"{source_dir}/order_month=2024-03-01")

    append_record = run_load(spark, str(source_dir), storage)
    assert (*summarize_load(append_record), append_record.rows_in_source) == (
        "append",
        2,
        1,
        4,
        4,
    )


def test_compaction_preserves_rows_and_load_state(spark, storage, load, store):
    extended_lines = [*HISTORY, make_raw_line("4", "2024-03-12")]
    assert load(HISTORY) == compact_warehouse(spark, storage)
    append_record = load(extended_lines)

    assert (
        append_record.warehouse_parts,
        compact_warehouse(spark, storage).warehouse_parts,
    ) == ((1, 2), (3,))
    assert collect_sorted_tuples(store.warehouse()) == collect_sorted_tuples(
        store.warehouse(append_record)
    )
    assert collect_sorted_tuples(store.daily()) == collect_sorted_tuples(
        store.daily(append_record)
    )
    assert summarize_load(load(extended_lines)) == ("append", 1, 0, 4)


def test_unlimited_look_back_detects_changes_to_old_data(load):
    options = LoadOptions(look_back_days=None, land=False)
    load(HISTORY, options)

    assert summarize_load(
        load([*HISTORY, make_raw_line("old", "2020-01-01")], options)
    ) == ("rebuild", 4, 4, 4)


def test_missing_wrong_schema_and_empty_sources_are_recorded_as_failed(
    spark, tiny_dir, storage, load, store
):
    with pytest.raises(MissingSourceError, match="no invoicedate column"):
        run_load(spark, f"{tiny_dir}/training_runs.parquet", storage)
    with pytest.raises(MissingSourceError):
        run_load(spark, f"{storage}/nowhere", storage)
    with pytest.raises(EmptyInputError):
        load([])

    assert (
        collect_sorted_tuples(build_run_records(store.ledger.events()), "status")
        == [("failed",)] * 3
    )
    assert store.ledger.last_success() == LoadRecord()


def test_fingerprints_ignore_order_and_padding_but_not_duplicates_or_case(spark):
    def compute_fingerprint(*lines):
        return compute_history_marks(
            make_df(
                spark, SOURCE_LINE_SCHEMA, [*lines, make_raw_line(time="2024-01-09")]
            ).repartition(3)
        ).fingerprint

    baseline = compute_fingerprint(make_raw_line("a"), make_raw_line("b"))
    assert compute_fingerprint(make_raw_line(" b "), make_raw_line("a")) == baseline
    assert baseline not in (
        compute_fingerprint(make_raw_line("a"), *[make_raw_line("b")] * 3),
        compute_fingerprint(make_raw_line("A"), make_raw_line("b")),
    )
    assert compute_fingerprint() is None


def test_append_unseen_is_idempotent(spark, storage):
    warehouse = WarehouseTable(spark, storage)
    lines_df = make_df(
        spark,
        WAREHOUSE_LINE_SCHEMA,
        [
            make_warehouse_line(1, "1", "2024-01-01"),
            make_warehouse_line(1, "2", "2024-02-01"),
        ],
    )

    assert [warehouse.append_unseen(lines_df).count() for _ in range(2)] == [2, 0]
    assert collect_sorted_tuples(
        warehouse.read(), *WAREHOUSE_LINE_SCHEMA.names
    ) == collect_sorted_tuples(lines_df)


def test_digests_ignore_order_and_padding_but_not_duplicates_or_case(
    spark, tmp_path, capsys
):
    def compute_digest(*invoice_numbers):
        lines = [*map(make_raw_line, invoice_numbers), make_raw_line(time="2024-01-09")]
        write_table(tmp_path, "raw_orders", (row | {"batch_no": 1} for row in lines))
        (digests_df := history_digest(spark, str(tmp_path))).explain()
        return collect_sorted_tuples(digests_df, "digest_high", "digest_low")

    baseline = compute_digest("a", "b")
    assert (
        compute_digest(" b ", "a")
        == baseline
        not in (compute_digest("A", "b"), compute_digest("a", "b", "b"))
    )
    assert compute_digest() == [(None, None)]
    assert "Arrow" not in capsys.readouterr().out


def test_load_from_path_normalizes_column_name_case_and_padding(
    spark, tmp_path, storage, load, store
):
    load(HISTORY)
    column_renames = {"customerid": " CustomerID ", "invoicedate": "InvoiceDate "}
    renamed_df = make_df(spark, SOURCE_LINE_SCHEMA, HISTORY).withColumnsRenamed(
        column_renames
    )
    renamed_df.withColumn("Till No", lit(4)).write.parquet(f"{tmp_path}/padded")
    renamed_df.drop("country").write.parquet(f"{tmp_path}/short")

    record = run_load(spark, f"{tmp_path}/padded", storage)
    assert (*summarize_load(record), record.missing_columns, record.extra_columns) == (
        "append",
        1,
        0,
        3,
        (),
        ("till_no",),
    )
    assert summarize_load(run_load(spark, f"{tmp_path}/short", storage)) == (
        "rebuild",
        3,
        3,
        3,
    )
    assert store.ledger.last_success().missing_columns == ("country",)


def test_read_source_handles_inconsistent_names_and_missing_columns(spark, tmp_path):
    lines_df = make_df(spark, SOURCE_LINE_SCHEMA, HISTORY)
    path = f"{tmp_path}/exports"
    padded_df = lines_df.toDF(*(f" {name.title()} " for name in lines_df.columns))
    for index, export_df in enumerate(
        [
            lines_df.drop("country"),
            padded_df,
            lines_df.toDF(*map(str.upper, lines_df.columns)),
        ]
    ):
        export_df.write.parquet(f"{path}/export={index}")

    source_df = read_source(spark, path)

    assert collect_sorted_tuples(
        align_columns(source_df.filter("export > 0"))
    ) == collect_sorted_tuples(lines_df.union(lines_df))
    assert collect_sorted_tuples(
        align_columns(source_df.filter("export = 0"))
    ) == collect_sorted_tuples(lines_df.withColumn("country", lit(None)))


def test_files_with_mismatched_column_types_are_read_with_warning(
    spark, tmp_path, caplog
):
    lines_df = make_df(spark, SOURCE_LINE_SCHEMA, HISTORY)
    path = f"{tmp_path}/exports"
    for export_df in (
        lines_df,
        lines_df.withColumn("customerid", col("customerid").cast("int")),
    ):
        export_df.write.parquet(path, mode="append")

    assert collect_sorted_tuples(read_source(spark, path)) == collect_sorted_tuples(
        lines_df.union(lines_df)
    )
    assert "differ in their types" in caplog.text


def test_feeds_sharing_run_table_keep_separate_state_and_warehouses(spark, storage):
    def load_feed(feed, location, lines):
        options = LoadOptions(feed, land=False, run_table=f"{storage}/runs")
        return summarize_load(
            run_load(
                spark,
                make_df(spark, SOURCE_LINE_SCHEMA, lines),
                f"{storage}/{location}",
                options,
            )
        )

    assert (
        load_feed("a", "one", HISTORY)
        == load_feed("A", "other", HISTORY)
        == ("rebuild", 3, 3, 3)
    )
    with pytest.raises(StorageOwnershipError):
        load_feed("A", "one", HISTORY[:1])
    assert load_feed("a", "one", [*HISTORY, make_raw_line("4", "2024-03-12")]) == (
        "append",
        2,
        1,
        4,
    )

    assert [
        open_warehouse(spark, f"{storage}/{location}").count()
        for location in ("one", "other")
    ] == [4, 3]
    runs_df = build_run_records(SalesStore(spark, f"{storage}/other").ledger.events())
    assert collect_sorted_tuples(runs_df, "load_id", "feed_name", "status") == [
        (1, "a", "success"),
        (2, "A", "success"),
        (3, "A", "failed"),
        (4, "a", "success"),
    ]


def test_load_rejects_storage_owned_by_another_feed(load, store):
    first_record = load(HISTORY)
    with pytest.raises(StorageOwnershipError, match="orders"):
        load(HISTORY[:1], LoadOptions(feed="b"))

    assert store.ledger.last_success() == first_record


def test_append_prunes_old_partitions_despite_time_in_description(storage, load):
    load(HISTORY)
    for january_file in Path(storage).glob(
        "orders_clean/*/*/order_month=2024-01-01/*.parquet"
    ):
        january_file.write_bytes(b"damaged on purpose: reading this would fail")

    new_line = make_raw_line(
        "4",
        "2024-03-12",
        description="at 10:15 or 0000-01-01 10:15 or 2024-13-45 10:15",
    )
    assert summarize_load(load([*HISTORY, new_line])) == ("append", 2, 1, 4)


def test_superseded_folders_exclude_published_files(spark, storage, load, store):
    load(HISTORY[:1])
    load(HISTORY)
    interrupted_run = LoadRun(spark, storage, NO_LANDING_OPTIONS)
    interrupted_run.write_warehouse(
        interrupted_run.stage(
            make_df(
                spark, SOURCE_LINE_SCHEMA, [*HISTORY, make_raw_line("4", "2024-03-12")]
            )
        )
    )
    load([*HISTORY, make_raw_line("4", "2024-03-12")])

    superseded_parts = [
        "orders_clean/part=1",
        "orders_clean/part=3",
        "sales_daily/part=1",
        "sales_daily/part=2",
    ]
    assert store.superseded_folders() == [
        f"{storage}/{part}/attempt=1" for part in superseded_parts
    ]
    published_files = store.warehouse().inputFiles() + store.daily().inputFiles()
    assert not any(
        f"{folder}/" in file
        for folder in store.superseded_folders()
        for file in published_files
    )
