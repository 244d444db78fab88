"""Tests for streaming jobs, including recovery from a crash between writing a micro-batch and committing it."""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from orderlens.jobs.sales_store import SalesStore
from orderlens.operators.classifier import fit_classifier
from orderlens.plans.streams import stream_file_intake
from orderlens.schemas import (
    ARCHIVED_FEATURES_SCHEMA,
    MODEL_INPUTS,
    BASELINE_WITH_ID_SCHEMA,
    SOURCE_LINE_SCHEMA,
    WAREHOUSE_LINE_SCHEMA,
)
from orderlens.settings import BoostingConfig
from orderlens.sources.models import save_model
from orderlens.streaming import intake, live_tables, load, scoring
from orderlens.streaming.runner import TriggerOptions, replay
from tests.support.builders import (
    parse_timestamp,
    csv_from_lines,
    make_delivered_file,
    make_df,
    make_raw_line,
    make_warehouse_line,
    collect_sorted_tuples,
    workbook_from_lines,
    write_table,
)


@pytest.fixture
def crash_then_resume(monkeypatch):
    def run(module, start_query):
        original_start_stream = module.start_stream

        def start_failing_stream(stream_df, process_batch, *args):
            def process_batch_then_fail(batch_df, batch_id):
                process_batch(batch_df, batch_id)
                raise RuntimeError("crashed on purpose")

            return original_start_stream(stream_df, process_batch_then_fail, *args)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="on purpose"
        ):
            patch.setattr(module, "start_stream", start_failing_stream)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_late_arriving_line_updates_daily_sales_exactly_once(
    spark, tmp_path, storage, crash_then_resume
):
    inbox_path = str(tmp_path / "inbox")
    for lines in (
        [
            make_warehouse_line(1, "1", "2020-01-01"),
            make_warehouse_line(1, "2", "2024-01-01"),
        ],
        [make_warehouse_line(2, "1", "2020-01-01 09:00", "5")],
    ):
        make_df(spark, WAREHOUSE_LINE_SCHEMA, lines).write.parquet(
            inbox_path, mode="append"
        )
        crash_then_resume(
            live_tables,
            lambda: live_tables.DAILY_SALES.start(spark, inbox_path, storage),
        )

    daily_sales_df = live_tables.DAILY_SALES.read(spark, storage)
    assert collect_sorted_tuples(daily_sales_df) == [
        (date(2020, 1, 1), 1, 2, 6),
        (date(2024, 1, 1), 1, 1, 1),
    ]


@pytest.mark.parametrize(
    ("files_per_trigger", "receipt_order"), [(1, (1, 2)), (1, (2, 1)), (1_000, (1, 2))]
)
def test_deduplication_keeps_earliest_batch_and_replay_is_idempotent(
    spark, tmp_path, storage, crash_then_resume, files_per_trigger, receipt_order
):
    inbox_path = str(tmp_path / "inbox")
    lines_by_batch = {
        1: [
            make_raw_line(time=f"2024-01-05 10:00:{second}") for second in (55, 50, 58)
        ],
        2: [
            make_raw_line(time="2024-01-05 10:00:05"),
            make_raw_line(),
            make_raw_line("2", None),
        ],
    }
    for batch_no in receipt_order:
        load.Inbox(spark, inbox_path).deliver(
            make_df(spark, SOURCE_LINE_SCHEMA, lines_by_batch[batch_no]), batch_no
        )
    crash_then_resume(
        load,
        lambda: load.start_load(
            spark, inbox_path, storage, pace=TriggerOptions(files_per_trigger)
        ),
    )

    store = SalesStore(spark, storage)
    assert len(list(tmp_path.glob("inbox/deliveries/part=1/*/*.parquet"))) > 1
    assert collect_sorted_tuples(store.warehouse(), "invoicedate") == [
        (parse_timestamp("2024-01-05 10:00:50"),)
    ]
    assert collect_sorted_tuples(store.daily()) == [(date(2024, 1, 5), 1, 1, 1)]


def test_drift_monitor_counts_rows_that_arrive_before_run_metadata(
    spark, tmp_path, storage
):
    inbox_path = str(tmp_path / "inbox")
    baseline = {
        "baseline_id": 1,
        "model_id": 1,
        "feature_name": "total_orders_count",
        "mean_value": 2.0,
    }
    baselines_df = make_df(spark, BASELINE_WITH_ID_SCHEMA, [baseline])
    for order_count, known_runs in ((1, []), (5, [{"run_id": 1, "model_id": 1}])):
        runs_df = spark.read.parquet(write_table(tmp_path, "scoring_runs", known_runs))
        monitor = live_tables.build_drift_monitor(runs_df, baselines_df)
        features_df = make_df(
            spark,
            ARCHIVED_FEATURES_SCHEMA,
            [{"run_id": 1, "total_orders_count": order_count}],
        )
        replay(
            [features_df],
            inbox_path,
            partial(monitor.start, spark, inbox_path, storage),
        )

    assert collect_sorted_tuples(
        monitor.read(spark, storage), "value_count", "mean_value", "mean_drift"
    ) == [(2, 3.0, True)]


def test_rows_are_scored_or_quarantined_exactly_once(
    spark, tmp_path, storage, crash_then_resume
):
    inbox_path = str(tmp_path / "inbox")
    valid_rows = [
        dict.fromkeys(MODEL_INPUTS, n) | {"customerid": n, "target": n % 2}
        for n in range(6)
    ]
    make_df(
        spark,
        ARCHIVED_FEATURES_SCHEMA,
        [*valid_rows, valid_rows[0] | {"customerid": 9, "avg_order_30": None}],
    ).write.parquet(inbox_path)
    model = fit_classifier(
        make_df(spark, ARCHIVED_FEATURES_SCHEMA, valid_rows), BoostingConfig(trees=1)
    )
    model_path = save_model(spark, model, storage, model_id=1)
    stream = scoring.ScoreStream(spark, storage)
    crash_then_resume(scoring, lambda: stream.start(inbox_path, model_path))

    assert collect_sorted_tuples(stream.scores(), "customerid") == [
        (n,) for n in range(6)
    ]
    assert collect_sorted_tuples(stream.set_aside(), "customerid") == [(9,)]


def test_files_in_plain_directory_are_ingested_exactly_once(
    spark, tmp_path, storage, crash_then_resume
):
    feed_dir = tmp_path / "drop" / "main"
    feed_dir.mkdir(parents=True)
    job = intake.FileIngestion(spark, storage)
    (feed_dir / "north.csv").write_bytes(csv_from_lines([make_raw_line("1")]))
    job.start(str(feed_dir.parent)).awaitTermination()
    (feed_dir / "south.xlsx").write_bytes(workbook_from_lines([make_raw_line("2")]))
    (feed_dir / "west.csv").write_bytes(csv_from_lines([]))
    crash_then_resume(intake, lambda: job.start(str(feed_dir.parent)))

    assert collect_sorted_tuples(job.lines(), "invoiceno") == [("1",), ("2",)]
    assert collect_sorted_tuples(job.log(), "status", "reason") == [
        ("landed", None),
        ("landed", None),
        ("refused", "no rows"),
    ]


def test_detects_overwritten_hidden_and_empty_files_in_plain_directory(
    spark, tmp_path, storage
):
    feed_dir = tmp_path / "drop" / "main"
    feed_dir.mkdir(parents=True)
    job = intake.FileIngestion(spark, storage)
    updated_files = {
        "north.csv": csv_from_lines([make_raw_line("1"), make_raw_line("2")]),
        "_south.csv": csv_from_lines([make_raw_line("3")]),
        ".east.xlsx": b"",
    }
    for batch_files in (
        {"north.csv": csv_from_lines([make_raw_line("1")])},
        {},
        updated_files,
    ):
        for name, content in batch_files.items():
            (feed_dir / name).write_bytes(content)
        job.start(str(feed_dir.parent)).awaitTermination()

    assert collect_sorted_tuples(job.lines(), "invoiceno") == [
        ("1",),
        ("1",),
        ("2",),
        ("3",),
    ]
    assert collect_sorted_tuples(job.log(), "status", "reason") == [
        *[("landed", None)] * 3,
        ("refused", "no content"),
    ]


def test_ingestion_log_has_one_row_per_file(spark, tmp_path):
    lines = [make_raw_line("1", "2024-01-09"), make_raw_line("C2", None)]
    files = [
        ("a.xlsx", workbook_from_lines(lines)),
        ("a.xlsx", workbook_from_lines(lines)),
        ("b.CSV", csv_from_lines(lines[1:])),
    ]
    files += [("c.csv", None), ("d.xlsx", b""), ("e.txt", b"note"), ("csv", None)]
    write_table(
        tmp_path,
        "source_files",
        (make_delivered_file(file_id, *file) for file_id, file in enumerate(files)),
    )

    assert collect_sorted_tuples(stream_file_intake(spark, str(tmp_path))) == [
        (0, "landed", 2, parse_timestamp("2024-01-09")),
        (1, "landed", 2, parse_timestamp("2024-01-09")),
        (2, "landed", 1, None),
        (3, "refused", 0, None),
        (4, "refused", 0, None),
        (5, "ignored", 0, None),
        (6, "ignored", 0, None),
    ]
