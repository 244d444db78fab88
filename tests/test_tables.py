"""Tests for table storage under interrupted, retried and repeated writes."""

from types import SimpleNamespace

import pytest

from orderlens.jobs.model_store import ModelStore
from orderlens.schemas import BASELINE_SCHEMA, LONG, STRING, record
from orderlens.session import get_checkpoint_dir
from orderlens.sources.tables import UpsertTable, PartitionedTable, OverwriteTable
from tests.support.builders import make_df, collect_sorted_tuples

KEY_VALUE_SCHEMA = record(key=LONG, value=STRING)


@pytest.fixture
def pairs(spark):
    return lambda values: make_df(
        spark,
        KEY_VALUE_SCHEMA,
        ({"key": key, "value": value} for key, value in values.items()),
    )


def test_only_committed_writes_are_read(spark, storage, pairs):
    table = PartitionedTable(spark, storage, KEY_VALUE_SCHEMA)
    table.draft(pairs({1: "stopped"}), 1)
    assert (table.parts(), collect_sorted_tuples(table.read())) == ([], [])

    table.append(pairs({1: "retried"}))
    table.append(pairs({2: "first"}))
    table.put(pairs({2: "second"}), 2)
    assert collect_sorted_tuples(table.read()) == [(1, "retried"), (2, "second")]


def test_overwrite_removes_stale_rows_and_preserves_reader_snapshot(
    spark, storage, pairs
):
    table = OverwriteTable(spark, storage, KEY_VALUE_SCHEMA)
    assert table.replace(pairs({1: "a", 2: "b"})) == 2
    snapshot_df = table.read()

    assert table.replace(table.read().filter("key = 2")) == 1
    assert collect_sorted_tuples(table.read()) == [(2, "b")]
    assert snapshot_df.count() == 2


def test_upserts_keep_latest_row_per_key_across_compactions(
    spark, storage, pairs, monkeypatch
):
    monkeypatch.setattr(UpsertTable, "COMPACT_EVERY", 3)
    table = UpsertTable(spark, storage, KEY_VALUE_SCHEMA, ["key"])
    expected = {}
    for updates in (
        {1: "a", 2: "a"},
        {2: "b"},
        {2: "b"},
        {},
        {3: "c"},
        {3: None},
        {2: "d"},
    ):
        table.upsert(pairs(updates))
        expected |= updates
        assert dict(collect_sorted_tuples(table.read())) == expected

    assert {path.split("part=")[1][0] for path in table.read().inputFiles()} == {
        "6",
        "7",
    }


def test_history_append_is_idempotent_per_id_and_preserves_existing_rows(
    spark, storage
):
    def make_baseline_df(model_id, *means):
        rows = (
            {"model_id": model_id, "feature_name": "x", "mean_value": mean}
            for mean in means
        )
        return make_df(spark, BASELINE_SCHEMA, rows)

    history = ModelStore(spark, storage).baselines
    history.adopt(make_baseline_df(2, 0.5).union(make_baseline_df(7, 1.0, 1.0)))
    history.draft(make_baseline_df(None, 9.0), 8)
    assert history.next_id() == 8

    history.append(make_baseline_df(None, 2.0, 2.0), 8)
    history.append(make_baseline_df(None, 3.0), 8)
    history.append(make_baseline_df(None), 9)
    assert collect_sorted_tuples(history.read(), "model_id", "mean_value") == [
        (2, 0.5),
        (7, 1.0),
        (7, 1.0),
        (8, 2.0),
    ]
    assert (history.next_id(), history.read(2).count()) == (9, 1)
    with pytest.raises(ValueError, match="already holds"):
        history.adopt(make_baseline_df(9, 1.0))


def test_interrupted_append_can_be_retried_out_of_order(spark, storage):
    history = ModelStore(spark, storage).baselines
    baseline_df = make_df(spark, BASELINE_SCHEMA, [{"feature_name": "x"}])
    history.adopt(make_df(spark, BASELINE_SCHEMA, [{"model_id": 1}, {"model_id": 3}]))
    history.draft(baseline_df, 4)
    for model_id in (5, 4, 4, 2, 3):
        history.append(baseline_df, model_id)

    assert collect_sorted_tuples(history.read(), "model_id", "feature_name") == [
        (1, None),
        (2, "x"),
        (3, None),
        (4, "x"),
        (5, "x"),
    ]
    assert [history.read(model_id).count() for model_id in (1, 2, 4, 6)] == [1, 1, 1, 0]


def make_fake_cluster_session(conf):
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: conf.get("spark.checkpoint.dir")
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_cluster_session({}))
