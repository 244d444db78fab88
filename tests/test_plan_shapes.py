"""Test physical plan properties that results on small datasets would not reveal."""

import re

import pytest
from pyspark.sql.functions import col, lit, raise_error, when, xxhash64

from orderlens.jobs.sales_store import WarehouseTable
from orderlens.operators.features import (
    model_inputs,
    model_inputs_by_shift,
    scoring_inputs,
)
from orderlens.operators.frames import prepare_lookup_join, repartition_small_input
from orderlens.operators.history import fingerprint_agg, with_line_terms
from orderlens.operators.periods import Timeline
from orderlens.operators.warehouse import filter_new_lines
from orderlens.plans import features, staging
from orderlens.session import override_sql_conf
from orderlens.settings import SCORING_WINDOWS
from orderlens.sources.parquet import read_table
from tests.support.builders import collect_sorted_tuples


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with override_sql_conf(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_staging_pushes_down_filters_and_deduplicates_before_single_shuffle(
    spark, tiny_dir, plan_of
):
    post_shuffle_plan, pre_shuffle_plan = plan_of(
        staging.clean_orders(spark, tiny_dir)
    ).split("Exchange")

    assert re.search(r"WindowGroupLimit .*Partial", pre_shuffle_plan)
    assert re.search(r"PushedFilters: \[.*GreaterThan\(quantity,0\)", pre_shuffle_plan)
    assert (
        "Python" not in post_shuffle_plan + pre_shuffle_plan
        and "batch_no" not in pre_shuffle_plan
    )


def test_staging_computes_revenue_after_sort_and_quarantines_with_simple_predicates(
    spark, tiny_dir, plan_of
):
    post_sort_plan, pre_sort_plan = plan_of(
        staging.quarantined_lines(spark, tiny_dir)
    ).split("- Sort", 1)

    assert "revenue" in post_sort_plan and "revenue" not in pre_sort_plan
    assert "isnotnull(CASE" not in post_sort_plan


def test_fingerprint_is_exact_without_per_row_decimal_arithmetic(
    spark, tiny_dir, plan_of
):
    boundary_values_df = spark.createDataFrame(
        [([1, -(2**63), 2**63 - 1],), ([1, -1, 0],)] * 3, "terms array<long>"
    )
    terms_df = (
        with_line_terms(read_table(spark, tiny_dir, "raw_orders"))
        .select("terms")
        .union(boundary_values_df)
    )
    fingerprints_df = terms_df.agg(
        fingerprint_agg(lit(True)), fingerprint_agg(lit(False))
    )
    expected_sums = map(sum, zip(*(row.terms for row in terms_df.collect())))

    assert not re.search("partial_sum.*decimal", plan_of(fingerprints_df))
    assert tuple(fingerprints_df.first()) == (":".join(map(str, expected_sums)), None)


def test_feature_plan_prunes_columns_and_joins_once(spark, tiny_dir, plan_of):
    plan = plan_of(features.scoring_dataset(spark, tiny_dir))

    assert (plan.count("FileScan"), plan.count("Join")) == (2, 1)
    assert not re.search(
        "description|row_hash|NestedLoop|Cartesian|Expand|SinglePartition", plan
    )


def test_extra_shifts_add_no_scans_or_shuffles(
    spark, tiny_dir, like_a_cluster, plan_of
):
    lines_df, timeline = features.load_warehouse_with_timeline(spark, tiny_dir)

    for shifts in ([0], [0, 10, 20, 30, 40]):
        plan = plan_of(model_inputs_by_shift(lines_df, timeline, shifts))
        assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 4)


def test_scoring_aggregates_only_lines_before_cutoff(spark, tiny_dir):
    lines_df = read_table(spark, tiny_dir, "orders_clean")
    timeline = Timeline.of(lines_df, SCORING_WINDOWS)
    invoice_before_cutoff = when(col("invoicedate") < timeline.cutoff, col("invoiceno"))
    guarded_df = lines_df.withColumn(
        "invoiceno",
        invoice_before_cutoff.otherwise(raise_error("a later line was grouped")),
    )

    assert (
        collect_sorted_tuples(scoring_inputs(guarded_df, timeline))
        == collect_sorted_tuples(model_inputs(lines_df, timeline).drop("target"))
        != []
    )


def test_window_filter_prunes_warehouse_month_partitions(
    spark, tiny_dir, storage, plan_of
):
    warehouse = WarehouseTable(spark, storage)
    warehouse.append(read_table(spark, tiny_dir, "orders_clean"))
    window = Timeline.of(warehouse.read(), SCORING_WINDOWS).window

    selected_df = window.select(warehouse.read())
    assert re.search(
        r"PartitionFilters: \[.*order_month#\d+ >= .*order_month#\d+ <= ",
        plan_of(selected_df),
    )
    assert selected_df.count() == warehouse.read().filter(window.holds_line).count()


def test_small_append_avoids_shuffle_and_large_append_avoids_broadcast(
    spark, tiny_dir, plan_of
):
    stored_df = read_table(spark, tiny_dir, "orders_clean")
    with override_sql_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        small_plan, large_plan = (
            plan_of(
                filter_new_lines(stored_df.filter("quantity = 1"), stored_df, row_count)
            )
            for row_count in (1_000, 10**9)
        )

    assert "hashpartitioning" not in small_plan and "Broadcast" not in large_plan


def build_skewed_join(spark):
    join_key = when(col("id") % 3 > 0, col("id") % 1000).otherwise(0)
    facts_df = spark.range(0, 90_000, numPartitions=8).select(
        join_key.alias("key"), xxhash64("id").alias("payload")
    )
    return facts_df.join(prepare_lookup_join(facts_df.groupBy("key").count()), "key")


def test_small_lookup_is_broadcast_without_shuffling_facts(spark, plan_of):
    plan = plan_of(build_skewed_join(spark))

    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_lookup_allows_adaptive_skew_join(spark, like_a_cluster, plan_of):
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with override_sql_conf(spark, skew_conf):
        joined_df = build_skewed_join(spark)
        assert joined_df.toArrow().num_rows == 90_000

    assert "skew=true" in plan_of(joined_df)


def test_repartitions_only_inputs_with_too_few_splits(spark, medium_dir, storage):
    if spark.sparkContext.defaultParallelism < 3:
        pytest.skip("there are no idle cores to spread to")
    repartitioned_df = repartition_small_input(
        read_table(spark, medium_dir, "orders_clean")
    )
    assert repartitioned_df.rdd.getNumPartitions() > 2

    repartitioned_df.write.parquet(storage)
    multi_file_df = spark.read.parquet(storage)
    assert repartition_small_input(multi_file_df) is multi_file_df
