"""Predictions, segments and reports derived from stored scores.

A score is valid if its probability lies within [0, 1].
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    unix_date,
    when,
)

from orderlens.functions.numbers import money_sum, rounded_percent
from orderlens.functions.scores import is_probability, prediction, segment
from orderlens.functions.times import day_interval, timestamp_ntz_literal, in_time_range
from orderlens.operators.frames import prepare_lookup_join
from orderlens.operators.ordering import (
    add_cumulative_columns,
    running_max,
    add_sort_position,
)
from orderlens.settings import SegmentThresholds

ABSENT = "absent"

_DAYS_PER_BLOCK = 10


def _with_segment(
    scores: DataFrame, segment_thresholds: SegmentThresholds
) -> DataFrame:
    return scores.filter(is_probability(col("probability"))).withColumn(
        "segment", segment(segment_thresholds)
    )


def classify_scores(
    scores: DataFrame,
    threshold: Column | float,
    segment_thresholds: SegmentThresholds = SegmentThresholds(),
) -> DataFrame:
    """Add the ``prediction`` and ``segment`` columns. Supports streaming DataFrames."""
    return scores.withColumns(
        {"prediction": prediction(threshold), "segment": segment(segment_thresholds)}
    )


def classify_scores_by_model(
    scores: DataFrame,
    models: DataFrame,
    segment_thresholds: SegmentThresholds = SegmentThresholds(),
) -> DataFrame:
    """Classify each score by its model's threshold. A missing or invalid threshold gives a null prediction."""
    with_threshold = scores.join(
        prepare_lookup_join(models.select("model_id", "threshold")), "model_id", "left"
    )
    return classify_scores(with_threshold, col("threshold"), segment_thresholds).drop(
        "threshold"
    )


def find_models_without_threshold(scores: DataFrame, models: DataFrame) -> DataFrame:
    """Return the models in ``scores`` that lack a valid threshold, with the number of affected scores."""
    counts = scores.groupBy("model_id").agg(count("*").alias("undecided_scores"))
    return counts.join(
        models.filter(is_probability(col("threshold"))), "model_id", "left_anti"
    )


def count_classes(df: DataFrame, column: str, *keys: str) -> DataFrame:
    """Count rows per class in a label or prediction column. Missing values are reported as ``"null"``."""
    class_value = coalesce(col(column).cast("string"), lit("null"))
    return df.groupBy(
        lit(column).alias("kind"), *keys, class_value.alias("class_value")
    ).agg(count("*").alias("row_count"))


def summarize_probabilities(scores: DataFrame) -> DataFrame:
    """Return each run's valid and invalid score counts and the min, max and mean of its valid probabilities."""
    valid_probability = when(is_probability(col("probability")), col("probability"))
    return scores.groupBy("run_id").agg(
        count(valid_probability).alias("valid_scores"),
        count_if(valid_probability.isNull()).alias("invalid_scores"),
        F.min(valid_probability).alias("min_probability"),
        F.max(valid_probability).alias("max_probability"),
        avg(valid_probability).alias("mean_probability"),
    )


def compute_segment_distribution(
    scores: DataFrame, segment_thresholds: SegmentThresholds = SegmentThresholds()
) -> DataFrame:
    """Return the customer count, integer percentage of the run and mean probability per run and segment."""
    segments = (
        _with_segment(scores, segment_thresholds)
        .groupBy("run_id", "segment")
        .agg(count("*").alias("customers"), avg("probability").alias("mean"))
    )
    run_size = F.sum("customers").over(Window.partitionBy("run_id"))
    # Remove floating-point summation error first so that a tie such as 0.405 rounds deterministically.
    rounded_mean = bround(F.round("mean", 12), 2)
    return segments.withColumn("run_size", run_size).select(
        "run_id",
        "segment",
        "customers",
        rounded_percent(col("customers"), col("run_size")).alias("share_pct"),
        rounded_mean.alias("mean_probability"),
    )


def pivot_predictions_by_segment(classified_scores: DataFrame) -> DataFrame:
    """Return the integer percentages of non-null predictions in classes 0 and 1 per run and segment."""
    customer_count = count("*")
    percentages = (
        rounded_percent(count_if(col("prediction") == label), customer_count).alias(
            f"pred_{label}"
        )
        for label in (0, 1)
    )
    return (
        classified_scores.filter(col("prediction").isNotNull())
        .groupBy("run_id", "segment")
        .agg(customer_count.alias("customers"), *percentages)
    )


def count_segment_transitions(
    scores: DataFrame, segment_thresholds: SegmentThresholds = SegmentThresholds()
) -> DataFrame:
    """Count segment transitions between consecutive runs, including customers present in only one of the two.

    Each score is used in up to two comparisons: once as the current run and once as the previous run.
    A single aggregation per customer combines both sides, avoiding a self-join of the scores.
    """
    valid_scores = _with_segment(scores, segment_thresholds)
    run_ids = add_sort_position(valid_scores.select("run_id").distinct(), "run_id")
    run_pairs = add_cumulative_columns(
        run_ids, [], previous_run_id=running_max(col("run_id"))
    )
    exploded_pairs = run_pairs.filter(col("previous_run_id").isNotNull()).select(
        "run_id",
        "previous_run_id",
        explode(array("run_id", "previous_run_id")).alias("scored_in"),
    )

    def get_segment_for_run(run_id_col: str) -> Column:
        probability = F.max(
            when(col("scored_in") == col(run_id_col), col("probability"))
        )
        return coalesce(segment(segment_thresholds, probability), lit(ABSENT))

    customer_transitions = (
        valid_scores.withColumnRenamed("run_id", "scored_in")
        .join(prepare_lookup_join(exploded_pairs), "scored_in")
        .groupBy("run_id", "previous_run_id", "customerid")
        .agg(
            get_segment_for_run("previous_run_id").alias("from_segment"),
            get_segment_for_run("run_id").alias("to_segment"),
        )
    )
    by_transition = customer_transitions.groupBy(
        "run_id", "previous_run_id", "from_segment", "to_segment"
    )
    return by_transition.agg(count("*").alias("customers"))


def aggregate_purchases_by_segment(
    scores: DataFrame,
    lines: DataFrame,
    horizon_days: int = 30,
    segment_thresholds: SegmentThresholds = SegmentThresholds(),
) -> DataFrame:
    """Aggregate actual buyers and revenue within ``horizon_days`` of scoring, per run and segment.

    Only scores whose full horizon is covered by the warehouse are included. The range join is binned into
    an equi-join on customer and date bucket, which also distributes a skewed customer's lines across tasks.
    """
    min_time, max_time = lines.agg(F.min("invoicedate"), F.max("invoicedate")).first()
    start = col("scored_at")
    end = col("scored_at") + day_interval(horizon_days)
    eligible_scores = _with_segment(scores, segment_thresholds).filter(
        (start >= timestamp_ntz_literal(min_time))
        & (end <= timestamp_ntz_literal(max_time))
    )

    def to_date_bucket(timestamp: Column) -> Column:
        return floor(unix_date(timestamp.cast("date")) / _DAYS_PER_BLOCK)

    purchases = lines.groupBy("customerid", "invoicedate").agg(
        F.sum("revenue").alias("revenue")
    )
    buyer_revenue = (
        purchases.withColumn("block", to_date_bucket(col("invoicedate")))
        .join(
            eligible_scores.withColumn(
                "block", explode(sequence(to_date_bucket(start), to_date_bucket(end)))
            ),
            ["customerid", "block"],
        )
        .filter(in_time_range(col("invoicedate"), start, end))
        .groupBy("run_id", "segment", "customerid")
        .agg(F.sum("revenue").alias("revenue"))
    )
    customer_count = count("probability")
    buyer_count = count("revenue")
    return (
        eligible_scores.select("run_id", "segment", "probability")
        .unionByName(buyer_revenue.drop("customerid"), allowMissingColumns=True)
        .groupBy("run_id", "segment")
        .agg(
            customer_count.alias("customers"),
            buyer_count.alias("buyers"),
            (buyer_count / customer_count).alias("repurchase_rate"),
            avg("probability").alias("mean_probability"),
            money_sum("revenue").alias("total_revenue"),
        )
    )
