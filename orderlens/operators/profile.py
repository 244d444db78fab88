"""Feature profiling: count, mean, sample standard deviation and quartiles.

A profile has one row per combination of ``keys`` and ``feature_name``. Nulls are ignored per feature.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    ceil,
    col,
    flatten,
    floor,
    inline,
    lit,
    nanvl,
    percentile,
    percentile_approx,
    size,
    stddev_samp,
    struct,
    transform,
    when,
)

from orderlens.operators.frames import prepare_lookup_join
from orderlens.operators.ordering import (
    SLICE_COLUMN,
    add_sort_position,
    is_single_slice,
)
from orderlens.schemas import MODEL_INPUTS

QUARTILES = {"median_value": 0.5, "q25_value": 0.25, "q75_value": 0.75}


def _to_double_or_null(column_name: str) -> Column:
    return nanvl(col(column_name).cast("double"), lit(None))


def _aggregate_per_feature(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    build_aggregates: Callable[[Column], list[Column]],
) -> DataFrame:
    """Aggregate all features in wide format, then unpivot to one row per group and feature."""
    feature_structs = [
        struct(
            lit(name).alias("feature_name"), *build_aggregates(_to_double_or_null(name))
        )
        for name in features
    ]
    return (
        df.groupBy(*keys)
        .agg(array(feature_structs).alias("features"))
        .select(*keys, inline("features"))
    )


def _moment_aggregates(value: Column) -> list[Column]:
    return [
        F.count(value).alias("value_count"),
        avg(value).alias("mean_value"),
        stddev_samp(value).alias("std_value"),
    ]


def compute_moments(
    df: DataFrame, keys: Sequence[str] = (), features: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Compute each feature's count, mean and sample standard deviation. Supports streaming DataFrames."""
    return _aggregate_per_feature(df, keys, features, _moment_aggregates)


def compute_approximate_profile(
    df: DataFrame,
    keys: Sequence[str] = (),
    features: Sequence[str] = MODEL_INPUTS,
    accuracy: int = 5_000,
) -> DataFrame:
    """Compute a profile in a single pass. Quartiles have a relative rank error of at most ``1 / accuracy``."""

    def build_aggregates(value: Column) -> list[Column]:
        estimates = percentile_approx(value, list(QUARTILES.values()), accuracy)
        return [
            *_moment_aggregates(value),
            *(estimates[index].alias(name) for index, name in enumerate(QUARTILES)),
        ]

    return _aggregate_per_feature(df, keys, features, build_aggregates)


def compute_exact_profile(
    df: DataFrame, keys: Sequence[str] = (), features: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Compute a profile with exact quartiles. Scans ``df`` twice."""
    group_cols = [*keys, "feature_name"]
    quantiles = compute_exact_quantiles(df, list(QUARTILES.values()), keys, features)
    quartile_aggs = (
        F.max(when(col("share") == probability, col("quantile"))).alias(name)
        for name, probability in QUARTILES.items()
    )
    return (
        compute_moments(df, keys, features)
        .unionByName(quantiles, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("value_count", "mean_value", "std_value")
            ),
            *quartile_aggs,
        )
    )


def compute_exact_quantiles(
    df: DataFrame,
    probabilities: Sequence[float],
    keys: Sequence[str] = (),
    features: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Return one linearly interpolated ``quantile`` row per group, feature and probability (``share``).

    Distinct values are counted and range-partitioned into slices. The built-in ``percentile`` processes
    a whole group in one task, so it is used only when all values fit in a single slice.
    """
    group_cols = [*keys, "feature_name"]
    values = df.select(
        *keys, *(_to_double_or_null(name).alias(name) for name in features)
    )
    value_counts = (
        values.unpivot(list(keys), list(features), "feature_name", "value")
        .groupBy(*group_cols, "value")
        .count()
    )
    sorted_counts = add_sort_position(
        value_counts.filter(col("value").isNotNull()), *group_cols, "value"
    )
    if not is_single_slice(sorted_counts):
        return _select_ranks_across_slices(sorted_counts, group_cols, probabilities)
    probability_array = lit(list(probabilities))
    quantiles = sorted_counts.groupBy(*group_cols).agg(
        percentile("value", probability_array, col("count")).alias("quantile")
    )
    return quantiles.select(
        *group_cols, inline(arrays_zip(probability_array.alias("share"), "quantile"))
    )


def _select_ranks_across_slices(
    sorted_counts: DataFrame, group_cols: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute quantiles across slices, using per-slice counts to scan only those that contain a target rank."""

    def build_target_ranks(probability: Column) -> Column:
        position = probability * (col("group_size") - 1)
        weight = (position - floor(position)).alias("weight")
        ranks = (floor(position), ceil(position))
        return array(
            [
                struct(probability.alias("share"), rank.alias("rank"), weight)
                for rank in ranks
            ]
        )

    slice_counts = (
        sorted_counts.groupBy(*group_cols, SLICE_COLUMN)
        .agg(F.sum("count").alias("count"))
        .withColumn("group_size", F.sum("count").over(Window.partitionBy(*group_cols)))
        .withColumns(
            {
                "first_rank": lit(0),
                "targets": flatten(
                    transform(lit(list(probabilities)), build_target_ranks)
                ),
            }
        )
    )
    target_slices = prepare_lookup_join(
        _filter_to_target_ranks(slice_counts, group_cols, SLICE_COLUMN).select(
            *group_cols, SLICE_COLUMN, "first_rank", "targets"
        )
    )
    target_values = _filter_to_target_ranks(
        sorted_counts.join(target_slices, [*group_cols, SLICE_COLUMN]),
        [*group_cols, SLICE_COLUMN],
        "value",
    )
    low, high = F.min("value"), F.max("value")
    return (
        target_values.select(*group_cols, "value", inline("targets"))
        .groupBy(*group_cols, "share")
        .agg((low + (high - low) * F.max("weight")).alias("quantile"))
    )


def _filter_to_target_ranks(
    counts: DataFrame, partition_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Assign each row ``count`` consecutive ranks, offset by ``first_rank``, and keep rows covering a target rank."""
    first_rank = col("first_rank")
    count = col("count")
    preceding_count = (
        F.sum(count).over(Window.partitionBy(*partition_cols).orderBy(order_col))
        - count
    )
    targets_in_range = F.filter(
        "targets",
        lambda target: target["rank"].between(first_rank, first_rank + count - 1),
    )
    return (
        counts.withColumn("first_rank", first_rank + preceding_count)
        .withColumn("targets", targets_in_range)
        .filter(size("targets") > 0)
    )
