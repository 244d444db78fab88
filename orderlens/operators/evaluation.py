"""Evaluation metrics for binary classification.

Input rows have a ``target`` of 0 or 1 and a ``probability``. Metrics are grouped by ``keys``, or
computed over all rows if ``keys`` is empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    nullif,
    percentile_approx,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from orderlens.functions.numbers import (
    WIDE_INTEGER,
    divide_half_even,
    zero_if_null,
    ratio_or_zero,
)
from orderlens.functions.scores import is_probability, prediction
from orderlens.operators.ordering import (
    add_cumulative_columns,
    add_sort_position,
    total,
)

_AUC_STEPS = 10_000


def labelled_scores(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Join valid scores to their ``target`` labels on customer and run."""
    valid_labels = labels.filter(col("target").isin(0, 1)).select(
        "customerid", "run_id", "target"
    )
    return scores.filter(is_probability(col("probability"))).join(
        valid_labels, ["customerid", "run_id"]
    )


def _class_counts() -> list[Column]:
    target = col("target")
    return [
        count_if(target == 1).alias("positives"),
        count_if(target == 0).alias("negatives"),
    ]


def exact_auc(
    scores: DataFrame, keys: Sequence[str] = (), score: str = "probability"
) -> DataFrame:
    """Compute ``auc``, the fraction of correctly ranked positive-negative pairs (ties count as half), and
    ``roc_auc``, the same value rounded half-even to 4 decimals. Both are null unless both classes are present.

    Uses a cumulative count of the negatives below each distinct score to avoid a pairwise join.
    """
    counts_by_score = scores.groupBy(*keys, score).agg(*_class_counts())
    cumulative_counts = add_cumulative_columns(
        add_sort_position(counts_by_score, *keys, score),
        keys,
        lower=total(col("negatives")),
    )
    doubled_concordant_pairs = col("positives").cast(WIDE_INTEGER) * (
        2 * col("lower") + col("negatives")
    )
    totals = cumulative_counts.groupBy(*keys).agg(
        zero_if_null(F.sum("positives")).alias("positives"),
        zero_if_null(F.sum("negatives")).alias("negatives"),
        F.sum(doubled_concordant_pairs).alias("half_wins"),
    )
    doubled_pair_count = nullif(
        col("positives").cast(WIDE_INTEGER) * col("negatives") * 2, lit(0)
    )
    return totals.select(
        *keys,
        "positives",
        "negatives",
        (col("half_wins").cast("double") / doubled_pair_count).alias("auc"),
        (
            divide_half_even(col("half_wins") * _AUC_STEPS, doubled_pair_count)
            / _AUC_STEPS
        ).alias("roc_auc"),
    )


def approximate_auc(
    scores: DataFrame, keys: Sequence[str], num_quantiles: int = 500
) -> DataFrame:
    """Estimate ``roc_auc`` to within ``2 / num_quantiles`` in a single pass, without sorting the input.

    The AUC is computed from ``num_quantiles`` evenly spaced quantiles per class. Quantiles adapt to the
    score distribution, so the error bound holds even when scores are tightly clustered.
    """
    quantile_levels = [(i + 0.5) / num_quantiles for i in range(num_quantiles)]

    def class_quantiles(target: int) -> Column:
        return percentile_approx(
            when(col("target") == target, col("probability")),
            quantile_levels,
            10 * num_quantiles,
        )

    summaries = scores.groupBy(*keys).agg(
        *_class_counts(), concat(class_quantiles(0), class_quantiles(1)).alias("points")
    )
    exploded = summaries.select(
        *keys,
        "positives",
        "negatives",
        posexplode_outer("points").alias("place", "score"),
    )
    is_negative = col("place") < num_quantiles
    cumulative_negatives = count_if(is_negative).over(
        Window.partitionBy(*keys).orderBy("score")
    )
    tied_negatives = count_if(is_negative).over(Window.partitionBy(*keys, "score"))
    concordant_counts = exploded.withColumn(
        "wins", when(~is_negative, cumulative_negatives - tied_negatives / 2)
    )
    return concordant_counts.groupBy(*keys, "positives", "negatives").agg(
        (F.sum("wins") / num_quantiles**2).alias("roc_auc")
    )


def class_report(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus macro and weighted averages and accuracy."""
    target, predicted = col("target"), prediction()

    def build_class_row(label: int) -> Column:
        true_positives = count_if((target == label) & (predicted == label))
        support = count_if(target == label)
        predicted_count = count_if(predicted == label)
        row = struct(
            lit(str(label)).alias("report_row"),
            ratio_or_zero(true_positives, predicted_count).alias("precision_score"),
            ratio_or_zero(true_positives, support).alias("recall_score"),
            ratio_or_zero(2 * true_positives, predicted_count + support).alias(
                "f1_score"
            ),
            support.alias("support"),
        )
        return when(support + predicted_count > 0, row)

    group_metrics = scores.groupBy(*keys).agg(
        array_compact(array(build_class_row(0), build_class_row(1))).alias("classes"),
        count("*").alias("rows"),
        avg((target == predicted).cast("int")).alias("accuracy"),
    )

    def build_average_row(name: str, weighted: bool) -> Column:
        def average_metric(score: str) -> Column:
            terms = transform(
                "classes", lambda row: row[score] * (row.support if weighted else 1)
            )
            total_weight = col("rows") if weighted else size("classes")
            return ratio_or_zero(
                aggregate(terms, lit(0.0), lambda acc, x: acc + x), total_weight
            ).alias(score)

        averages = map(average_metric, ("precision_score", "recall_score", "f1_score"))
        return struct(
            lit(name).alias("report_row"), *averages, col("rows").alias("support")
        )

    report = concat(
        "classes",
        array(
            build_average_row("macro", weighted=False),
            build_average_row("weighted", weighted=True),
        ),
    )
    return group_metrics.select(*keys, inline(report), "accuracy")


def sweep_thresholds(
    scores: DataFrame, keys: Sequence[str] = (), step_pct: int = 5
) -> DataFrame:
    """Compute the confusion matrix, precision and recall at each threshold from 0 to 100 percent.

    Rows are first binned by the number of thresholds they meet, so only the bin counts are exploded.
    """
    thresholds = list(range(0, 101, step_pct))
    thresholds_met = sum(
        (col("probability") >= pct / 100).cast("int") for pct in thresholds
    )
    bin_counts = scores.groupBy(*keys, thresholds_met.alias("reached")).agg(
        *_class_counts()
    )
    is_predicted_positive = col("place") < col("reached")

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(name)).otherwise(0))

    confusion_matrix = (
        bin_counts.select(
            "*", posexplode(lit(thresholds)).alias("place", "threshold_pct")
        )
        .groupBy(*keys, "threshold_pct")
        .agg(
            sum_if("positives", is_predicted_positive).alias("true_positives"),
            sum_if("negatives", is_predicted_positive).alias("false_positives"),
            sum_if("positives", ~is_predicted_positive).alias("false_negatives"),
            sum_if("negatives", ~is_predicted_positive).alias("true_negatives"),
        )
    )
    true_positives = col("true_positives")
    return confusion_matrix.withColumns(
        {
            "precision_score": ratio_or_zero(
                true_positives, true_positives + col("false_positives")
            ),
            "recall_score": ratio_or_zero(
                true_positives, true_positives + col("false_negatives")
            ),
        }
    )
