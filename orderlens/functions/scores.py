"""Per-customer expressions for the hold-out split, prediction and segment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, conv, isnan, lit, md5, substring, when

from orderlens.settings import DECISION_THRESHOLD, BoostingConfig, SegmentThresholds


def is_probability(value: Column) -> Column:
    """Return whether a value is in [0, 1]. False for NaN."""
    return value.between(0.0, 1.0)


def is_held_out(boosting: BoostingConfig = BoostingConfig()) -> Column:
    """Return whether the customer is in the hold-out set, using a deterministic hash of the seed and ``customerid``."""
    digest = md5(concat(lit(f"{boosting.seed}:"), col("customerid").cast("string")))
    return (
        conv(substring(digest, 1, 8), 16, 10).cast("long") % 100 < boosting.holdout_pct
    )


def prediction(threshold: Column | float = DECISION_THRESHOLD) -> Column:
    """Return 1 if the probability is at or above the threshold, else 0. Null unless both are in [0, 1]."""
    probability = col("probability")
    threshold = lit(threshold)
    return when(
        is_probability(probability) & is_probability(threshold),
        (probability >= threshold).cast("int"),
    )


def segment(
    thresholds: SegmentThresholds = SegmentThresholds(),
    probability: Column | None = None,
) -> Column:
    """Bucket a probability into ``high``, ``medium`` or ``low``. Null unless it is in [0, 1]."""
    probability = col("probability") if probability is None else probability
    bucket = (
        when(probability >= thresholds.high, "high")
        .when(probability >= thresholds.medium, "medium")
        .otherwise("low")
    )
    return when(is_probability(probability), bucket)


def passes_gate(auc: Column, min_auc: float | None) -> Column:
    """Return whether the AUC is at least ``min_auc``. Null and NaN fail; everything passes if ``min_auc`` is None."""
    if min_auc is None:
        return lit(True)
    return auc.isNotNull() & ~isnan(auc) & (auc >= min_auc)
