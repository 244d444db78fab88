"""Data quality: null, range and uniqueness checks, violation counts and orphaned rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from orderlens.errors import QualityGateError
from orderlens.functions.lines import is_sale, rejection_conditions
from orderlens.operators.slices import get_slice_key
from orderlens.operators.staging import normalize_and_hash_lines
from orderlens.schemas import STAGED_LINE_SCHEMA, TEXT_COLUMNS

REQUIRED_COLUMNS = tuple(
    name for name in STAGED_LINE_SCHEMA.names if name != "description"
)


def build_line_checks() -> dict[str, Column]:
    """Return the null and range checks for staged lines, mapping each check name to its violation condition."""
    return {
        **{f"null_{name}": col(name).isNull() for name in REQUIRED_COLUMNS},
        "quantity_not_positive": col("quantity") <= 0,
        "revenue_not_positive": col("revenue") <= 0,
        "unitprice_negative": col("unitprice") < 0,
    }


def prepare_raw_for_checks(raw_lines: DataFrame) -> DataFrame:
    """Add ``revenue`` and ``row_hash`` to raw lines for validation, preserving the original column values."""
    hashed = normalize_and_hash_lines(
        raw_lines.withColumn("_delivered", struct(*TEXT_COLUMNS))
    )
    return hashed.withColumns(
        {name: col("_delivered")[name] for name in TEXT_COLUMNS}
    ).drop("_delivered")


def build_quality_report(
    lines: DataFrame, checks: Mapping[str, Column] | None = None, key: str = "row_hash"
) -> DataFrame:
    """Return ``check_name``, ``violations`` and ``passed`` for each row-level check and for key uniqueness.

    Row-level checks run in a single pass without a shuffle. The uniqueness check shuffles only the key
    and counts duplicated keys, not duplicate rows.
    """
    checks = build_line_checks() if checks is None else checks
    counts = lines.agg(
        *(count_if(condition).alias(name) for name, condition in checks.items())
    )
    return (
        counts.unpivot([], list(checks), "check_name", "violations")
        .unionByName(
            _count_duplicate_keys(lines, key).withColumn(
                "check_name", lit(f"duplicate_{key}")
            )
        )
        .withColumn("passed", col("violations") == 0)
    )


def enforce_quality(
    lines: DataFrame,
    checks: Mapping[str, Column] | None = None,
    key: str = "row_hash",
    summary: Sequence[Column] = (),
) -> tuple:
    """Run the quality checks and raise a :class:`QualityGateError` listing any that fail.

    If all pass, return the ``summary`` aggregate values, computed in the same pass as the row-level checks.
    """
    checks = build_line_checks() if checks is None else checks
    # Project the flags first so each amount is decoded once; an aggregate would decode it for every check.
    flags = {
        f"_violated_{index}": condition
        for index, condition in enumerate(checks.values())
    }
    totals = lines.withColumns(flags).agg(*map(count_if, flags), *summary).first()
    violations = dict(zip(checks, totals)) | {
        f"duplicate_{key}": _count_duplicate_keys(lines, key).first()[0]
    }
    if failed_checks := {name: count for name, count in violations.items() if count}:
        raise QualityGateError(failed_checks)
    return totals[len(checks) :]


def _count_duplicate_keys(lines: DataFrame, key: str) -> DataFrame:
    slice_cols = get_slice_key(lines) if key == "row_hash" else []
    return (
        lines.groupBy(key, *slice_cols)
        .count()
        .agg(count_if(col("count") > 1).alias("violations"))
    )


def count_violations(raw_lines: DataFrame, per: Sequence[str]) -> DataFrame:
    """Count the raw lines that violate each rule and those that are valid. Supports streaming DataFrames."""
    is_missing_date = col("invoicedate").isNull()
    violation_conditions = rejection_conditions() | {"no_date": is_missing_date}
    reported_checks = (
        "no_invoice",
        "no_date",
        "no_customer",
        "cancelled",
        "bad_quantity",
        "bad_price",
    )
    return raw_lines.groupBy(*per).agg(
        F.count("*").alias("line_count"),
        *(count_if(violation_conditions[name]).alias(name) for name in reported_checks),
        count_if(is_sale() & ~is_missing_date).alias("sound_lines"),
    )


def count_orphans(
    child_tables: Mapping[str, DataFrame], parent_df: DataFrame, key: str
) -> DataFrame:
    """Count rows per child table and foreign key value that have no match in the parent table."""
    child_keys = (
        df.select(lit(table_name).alias("child_table"), key)
        for table_name, df in child_tables.items()
    )
    counts = (
        reduce(DataFrame.unionByName, child_keys)
        .groupBy("child_table", key)
        .agg(F.count("*").alias("orphan_rows"))
    )
    return counts.join(parent_df.select(key), key, "left_anti").select(
        "child_table", key, "orphan_rows"
    )
