"""DataFrame utilities: literal rows, partition sizing, and skew-tolerant joins and deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from orderlens.session import materialize

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
ONE_TASK_LIMIT_BYTES = 8 * 1024 * 1024

_SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024
_SMALLEST_TASK_BYTES = 256 * 1024
_FULL_TASK_BYTES = 16 * 1024 * 1024


def literal_rows(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping[str, Any]] = ()
) -> DataFrame:
    """Create a small DataFrame of control records without using a Python worker. Missing fields are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def literal_column(
    spark: SparkSession, name: str, data_type: DataType, values: Iterable[Any]
) -> DataFrame:
    """Create a single-column DataFrame, e.g. of keys that a report must include even if they have no data."""
    return literal_rows(
        spark, StructType().add(name, data_type), ({name: value} for value in values)
    )


def _estimate_input_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input that has too few file splits to use the available cores.

    Useful before expensive per-row work. An input with enough splits is returned unchanged.
    """
    size_bytes = _estimate_input_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _SMALLEST_TASK_BYTES,
    )
    if (
        2 * size_bytes > num_partitions * _SMALLEST_SPLIT_BYTES
        or 2 * len(df.inputFiles()) >= num_partitions
    ):
        return df
    return df.repartition(num_partitions)


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the number of tasks from the input size, with a minimum of one per core."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        _estimate_input_bytes(df) // _FULL_TASK_BYTES,
    )


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the input is small enough for a single task, regardless of partitioning."""
    return _estimate_input_bytes(df) <= ONE_TASK_LIMIT_BYTES


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``.

    Spark plans this as a window group limit on both sides of the shuffle, so each input task shuffles
    at most one row per key, regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")


def prepare_lookup_join(df: DataFrame) -> DataFrame:
    """Prepare the smaller side of a join whose larger side may be skewed.

    The DataFrame is materialized and its size measured. Up to ``BROADCAST_LIMIT_BYTES`` it is broadcast
    to avoid shuffling the larger side. Otherwise it uses a sort-merge join, where adaptive query execution
    (AQE) can split skewed partitions. AQE cannot do so when an aggregate feeds the join directly.
    """
    df = materialize(df)
    size_bytes = df.agg(
        F.sum(octet_length(to_json(struct("*"), {"ignoreNullFields": "false"})))
    ).first()[0]
    return (
        broadcast(df)
        if (size_bytes or 0) <= BROADCAST_LIMIT_BYTES
        else df.hint("merge")
    )
