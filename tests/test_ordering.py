"""Compare cumulative aggregates across partitions with a Python reference implementation."""

import random

from pyspark.sql.functions import col

from orderlens.operators.ordering import (
    SLICE_COLUMN,
    add_cumulative_columns,
    running_max,
    add_sort_position,
    latest,
    total,
)
from orderlens.schemas import LONG, STRING, record
from tests.support.builders import make_df, collect_sorted_tuples

EVENT_SCHEMA = record(key=STRING, step=LONG, value=LONG)


def test_skewed_group_is_split_across_partitions_and_aggregated_in_order(
    spark, like_a_cluster
):
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, None, "a", "z"]
    values = [*[None] * 100, *range(-9, 99)]
    rows = [
        {"key": rng.choice(keys), "step": step, "value": rng.choice(values)}
        for step in range(600)
    ]
    rows = [row | {"value": None} if 100 < row["step"] < 400 else row for row in rows]
    ordered_df = add_sort_position(make_df(spark, EVENT_SCHEMA, rows), "key", "step")
    assert (
        max(
            size
            for _, size in collect_sorted_tuples(
                ordered_df.groupBy(SLICE_COLUMN).count()
            )
        )
        < len(rows) / 5
    )

    value_col = col("value")
    for inclusive in (False, True):
        expected = []
        for step, row in enumerate(rows):
            window_values = [
                other["value"]
                for other in rows[: step + inclusive]
                if other["key"] == row["key"]
            ]
            non_null_values = [value for value in window_values if value is not None]
            expected.append(
                (
                    step,
                    sum(non_null_values),
                    max(non_null_values, default=None),
                    non_null_values[-1] if non_null_values else None,
                )
            )
        aggregates = {
            "total": total(value_col),
            "top": running_max(value_col),
            "last": latest(value_col),
        }
        cumulative_df = add_cumulative_columns(
            ordered_df, ["key"], inclusive=inclusive, **aggregates
        )

        assert (
            collect_sorted_tuples(cumulative_df, "step", "total", "top", "last")
            == expected
        )


def test_empty_input_returns_empty_result(spark):
    assert add_cumulative_columns(
        add_sort_position(make_df(spark, EVENT_SCHEMA, []), "step"),
        [],
        total=total(col("value")),
    ).isEmpty()
