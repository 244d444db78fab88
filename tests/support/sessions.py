"""Helpers for running slow plans concurrently and forcing the code paths used for large datasets."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import SparkSession

from orderlens.session import override_sql_conf

BROADCAST_LIMIT = "orderlens.operators.frames.BROADCAST_LIMIT_BYTES"
SINGLE_TASK_LIMIT = "orderlens.operators.frames.ONE_TASK_LIMIT_BYTES"
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}


def run_concurrently(
    spark: SparkSession,
    jobs: Mapping[Hashable, Callable[[SparkSession], object]],
    sql_conf: Mapping | None = None,
) -> dict[Hashable, Future]:
    """Run each job in its own Spark session and return the completed futures.

    Small jobs spend most of their time waiting, so they benefit from running concurrently.
    """

    def run_in_new_session(job: Callable[[SparkSession], object]) -> object:
        session = spark.newSession()
        with override_sql_conf(session, sql_conf or {}):
            return job(session)

    with ThreadPoolExecutor(4) as pool:
        return {key: pool.submit(run_in_new_session, job) for key, job in jobs.items()}
