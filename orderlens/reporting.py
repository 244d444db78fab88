"""Save a job's auxiliary reports in full and log their first rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from orderlens.session import scratch_folder

MAX_LOGGED_ROWS = 50


def publish_report(
    logger: logging.Logger,
    name: str,
    report_df: DataFrame,
    output_dir: str | None = None,
    level: int = logging.INFO,
) -> None:
    """Write a report as Parquet to ``<output_dir>/<name>`` and, if non-empty, log its path and first rows.

    ``output_dir`` defaults to a shared scratch directory. An existing report is never overwritten.
    """
    spark = report_df.sparkSession
    path = f"{output_dir or scratch_folder(spark, 'reports')}/{name}"
    report_df.write.parquet(path)
    saved_df = spark.read.schema(report_df.schema).parquet(path)
    if logger.isEnabledFor(level) and (row_count := saved_df.count()):
        logger.log(level, "%s: %d rows are stored at %s", name, row_count, path)
        log_report(logger, name, saved_df, level)


def log_report(
    logger: logging.Logger, title: str, report_df: DataFrame, level: int = logging.INFO
) -> None:
    """Log the first rows of a saved report, one per line. No Spark action runs if ``level`` is disabled."""
    if not logger.isEnabledFor(level):
        return
    rows = report_df.take(MAX_LOGGED_ROWS + 1)
    for row in rows[:MAX_LOGGED_ROWS]:
        logger.log(
            level,
            "%s: %s",
            title,
            ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
        )
    if len(rows) > MAX_LOGGED_ROWS:
        logger.log(level, "%s: further rows are not logged", title)
