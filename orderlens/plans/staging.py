"""Plans for cleaning raw invoice lines and reporting rejected, duplicate and quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import quality, staging
from orderlens.operators.warehouse import get_max_invoice_date
from orderlens.session import materialize_as_table
from orderlens.sources.parquet import read_table
from orderlens.sources.tables import save_report


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and deduplicate sales, dropping cancellations, null customers and non-positive quantities or prices."""
    return staging.stage_lines(read_table(spark, data_dir, "raw_orders"))


def conform_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged lines to the warehouse schema, quarantining nonconforming lines with a reason."""
    staged = materialize_as_table(clean_orders(spark, data_dir))
    save_report(staging.quarantined_lines(staged), "quarantine")
    return staging.conform_lines(staged)


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales a load would quarantine for a null date or decimal overflow, so shops can correct them."""
    return staging.quarantined_lines(clean_orders(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the raw lines rejected by staging, each with the first validation rule it fails."""
    return save_report(
        staging.get_rejected_lines(read_table(spark, data_dir, "raw_orders")),
        "rejected",
    )


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups merged by deduplication, with variant counts that reveal row hash collisions."""
    return staging.find_duplicate_groups(read_table(spark, data_dir, "raw_orders"))


def load_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per batch at each staging step, using the stored warehouse's watermark."""
    watermark = get_max_invoice_date(read_table(spark, data_dir, "orders_clean"))
    return staging.compute_staging_funnel(
        read_table(spark, data_dir, "raw_orders"), watermark, ["batch_no"]
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 13 null, duplicate and range checks on the unfiltered raw lines."""
    return quality.build_quality_report(
        quality.prepare_raw_for_checks(read_table(spark, data_dir, "raw_orders"))
    )


def unregistered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scores, baselines and scoring runs that reference an unregistered model."""
    table_names = ("customer_scores", "model_baselines", "scoring_runs")
    child_tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return quality.count_orphans(
        child_tables, read_table(spark, data_dir, "training_runs"), "model_id"
    )
