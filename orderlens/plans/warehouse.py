"""Plans that rebuild, merge and reconcile the warehouse and its daily sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderlens.jobs.sales_store import WarehouseTable
from orderlens.operators import sales
from orderlens.operators.staging import (
    conform_lines,
    is_at_or_after_watermark,
    stage_lines,
)
from orderlens.operators.warehouse import (
    build_append_report,
    get_max_invoice_date,
    reconcile,
    filter_new_lines,
)
from orderlens.schemas import DAILY_SALES_SCHEMA, STRING, record
from orderlens.session import materialize_as_table, scratch_folder
from orderlens.sources.parquet import read_table
from orderlens.sources.tables import UpsertTable, save_report


def sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily sales table from the warehouse and save it."""
    return save_report(
        sales.aggregate_daily_sales(read_table(spark, data_dir, "orders_clean")),
        "sales_daily",
    )


def source_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales directly from the source, as an initial load would, without writing anything."""
    return sales.aggregate_daily_sales(
        conform_lines(stage_lines(read_table(spark, data_dir, "raw_orders")))
    )


def sales_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily sales for only the dates affected by new source lines and return the full table."""
    warehouse_df = read_table(spark, data_dir, "orders_clean")
    schema = record(DAILY_SALES_SCHEMA, change_kind=STRING)
    daily_table = UpsertTable(
        spark, scratch_folder(spark, "sales_daily"), schema, ["order_date"]
    )
    daily_table.upsert(
        sales.aggregate_daily_sales(warehouse_df).withColumn("change_kind", lit("kept"))
    )

    recent_df = read_table(spark, data_dir, "raw_orders").filter(
        is_at_or_after_watermark(get_max_invoice_date(warehouse_df))
    )
    sales_columns = ["invoiceno", "invoicedate", "quantity", "revenue"]
    incoming_df = materialize_as_table(
        conform_lines(stage_lines(recent_df)).select("row_hash", *sales_columns)
    )
    new_lines_df = filter_new_lines(
        incoming_df, warehouse_df, incoming_df.count()
    ).select(*sales_columns)
    daily_table.upsert(
        sales.recompute_affected_days(warehouse_df, materialize_as_table(new_lines_df))
    )
    return daily_table.read()


def warehouse_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cleaned source into a copy of the warehouse and report inserted rows by month."""
    warehouse = WarehouseTable(spark, scratch_folder(spark, "warehouse"))
    warehouse.append(read_table(spark, data_dir, "orders_clean"))
    incoming_df = conform_lines(
        stage_lines(read_table(spark, data_dir, "raw_orders"), with_slice=True)
    ).persist()
    try:
        inserted_df = warehouse.append_unseen(incoming_df)
        return materialize_as_table(
            build_append_report(incoming_df, inserted_df, warehouse.read())
        )
    finally:
        incoming_df.unpersist()


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source with the warehouse, reporting lines missing from either side by day."""
    source_df = conform_lines(stage_lines(read_table(spark, data_dir, "raw_orders")))
    return reconcile(source_df, read_table(spark, data_dir, "orders_clean"))


def sales_rollup_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by day and month, using sketches for approximate order counts."""
    return sales.estimate_sales_rollup(read_table(spark, data_dir, "orders_clean"))


def window_population_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers in the 30-day and 7-day feature windows for each date."""
    return sales.estimate_window_population(read_table(spark, data_dir, "orders_clean"))
