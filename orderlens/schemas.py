"""Schema definitions for the tables that the library reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
BINARY = BinaryType()
SOURCE_PRICE = DecimalType(18, 6)
EXACT_REVENUE = DecimalType(29, 6)
WAREHOUSE_PRICE = DecimalType(12, 4)
WAREHOUSE_REVENUE = DecimalType(14, 2)
MONEY_TOTAL = DecimalType(24, 2)


def record(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from ``base_schemas`` followed by ``columns``. Repeating a field overrides its type."""
    field_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# Invoice lines, from the source to the daily sales table.

SOURCE_LINE_SCHEMA = record(
    invoiceno=STRING,
    stockcode=STRING,
    description=STRING,
    quantity=INT,
    invoicedate=TIMESTAMP_NTZ,
    unitprice=SOURCE_PRICE,
    customerid=LONG,
    country=STRING,
)
SOURCE_COLUMNS = tuple(SOURCE_LINE_SCHEMA.names)
TEXT_COLUMNS = tuple(
    field.name for field in SOURCE_LINE_SCHEMA if field.dataType == STRING
)

DELIVERED_LINE_SCHEMA = record(SOURCE_LINE_SCHEMA, batch_no=INT)
REVISED_LINE_SCHEMA = record(SOURCE_LINE_SCHEMA, revision_no=INT)
CELL_TEXT_SCHEMA = record(**dict.fromkeys(SOURCE_COLUMNS, STRING))
STAGED_LINE_SCHEMA = record(
    record(row_hash=STRING), SOURCE_LINE_SCHEMA, revenue=EXACT_REVENUE
)
QUARANTINED_LINE_SCHEMA = record(STAGED_LINE_SCHEMA, reason=STRING)
WAREHOUSE_LINE_SCHEMA = record(
    STAGED_LINE_SCHEMA, unitprice=WAREHOUSE_PRICE, revenue=WAREHOUSE_REVENUE
)
DAILY_SALES_SCHEMA = record(
    order_date=DATE, total_orders=LONG, total_quantity=LONG, total_revenue=MONEY_TOTAL
)

LOAD_EVENT_SCHEMA = record(
    event_id=LONG,
    load_id=LONG,
    feed_name=STRING,
    status=STRING,
    event_at=TIMESTAMP_NTZ,
    watermark_value=TIMESTAMP_NTZ,
    boundary_date=TIMESTAMP_NTZ,
    historical_hash=STRING,
    rows_in_stg=LONG,
    rows_loaded_to_dwh=LONG,
    rows_skipped_in_dwh=LONG,
    error_message=STRING,
)

# Source files delivered by shops.

FILE_METADATA_SCHEMA = record(
    file_id=LONG, file_name=STRING, feed_name=STRING, received_at=TIMESTAMP_NTZ
)
DELIVERED_FILE_SCHEMA = record(FILE_METADATA_SCHEMA, content=BINARY)
SOURCE_KEY_SCHEMA = record(source_name=STRING, extension=STRING, feed_slug=STRING)
SOURCE_KEY = tuple(SOURCE_KEY_SCHEMA.names)
FILE_LOG_SCHEMA = record(
    file_id=LONG,
    status=STRING,
    reason=STRING,
    landed_rows=LONG,
    latest_invoicedate=TIMESTAMP_NTZ,
    missing_columns=ArrayType(STRING),
    extra_columns=ArrayType(STRING),
)

# Features, models and scores.

CUSTOMER_FEATURES_SCHEMA = record(
    customerid=LONG,
    orders_count_30=LONG,
    orders_count_7=LONG,
    total_spent_30=MONEY_TOTAL,
    avg_order_30=MONEY_TOTAL,
    unique_products_30=LONG,
    active_days_30=LONG,
    active_days_7=LONG,
    days_since_last_order=INT,
    std_order_value=MONEY_TOTAL,
    avg_days_between_orders=DecimalType(10, 2),
    customer_lifetime_days=INT,
    total_orders_count=LONG,
    total_spent_lifetime=MONEY_TOTAL,
    avg_order_lifetime=MONEY_TOTAL,
    order_frequency_ratio=DecimalType(10, 4),
)
LABELLED_FEATURES_SCHEMA = record(CUSTOMER_FEATURES_SCHEMA, target=INT)
ARCHIVED_FEATURES_SCHEMA = record(
    record(customerid=LONG, run_id=LONG),
    LABELLED_FEATURES_SCHEMA,
    **{
        field.name: WAREHOUSE_REVENUE
        for field in CUSTOMER_FEATURES_SCHEMA
        if field.dataType == MONEY_TOTAL
    },
)

# Classifier input features, in feature vector order.
MODEL_INPUTS = (
    "total_spent_30",
    "avg_order_30",
    "unique_products_30",
    "days_since_last_order",
    "customer_lifetime_days",
    "total_orders_count",
)

TRAINING_RUN_SCHEMA = record(
    model_id=LONG,
    model_name=STRING,
    model_path=STRING,
    threshold=DOUBLE,
    roc_auc=DOUBLE,
    created_at=TIMESTAMP_NTZ,
    f_start=INT,
    f_end=INT,
    t_start=INT,
    t_end=INT,
    recency_from=STRING,
)
REGISTERED_MODEL_SCHEMA = record(
    TRAINING_RUN_SCHEMA, model_version=LONG, passed=BOOLEAN, is_active=BOOLEAN
)
MODEL_METRIC_SCHEMA = record(
    model_id=LONG, report=STRING, subject=STRING, metric=STRING, value=DOUBLE
)

STATISTICS = ("mean", "std", "median", "q25", "q75")
BASELINE_SCHEMA = record(
    model_id=LONG,
    feature_name=STRING,
    **{f"{name}_value": DOUBLE for name in STATISTICS},
    created_at=TIMESTAMP_NTZ,
)
BASELINE_WITH_ID_SCHEMA = record(record(baseline_id=LONG), BASELINE_SCHEMA)
CHANGE_COLUMNS = tuple(f"{name}_diff_pct" for name in STATISTICS)
FEATURE_DRIFT_SCHEMA = record(
    run_id=LONG,
    feature_name=STRING,
    **dict.fromkeys(CHANGE_COLUMNS, DOUBLE),
    is_drift=BOOLEAN,
)

SCORE_SCHEMA = record(
    customerid=LONG,
    model_id=LONG,
    run_id=LONG,
    probability=DOUBLE,
    scored_at=TIMESTAMP_NTZ,
)
CLASSIFIED_SCORE_SCHEMA = record(SCORE_SCHEMA, prediction=INT, segment=STRING)
SCORING_RUN_SCHEMA = record(
    run_id=LONG, model_id=LONG, f_start=INT, f_end=INT, created_at=TIMESTAMP_NTZ
)
SCORING_RECORD_SCHEMA = record(
    SCORING_RUN_SCHEMA,
    rows_count=LONG,
    drift_detected_mean=BOOLEAN,
    drift_detected_std=BOOLEAN,
    drift_threshold=DOUBLE,
)
RETRAINING_RECORD_SCHEMA = record(
    run_id=LONG,
    rows_count=LONG,
    model_id=LONG,
    drift_detected_mean=BOOLEAN,
    drift_detected_std=BOOLEAN,
    score_auc=DOUBLE,
    new_model_id=LONG,
    holdout_auc=DOUBLE,
)

INPUT_TABLE_SCHEMAS = {
    "raw_orders": DELIVERED_LINE_SCHEMA,
    "revised_orders": REVISED_LINE_SCHEMA,
    "sheet_rows": record(record(row_id=LONG), CELL_TEXT_SCHEMA),
    "source_files": DELIVERED_FILE_SCHEMA,
    "orders_clean": WAREHOUSE_LINE_SCHEMA,
    "load_run_events": LOAD_EVENT_SCHEMA,
    "training_runs": TRAINING_RUN_SCHEMA,
    "model_baselines": BASELINE_WITH_ID_SCHEMA,
    "scoring_runs": SCORING_RUN_SCHEMA,
    "customer_scores": SCORE_SCHEMA,
    "archived_features": ARCHIVED_FEATURES_SCHEMA,
}
