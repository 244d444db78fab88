"""Reference queries for every plan whose exact result can be expressed in SQL."""

from orderlens.plans import (
    drift,
    drift_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    files,
    files_sql,
    history,
    history_sql,
    loads,
    scores,
    scores_sql,
    staging,
    staging_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)

REFERENCE_SQL = {
    loads.load_job: warehouse_sql.SOURCE_DAILY_SALES,
    files.coerce_types: files_sql.TYPED_CELLS,
    files.file_manifest: files_sql.FILE_MANIFEST,
    files.snapshot_changed: files_sql.SNAPSHOT_VERSIONS,
    files.latest_snapshot: files_sql.NEWEST_FILES,
    staging.clean_orders: staging_sql.STAGED_LINES,
    staging.conform_warehouse: staging_sql.CONFORMED_LINES,
    staging.quarantined_lines: staging_sql.QUARANTINED_LINES,
    staging.rejected_lines: staging_sql.REJECTED_LINES,
    staging.duplicate_lines: staging_sql.DUPLICATE_GROUPS,
    staging.load_funnel: staging_sql.STAGING_FUNNEL,
    staging.quality_gate: staging_sql.QUALITY_REPORT,
    staging.unregistered_models: staging_sql.UNREGISTERED_MODELS,
    warehouse.sales_daily: warehouse_sql.WAREHOUSE_DAILY_SALES,
    warehouse.source_sales_daily: warehouse_sql.SOURCE_DAILY_SALES,
    warehouse.sales_daily_upsert: warehouse_sql.UPSERTED_DAILY_SALES,
    warehouse.warehouse_append: warehouse_sql.APPEND_REPORT,
    warehouse.warehouse_reconciliation: warehouse_sql.RECONCILIATION,
    history.history_digest: history_sql.LOOK_BACK_DIGESTS,
    history.history_fingerprint: history_sql.LOOK_BACK_FINGERPRINTS,
    history.restatement_check: history_sql.REVISION_IMPACT,
    history.restated_days: history_sql.CHANGED_DAYS,
    history.late_arrival_audit: history_sql.ARRIVAL_AUDIT,
    history.run_ledger: history_sql.RUN_RECORDS,
    history.last_successful_state: history_sql.RESUME_POINTS,
    features.window_coverage: features_sql.WINDOW_COVERAGE,
    features.order_totals: features_sql.ORDER_TOTALS,
    features.order_gaps: features_sql.ORDER_GAPS,
    features.lifetime_features: features_sql.LIFETIME_TOTALS,
    features.scoring_dataset: features_sql.SCORING_FEATURES,
    features.training_dataset: features_sql.TRAINING_FEATURES,
    features.customer_feature_table: features_sql.STORED_FEATURES,
    features.forward_label: features_sql.LABELLED_MODEL_INPUTS,
    features.feature_backfill: features_sql.MODEL_INPUTS_BY_SHIFT,
    evaluation.holdout_split: evaluation_sql.HOLDOUT_SPLIT,
    evaluation.class_balance: evaluation_sql.CLASS_BALANCE,
    evaluation.roc_auc: evaluation_sql.AUC_BY_RUN,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.model_registry: evaluation_sql.REGISTRY,
    evaluation.active_model: evaluation_sql.NEXT_RUN_METADATA,
    scores.score_decisions: scores_sql.DECISIONS,
    scores.probability_summary: scores_sql.PROBABILITY_SUMMARY,
    scores.segment_report: scores_sql.SEGMENT_DISTRIBUTION,
    scores.segment_prediction_pivot: scores_sql.PREDICTIONS_BY_SEGMENT,
    scores.segment_migration: scores_sql.SEGMENT_TRANSITIONS,
    scores.segment_outcomes: scores_sql.PURCHASES_BY_SEGMENT,
    scores.score_history_append: scores_sql.APPENDED_SCORE_HISTORY,
    drift.feature_profile: drift_sql.PROFILE_BY_RUN,
    drift.drift_baseline: drift_sql.NEW_BASELINE,
    drift.drift_report: drift_sql.DRIFT_BY_RUN,
    drift.scoring_run_summary: drift_sql.RUN_SUMMARIES,
    drift.window_drift: drift_sql.DRIFT_BETWEEN_WINDOWS,
    drift.shift_backtest: drift_sql.SHIFT_BACKTEST,
    streams.stream_load: streams_sql.STREAMED_WAREHOUSE,
    streams.stream_sales_daily: warehouse_sql.WAREHOUSE_DAILY_SALES,
    streams.stream_quality_monitor: streams_sql.DELIVERY_VIOLATIONS,
    streams.stream_customer_lifetime: streams_sql.CUSTOMER_LIFETIME,
    streams.stream_load_state: streams_sql.FEED_STATUS,
    streams.stream_latest_scores: streams_sql.LATEST_SCORES,
    streams.stream_drift_monitor: streams_sql.MONITORED_DRIFT,
}
