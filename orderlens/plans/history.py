"""Plans for source change detection, late-arriving data audits, and load run history."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import history, ledger
from orderlens.operators.frames import literal_rows
from orderlens.schemas import STRING, TIMESTAMP_NTZ, record
from orderlens.sources.parquet import read_table
from orderlens.sources.tables import save_report

_FINGERPRINT_STATE_SCHEMA = record(boundary=TIMESTAMP_NTZ, fingerprint=STRING)


def history_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boundary and summed row hashes of the 30-day lookback window as of each batch."""
    return history.look_back_digests(read_table(spark, data_dir, "raw_orders"))


def history_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`history_digest`, but return one MD5 per batch for comparison with stored MD5 fingerprints."""
    return history.md5_fingerprints(read_table(spark, data_dir, "raw_orders"))


def restatement_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the source's boundary and fingerprint, and report whether each revision triggers a rebuild or is missed."""
    source = read_table(spark, data_dir, "raw_orders")
    saved_state = save_report(
        literal_rows(
            spark,
            _FINGERPRINT_STATE_SCHEMA,
            [asdict(history.compute_history_marks(source))],
        ),
        "marks",
    )
    revisions = read_table(spark, data_dir, "revised_orders")
    return history.revision_impact(
        source, revisions, history.HistoryMarks(*saved_state.first())
    )


def restated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which the revised source differs from the original, across the full history."""
    source = read_table(spark, data_dir, "raw_orders")
    revisions = read_table(spark, data_dir, "revised_orders")
    return history.find_changed_days(source, revisions)


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each batch that are on time, trigger a rebuild, or arrive too late to be detected."""
    return history.audit_late_arrivals(read_table(spark, data_dir, "raw_orders"))


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each load run."""
    return ledger.build_run_records(read_table(spark, data_dir, "load_run_events"))


def last_successful_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark, boundary and fingerprint from which each feed's next load resumes."""
    return ledger.get_resume_points(read_table(spark, data_dir, "load_run_events"))
