"""Change detection for historical data: source fingerprints, invoice revisions and late-arriving lines.

A source's *boundary* is its latest invoice timestamp. Its *look-back window* covers the raw lines in
the days before the boundary, including rejected and duplicate lines.
"""

from __future__ import annotations

import hashlib
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    date_sub,
    exists,
    explode,
    greatest,
    lit,
    nullif,
    sequence,
    substring,
    when,
    xxhash64,
)

from orderlens.functions.lines import fingerprint_input, is_sale
from orderlens.functions.numbers import WIDE_INTEGER, zero_if_null, wide_sum
from orderlens.functions.times import (
    day_interval,
    timestamp_ntz_literal,
    order_date,
    full_days_between,
    in_time_range,
)
from orderlens.operators.frames import prepare_lookup_join, repartition_small_input
from orderlens.operators.ordering import (
    add_cumulative_columns,
    running_max,
    add_sort_position,
)
from orderlens.operators.warehouse import get_max_invoice_date, filter_by_time_range
from orderlens.schemas import SOURCE_COLUMNS
from orderlens.session import materialize
from orderlens.settings import LOOK_BACK_DAYS

_FINGERPRINT_SEPARATOR = ":"


@dataclass(frozen=True)
class HistoryMarks:
    """A source's boundary and fingerprint, stored to detect later changes."""

    boundary: datetime | None
    fingerprint: str | None


def in_look_back(
    boundary: Column, look_back_days: int | None = LOOK_BACK_DAYS
) -> Column:
    """Return whether a line is within ``look_back_days`` before ``boundary``. ``None`` covers all history."""
    invoice_time = col("invoicedate")
    return (
        invoice_time < boundary
        if look_back_days is None
        else in_time_range(
            invoice_time, boundary - day_interval(look_back_days), boundary
        )
    )


def with_line_terms(lines: DataFrame) -> DataFrame:
    """Add ``terms``, each line's contribution to a fingerprint: a count of 1 and two 64-bit hashes."""
    hash_input = col("_text")
    terms = array(
        lit(1).cast("long"), xxhash64(lit(1), hash_input), xxhash64(lit(2), hash_input)
    )
    return (
        lines.withColumn("_text", fingerprint_input())
        .withColumn("terms", terms)
        .drop("_text")
    )


def _term_sums(weight: Column) -> list[Column]:
    return [F.sum(weight * col("terms")[i].cast(WIDE_INTEGER)) for i in range(3)]


def fingerprint_agg(condition: Column) -> Column:
    """Aggregate :func:`with_line_terms` rows matching ``condition`` into a fingerprint, or null if none match.

    The fingerprint is a sum, so each task aggregates locally and no lines are sorted or shuffled. It is
    independent of row order but sensitive to duplicates.
    """
    sums = (wide_sum(when(condition, col("terms")[i])) for i in range(3))
    return nullif(concat_ws(_FINGERPRINT_SEPARATOR, *sums), lit(""))


def fingerprints_at(
    source: DataFrame,
    *boundaries: datetime | None,
    look_back_days: int | None = LOOK_BACK_DAYS,
) -> tuple[str | None, ...]:
    """Compute the fingerprint of each boundary's look-back window in a single scan of the relevant days."""
    window_filters = [
        in_look_back(timestamp_ntz_literal(boundary), look_back_days)
        for boundary in boundaries
    ]
    if look_back_days is not None:
        earliest_boundary = min(filter(None, boundaries), default=None)
        source = filter_by_time_range(
            source,
            timestamp_ntz_literal(earliest_boundary) - day_interval(look_back_days),
        )
    lines = with_line_terms(source.filter(reduce(operator.or_, window_filters)))
    return tuple(lines.agg(*map(fingerprint_agg, window_filters)).first())


def compute_history_marks(
    source: DataFrame, look_back_days: int | None = LOOK_BACK_DAYS
) -> HistoryMarks:
    """Compute the source's boundary and the fingerprint of its look-back window."""
    boundary = get_max_invoice_date(source)
    return HistoryMarks(
        boundary, *fingerprints_at(source, boundary, look_back_days=look_back_days)
    )


def apply_revisions(source: DataFrame, revisions: DataFrame) -> DataFrame:
    """Replace the lines of each revised invoice in ``source`` with those of its latest revision."""
    revised_invoices, replacement_lines = _resolve_latest_revisions(revisions)
    return (
        source.join(revised_invoices, "invoiceno", "left_anti")
        .select(*SOURCE_COLUMNS)
        .unionByName(replacement_lines)
    )


def _resolve_latest_revisions(revisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the revised invoices and the revision lines not superseded by a later revision."""
    revised_invoices = prepare_lookup_join(
        revisions.groupBy("invoiceno").agg(F.max("revision_no").alias("final_revision"))
    )
    is_current = col("invoiceno").isNull() | (
        col("revision_no") == col("final_revision")
    )
    return revised_invoices, revisions.join(
        revised_invoices, "invoiceno", "left"
    ).filter(is_current).select(*SOURCE_COLUMNS)


def revision_impact(
    source: DataFrame,
    revisions: DataFrame,
    marks: HistoryMarks,
    look_back_days: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Report whether each revision, applied alone, would force a rebuild or change older lines undetected.

    Fingerprints are additive: the revised fingerprint is the stored one plus the terms of added lines
    minus the terms of removed lines. This avoids building the revised source.
    """
    boundary = timestamp_ntz_literal(marks.boundary)
    age_bucket = when(in_look_back(boundary, look_back_days), "recent").when(
        col("invoicedate") < boundary, "older"
    )

    def sum_signed_terms(lines: DataFrame, key: str, sign: int) -> DataFrame:
        terms = array(_term_sums(lit(sign)))
        return (
            with_line_terms(lines)
            .groupBy(key, age_bucket.alias("age"))
            .agg(terms.alias("terms"))
        )

    # Aggregate each invoice's lines only once, even if several revisions reference it.
    revised_invoices = prepare_lookup_join(
        revisions.select("revision_no", "invoiceno").distinct()
    )
    removed_terms = sum_signed_terms(
        source.join(revised_invoices, "invoiceno", "left_semi"), "invoiceno", -1
    ).join(revised_invoices, "invoiceno")
    deltas = removed_terms.drop("invoiceno").unionByName(
        sum_signed_terms(revisions, "revision_no", 1)
    )

    recent_deltas, older_deltas = (
        _term_sums(col("age").eqNullSafe(name).cast("int"))
        for name in ("recent", "older")
    )
    stored_terms = (marks.fingerprint or "0:0:0").split(_FINGERPRINT_SEPARATOR)
    terms_before = [lit(term).cast(WIDE_INTEGER) for term in stored_terms]
    terms_after = [term + delta for term, delta in zip(terms_before, recent_deltas)]
    return deltas.groupBy("revision_no").agg(
        terms_before[0].cast("long").alias("lines_before"),
        terms_after[0].cast("long").alias("lines_after"),
        (
            ~concat_ws(_FINGERPRINT_SEPARATOR, *terms_after).eqNullSafe(
                marks.fingerprint
            )
        ).alias("rebuild"),
        exists(array(older_deltas), lambda delta: delta != 0).alias("older_change"),
    )


def find_changed_days(source: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the dates changed by the revisions, with counts of removed and added lines.

    Only lines of revised invoices are compared. The rest of the source is just counted.
    """
    revised_invoices, replacement_lines = _resolve_latest_revisions(revisions)

    def to_signed_hashes(lines: DataFrame, sign: int) -> DataFrame:
        return lines.filter(col("invoicedate").isNotNull()).select(
            order_date().alias("order_date"),
            F.md5(fingerprint_input()).alias("line"),
            lit(sign).alias("sign"),
        )

    deltas = to_signed_hashes(
        source.join(revised_invoices, "invoiceno", "left_semi"), -1
    ).union(to_signed_hashes(replacement_lines, 1))
    net_deltas = (
        deltas.groupBy("order_date", "line")
        .agg(F.sum("sign").alias("net"))
        .filter(col("net") != 0)
    )
    changed_days = net_deltas.groupBy("order_date").agg(
        F.sum(greatest(-col("net"), lit(0))).alias("removed_lines"),
        F.sum(greatest(col("net"), lit(0))).alias("added_lines"),
    )
    old_line_count = zero_if_null("count")
    return changed_days.join(
        source.groupBy(order_date().alias("order_date")).count(), "order_date", "left"
    ).select(
        "order_date",
        old_line_count.alias("old_lines"),
        (old_line_count - col("removed_lines") + col("added_lines")).alias("new_lines"),
        "removed_lines",
        "added_lines",
    )


def _batch_boundaries(deliveries: DataFrame, inclusive: bool) -> DataFrame:
    """Compute the boundary per ``batch_no`` over all earlier batches, plus the current one if ``inclusive``."""
    batch_max_times = deliveries.groupBy("batch_no").agg(
        F.max("invoicedate").alias("newest")
    )
    boundaries = add_cumulative_columns(
        add_sort_position(batch_max_times, "batch_no"),
        [],
        inclusive=inclusive,
        boundary=running_max(col("newest")),
    )
    return boundaries.select("batch_no", "boundary")


def audit_late_arrivals(
    deliveries: DataFrame, look_back_days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Count lines per batch by arrival status: on time, within the look-back window, too late or undated."""
    invoice_time = col("invoicedate")
    boundary = col("boundary")
    arrival_status = (
        when(invoice_time.isNull(), "undated")
        .when(in_look_back(boundary, look_back_days), "look_back")
        .when(invoice_time < boundary, "too_late")
        .otherwise("on_time")
    )
    lines = deliveries.join(
        prepare_lookup_join(_batch_boundaries(deliveries, inclusive=False)), "batch_no"
    )
    return lines.groupBy("batch_no", arrival_status.alias("arrival")).agg(
        count("*").alias("line_count"),
        count_if(is_sale()).alias("valid_lines"),
        F.max(
            when(invoice_time < boundary, full_days_between(invoice_time, boundary))
        ).alias("max_days_late"),
    )


def look_back_digests(
    deliveries: DataFrame, look_back_days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Compute the ``line_count`` and two exact checksums of the look-back window as of each batch.

    ``digest_high`` sums hex digits 1 to 15 of each line's MD5, and ``digest_low`` sums digits 16 to 30. They
    can be recomputed in any database for auditing and, as sums, parallelize at any data volume.
    """
    start_positions = {"digest_high": 1, "digest_low": 16}
    terms = {
        name: conv(substring("digest", start_positions[name], 15), 16, 10).cast(
            WIDE_INTEGER
        )
        for name in start_positions
    }
    boundaries, partial_sums = _sum_terms_by_look_back(
        deliveries, look_back_days, [], line_count=lit(1), **terms
    )
    batch_totals = partial_sums.groupBy("batch_no").agg(
        *(F.sum(name).alias(name) for name in ("line_count", *terms))
    )
    return boundaries.join(batch_totals, "batch_no", "left").fillna({"line_count": 0})


def md5_fingerprints(
    deliveries: DataFrame, look_back_days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Compute the MD5 of the sorted line MD5s in the look-back window as of each batch.

    Use this only to compare against fingerprints already stored in this format. MD5 is sequential, so
    a single task must stream all digests of a window, although it does so in constant memory.
    :func:`look_back_digests` avoids this bottleneck.
    """

    def hash_sorted_digests(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sorted_rows = (
            row
            for record_batch in record_batches
            for row in zip(*record_batch.to_pydict().values())
        )
        for batch_no, digest_rows in groupby(sorted_rows, operator.itemgetter(0)):
            md5 = hashlib.md5(usedforsecurity=False)
            line_count = 0
            for _, digest, occurrences in digest_rows:
                line_count += occurrences
                for _ in range(occurrences):
                    md5.update(digest.encode())
            batch_no_array = pa.array([batch_no], pa.int32())
            yield pa.record_batch(
                {
                    "batch_no": batch_no_array,
                    "line_count": [line_count],
                    "fingerprint": [md5.hexdigest()],
                }
            )

    boundaries, digest_counts = _sum_terms_by_look_back(
        deliveries, look_back_days, ["digest"], copies=lit(1)
    )
    sorted_digests = digest_counts.repartition("batch_no").sortWithinPartitions(
        "batch_no", "digest"
    )
    fingerprints = sorted_digests.mapInArrow(
        hash_sorted_digests, "batch_no int, line_count long, fingerprint string"
    )
    return boundaries.join(fingerprints, "batch_no", "left").fillna({"line_count": 0})


def _sum_terms_by_look_back(
    deliveries: DataFrame, look_back_days: int, keys: list[str], **terms: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the batch boundaries and the partial sums of ``terms`` by ``keys`` for each look-back window.

    Terms and keys may reference a line's MD5 ``digest``. Lines are hashed and pre-aggregated once, before
    the join fans them out to overlapping windows.
    """
    boundaries = materialize(_batch_boundaries(deliveries, inclusive=True))
    boundary_date = col("boundary").cast("date")
    window_dates = sequence(date_sub(boundary_date, look_back_days), boundary_date)
    windows_by_day = prepare_lookup_join(
        boundaries.withColumn("day", explode(window_dates))
    )
    partial_sums = (
        repartition_small_input(
            deliveries.join(windows_by_day, order_date() == col("day"), "left_semi")
        )
        .withColumn("digest", F.md5(fingerprint_input()))
        .groupBy(col("batch_no").alias("delivered_in"), "invoicedate", *keys)
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
    )
    window_sums = partial_sums.join(windows_by_day, order_date() == col("day")).filter(
        (col("delivered_in") <= col("batch_no"))
        & in_look_back(col("boundary"), look_back_days)
    )
    return boundaries, window_sums.select("batch_no", *keys, *terms)
