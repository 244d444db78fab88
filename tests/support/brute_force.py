"""Row-by-row Python reference implementations of the load logic and AUC, used to verify Spark results."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from orderlens.schemas import SOURCE_COLUMNS, TEXT_COLUMNS


def _format_source_values(row: dict, time_format: str) -> list[str]:
    formats = {"invoicedate": time_format, "unitprice": ".6f"}
    return [
        "" if row[name] is None else format(row[name], formats.get(name, ""))
        for name in SOURCE_COLUMNS
    ]


def staged(lines: Iterable[dict]) -> dict[str, dict]:
    """Filter, normalize and deduplicate sales lines, keyed by the input string of their row hash."""
    rows_by_key = defaultdict(list)
    for row in lines:
        if (
            row["invoiceno"] is None
            or row["invoiceno"].startswith("C")
            or row["customerid"] is None
        ):
            continue
        if (row["quantity"] or 0) > 0 and (row["unitprice"] or 0) > 0:
            normalized_row = row | {
                name: re.sub(r"[\t-\r ]+", " ", row[name] or "").strip(" ").upper()
                for name in TEXT_COLUMNS
            }
            rows_by_key[
                "".join(_format_source_values(normalized_row, "%Y-%m-%d %H:%M"))
            ].append(normalized_row)

    def get_sort_key(row: dict) -> list:
        return [
            row["invoicedate"] or datetime.max,
            *(row[name] for name in SOURCE_COLUMNS if name != "invoicedate"),
        ]

    return {
        row_key: min(rows, key=get_sort_key) for row_key, rows in rows_by_key.items()
    }


def conform_lines(lines: Iterable[dict]) -> dict[str, dict]:
    valid_rows = {}
    for row_key, row in staged(lines).items():
        price = row["unitprice"].quantize(Decimal("0.0001"), ROUND_HALF_UP)
        revenue = (row["quantity"] * row["unitprice"]).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        if row["invoicedate"] and price < 10**8 and revenue < 10**12:
            valid_rows[row_key] = row | {"unitprice": price, "revenue": revenue}
    return valid_rows


def _count_lookback_lines(lines: Sequence[dict], boundary: datetime | None) -> Counter:
    dated_rows = (row for row in lines if row["invoicedate"] and boundary)
    lookback_rows = (
        row
        for row in dated_rows
        if boundary - timedelta(days=30) <= row["invoicedate"] < boundary
    )
    return Counter(
        "||".join(
            text.strip(" ") for text in _format_source_values(row, "%Y-%m-%d %H:%M:%S")
        )
        for row in lookback_rows
    )


def _sum_column(rows: Iterable[dict], column: str) -> Decimal:
    return sum(row[column] for row in rows)


@dataclass
class ReferenceWarehouse:
    """In-memory model of the warehouse rows and incremental load state for one source."""

    rows: dict[str, dict] = field(default_factory=dict)
    watermark: datetime | None = None
    boundary: datetime | None = None
    look_back: Counter = field(default_factory=Counter)

    def load(self, lines: Sequence[dict]) -> tuple[str, int, int]:
        """Run one load and return its mode, staged row count and inserted row count."""
        is_incremental = self.look_back and self.look_back == _count_lookback_lines(
            lines, self.boundary
        )
        if not is_incremental:
            self.rows, self.watermark = {}, None
        start_watermark = self.watermark
        staged_rows = conform_lines(
            row
            for row in lines
            if (row["invoicedate"] or datetime.min) >= (start_watermark or datetime.min)
        )
        new_rows = {
            row_key: row
            for row_key, row in staged_rows.items()
            if row_key not in self.rows
        }
        self.rows |= new_rows
        self.watermark = max(
            (row["invoicedate"] for row in staged_rows.values()),
            default=start_watermark,
        )
        self.boundary = max(
            (row["invoicedate"] for row in lines if row["invoicedate"]), default=None
        )
        self.look_back = _count_lookback_lines(lines, self.boundary)
        return (
            "append" if is_incremental else "rebuild",
            len(staged_rows),
            len(new_rows),
        )

    def daily(self) -> list[tuple]:
        rows_by_date = defaultdict(list)
        for row in self.rows.values():
            rows_by_date[row["invoicedate"].date()].append(row)
        return sorted(
            (
                day,
                len({row["invoiceno"] for row in rows}),
                _sum_column(rows, "quantity"),
                _sum_column(rows, "revenue"),
            )
            for day, rows in rows_by_date.items()
        )


def auc(rows: Iterable, score_column: str = "probability") -> float | None:
    """Return ROC AUC: the fraction of positive-negative pairs where the positive scores higher. Ties count as half."""
    rows = list(rows)
    positives, negatives = (
        Counter(row[score_column] for row in rows if row["target"] == target)
        for target in (1, 0)
    )
    concordant_pairs = sum(
        n_pos * n_neg * ((pos_score > neg_score) + (pos_score == neg_score) / 2)
        for pos_score, n_pos in positives.items()
        for neg_score, n_neg in negatives.items()
    )
    return (
        concordant_pairs / (positives.total() * negatives.total())
        if positives and negatives
        else None
    )
