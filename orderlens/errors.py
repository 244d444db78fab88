"""Exceptions raised by OrderLens jobs."""

from __future__ import annotations

from collections.abc import Mapping


class OrderLensError(Exception):
    """Base class for OrderLens exceptions."""


class MissingSourceError(OrderLensError):
    """A source location does not exist or does not contain invoice lines."""


class StorageOwnershipError(OrderLensError):
    """A storage location belongs to another feed, or its runs are recorded in another run table."""


class EmptyInputError(OrderLensError):
    """A source or dataset has no rows to process."""


class MalformedValueError(OrderLensError):
    """A cell value could not be parsed as its column's data type."""


class MissingModelError(OrderLensError):
    """No model is active, or no model exists at the expected path."""


class MissingFeaturesError(OrderLensError):
    """A table is missing feature columns that the model was trained on."""


class QualityGateError(OrderLensError):
    """Data quality checks failed. ``violations`` maps each failed check to its violation count."""

    def __init__(self, violations: Mapping[str, int]):
        self.violations = dict(violations)
        details = ", ".join(
            f"{name} ({count})" for name, count in sorted(violations.items())
        )
        super().__init__(f"quality checks failed: {details}")
