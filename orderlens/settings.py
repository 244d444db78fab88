"""Business parameters and their defaults."""

from __future__ import annotations

from dataclasses import dataclass, replace

LOOK_BACK_DAYS = 30
"""Lookback window, in days before a source's latest line, within which a change forces a rebuild."""

TRAINING_SHIFT_DAYS = 60
"""Number of days by which the training windows precede the scoring windows."""

DECISION_THRESHOLD = 0.5
"""Minimum probability for predicting a repeat purchase."""

AUC_GATE = 0.7
"""Minimum holdout ROC AUC required to promote a model to active."""

DRIFT_THRESHOLD_PCT = 20.0
"""Percentage change in a feature statistic above which drift is flagged."""


def validate_fraction(name: str, value: float | None) -> float:
    """Return ``value`` if it is in [0, 1]; otherwise raise ``ValueError``, including for None and NaN."""
    if value is None or not 0 <= value <= 1:
        raise ValueError(f"{name} must lie within [0, 1], not {value}")
    return value


@dataclass(frozen=True)
class WindowConfig:
    """Feature and label windows, in days before the latest warehouse line (the anchor).

    Features cover ``f_start`` to ``f_end`` days before the anchor, and the label covers ``t_start`` to
    ``t_end``. Windows are start-inclusive and end-exclusive. The end of the feature window is
    called the cutoff.

    ``recency_from`` sets the reference time for ``days_since_last_order``. With ``"anchor"`` the value
    grows with the window shift, causing training-serving skew; ``"cutoff"`` avoids that.
    """

    f_start: int = 60
    f_end: int = 30
    t_start: int = 30
    t_end: int = 0
    recent_days: int = 7
    recency_from: str = "anchor"

    def __post_init__(self) -> None:
        if (
            self.f_start <= self.f_end
            or self.t_start <= self.t_end
            or self.recent_days <= 0
        ):
            raise ValueError(f"every window must start before it ends: {self}")
        if self.recency_from not in ("anchor", "cutoff"):
            raise ValueError(
                f"recency_from is 'anchor' or 'cutoff', not {self.recency_from!r}"
            )

    def shifted(self, days: int) -> WindowConfig:
        """Return a copy with both windows shifted ``days`` earlier."""
        return replace(
            self,
            f_start=self.f_start + days,
            f_end=self.f_end + days,
            t_start=self.t_start + days,
            t_end=self.t_end + days,
        )

    def labelled_after_cutoff(
        self, horizon_days: int, gap_days: int = 0
    ) -> WindowConfig:
        """Return a copy whose label window spans ``gap_days`` to ``horizon_days`` after the cutoff."""
        return replace(
            self, t_start=self.f_end - gap_days, t_end=self.f_end - horizon_days
        )


SCORING_WINDOWS = WindowConfig()
TRAINING_WINDOWS = SCORING_WINDOWS.shifted(TRAINING_SHIFT_DAYS)
FEATURE_TABLE_WINDOWS = WindowConfig(recency_from="cutoff")


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters and holdout split for the repeat-purchase classifier."""

    trees: int = 200
    depth: int = 3
    learning_rate: float = 0.05
    seed: int = 42
    holdout_pct: int = 20


@dataclass(frozen=True)
class SegmentThresholds:
    """Minimum probabilities for the high and medium segments."""

    high: float = 0.7
    medium: float = 0.4

    def __post_init__(self) -> None:
        if validate_fraction("medium cut", self.medium) > validate_fraction(
            "high cut", self.high
        ):
            raise ValueError(f"the medium cut lies above the high cut: {self}")
