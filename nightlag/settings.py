"""Analysis parameters and their defaults."""

import math
from dataclasses import dataclass

# A measurement is an outlier among its peers when its call count is below the first
# quantile and its CPU time is above the second.
LOW_CALLS_QUANTILE = 0.25
HIGH_CPU_QUANTILE = 0.90

# Row limits for the top-N rankings.
TOP_TRADES = 20
TOP_JOBS = 50

# Number of most recent runs per job included in its baseline and in an export, respectively.
BASELINE_RUNS = 10
EXPORTED_RUNS = 30


def require_positive_int(name: str, value: int) -> int:
    """Return ``value`` if it is a positive integer, otherwise raise ``ValueError``."""
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be a whole number of at least 1, not {value!r}")
    return value


@dataclass(frozen=True)
class SpikeRule:
    """Parameters for detecting time series spikes with a rolling z-score.

    The rolling window covers the last ``window`` rows, including the current row, regardless of date
    gaps. Given at least ``min_history`` values in the window, the z-score is
    (value - median) / sample standard deviation. A z-score above ``threshold`` is a spike.
    """

    window: int = 7
    min_history: int = 3
    threshold: float = 2.0

    def __post_init__(self) -> None:
        require_positive_int("window", self.window)
        require_positive_int("min_history", self.min_history)
        if self.min_history > self.window:
            raise ValueError(
                f"min_history ({self.min_history}) cannot exceed window ({self.window})"
            )
        if not math.isfinite(self.threshold):
            raise ValueError(
                f"threshold must be a finite number, not {self.threshold!r}"
            )


DEFAULT_RULE = SpikeRule()
