"""Business rules and thresholds for projections and alerts, with their production defaults."""

from dataclasses import dataclass
from datetime import datetime, timedelta


def _require_positive(name: str, value: float) -> None:
    if value <= 0:
        raise ValueError(f"{name} must be positive, got {value}")


@dataclass(frozen=True)
class LeakRule:
    """Flags a leak when an account's consumption exceeds ``minimum`` units in every hour of the window."""

    window_hours: int = 24
    minimum: int = 5

    def __post_init__(self) -> None:
        _require_positive("window_hours", self.window_hours)

    def window_start(self, run_time: datetime) -> datetime:
        """Return the exclusive lower bound of the window."""
        return run_time - timedelta(hours=self.window_hours)


@dataclass(frozen=True)
class HighUsageRule:
    """Flags usage above both ``floor`` and the mean of recent bills plus ``deviations`` standard deviations."""

    months: int = 15
    deviations: float = 2.5
    floor: int = 3000
    region: str = "WV"

    def __post_init__(self) -> None:
        _require_positive("months", self.months)


@dataclass(frozen=True)
class ProjectionRule:
    """Defines which meters get a projection and how many months of billing history determine their daily rate."""

    months: int = 15
    districts: str = "CA0520, CA0560"
    endpoint_type: str = "20"

    def __post_init__(self) -> None:
        _require_positive("months", self.months)
        if not self.district_codes:
            raise ValueError("districts must name at least one district")

    @property
    def district_codes(self) -> list[str]:
        """The trimmed, non-empty codes parsed from the comma-separated ``districts``."""
        return [code.strip() for code in self.districts.split(",") if code.strip()]
