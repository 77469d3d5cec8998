"""Thresholds for filtering and classifying readings."""

from dataclasses import dataclass
from datetime import timedelta

# Sentinel values that the feed uses in place of nulls.
UNSET_SEGMENT_ID = 0
NO_MEASUREMENT = -1
UNSET_SPEED = -2


@dataclass(frozen=True)
class Rules:
    """Settings shared by the ingest jobs and the reports.

    Attributes:
        window: Duration of the window within which measurements are deduplicated.
        lateness: How long after a window ends a stream still accepts late rows for it.
        max_age: Age after which a reading without a measurement is stale.
        heavy_max: Maximum speed, in miles per hour, classified as heavy traffic.
        medium_max: Maximum speed classified as medium traffic.
    """

    window: timedelta = timedelta(minutes=1)
    lateness: timedelta = timedelta(minutes=5)
    max_age: timedelta = timedelta(days=3)
    heavy_max: int = 9
    medium_max: int = 20

    def __post_init__(self) -> None:
        if self.window <= timedelta(0):
            raise ValueError("window must be positive")
        if self.lateness < timedelta(0) or self.max_age < timedelta(0):
            raise ValueError("lateness and max_age must not be negative")
        if not 0 <= self.heavy_max <= self.medium_max:
            raise ValueError("speed bounds must satisfy 0 <= heavy_max <= medium_max")


DEFAULT_RULES = Rules()
