"""Predicates and congestion classes based on a reading's `segment_id`, `speed` and `last_update`."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, unix_micros, when

from roadflow.functions.times import ntz_literal_or_now, ntz_to_micros
from roadflow.rules import (
    DEFAULT_RULES,
    NO_MEASUREMENT,
    UNSET_SEGMENT_ID,
    UNSET_SPEED,
    Rules,
)

# The congestion classes, slowest first.
HEAVY, MEDIUM, FREE = TRAFFIC_CLASSES = ("heavy", "medium", "free")


def has_segment() -> Column:
    return col("segment_id") != UNSET_SEGMENT_ID


def is_measured() -> Column:
    """Check whether the reading has a segment id and a measured (non-negative) speed."""
    return has_segment() & (col("speed") >= 0)


def is_stale(as_of: datetime | None, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether the reading has no measurement and is older than `rules.max_age` (an unused segment)."""
    exceeds_max_age = col("last_update") < ntz_literal_or_now(as_of) - lit(
        rules.max_age
    )
    return (col("speed") == NO_MEASUREMENT) & exceeds_max_age


def is_current(as_of: datetime | None, rules: Rules = DEFAULT_RULES) -> Column:
    """Check that the row is not stale. Also true for malformed lines, which have a null speed."""
    return col("speed").isNull() | ~is_stale(as_of, rules)


def publish_lag_micros() -> Column:
    """Return microseconds from `last_update` (as UTC) to `publish_time`. Clock skew can make it negative."""
    return unix_micros("publish_time") - ntz_to_micros("last_update")


def is_unset() -> Column:
    """Check whether the feed left the reading's segment id or speed unset."""
    return ~has_segment() | (col("speed") == UNSET_SPEED)


def unset_reason() -> Column:
    """Return a reason code identifying the unset field, or null if there is none."""
    return when(~has_segment(), "unset_segment_id").when(is_unset(), "unset_speed")


def is_heavy(rules: Rules = DEFAULT_RULES, speed_col: str = "speed") -> Column:
    return col(speed_col).between(0, rules.heavy_max)


def is_medium(rules: Rules = DEFAULT_RULES, speed_col: str = "speed") -> Column:
    return col(speed_col).between(rules.heavy_max + 1, rules.medium_max)


def traffic_class(rules: Rules = DEFAULT_RULES, speed_col: str = "speed") -> Column:
    """Classify congestion by speed. Anything not heavy or medium is free, including negative speeds."""
    return (
        when(is_heavy(rules, speed_col), HEAVY)
        .when(is_medium(rules, speed_col), MEDIUM)
        .otherwise(FREE)
    )
