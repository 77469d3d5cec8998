"""Validation and filtering of readings.

Checks flag invalid rows instead of dropping them. The failure is recorded in the `reason` column, which
is null for valid rows, so a single pass over the input feeds both a table and its quarantine table.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from roadflow.functions.times import ntz_literal_or_now
from roadflow.functions.traffic import (
    is_current,
    is_stale,
    is_unset,
    traffic_class,
    unset_reason,
)
from roadflow.rules import DEFAULT_RULES, Rules

REASON = "reason"


def get_rejection_reason(df: DataFrame) -> Column:
    """Return the rejection reason column, or a null literal if no check has been applied yet."""
    return col(REASON) if REASON in df.columns else lit(None).cast("string")


def reject_rows(df: DataFrame, reason: Column) -> DataFrame:
    """Flag rows as rejected where `reason` is not null. An existing reason takes precedence."""
    return df.withColumn(REASON, coalesce(get_rejection_reason(df), reason))


def accepted(df: DataFrame) -> DataFrame:
    """Return the rows that passed all checks, without the `reason` column."""
    return df.filter(get_rejection_reason(df).isNull()).drop(REASON)


def refused(df: DataFrame) -> DataFrame:
    """Return the rejected rows with their `reason`."""
    return df.filter(get_rejection_reason(df).isNotNull())


def clear_accepted_line_text(df: DataFrame) -> DataFrame:
    """Set `line_text` to null on valid rows, halving their size. Only quarantined rows need it."""
    return df.withColumn(
        "line_text", when(get_rejection_reason(df).isNotNull(), col("line_text"))
    )


def filter_current(
    readings: DataFrame, clock: datetime | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Drop stale readings. They are expected, so they are not quarantined."""
    return readings.filter(is_current(clock, rules))


def check_sentinels(readings: DataFrame) -> DataFrame:
    """Flag readings with an unset segment id or speed as rejected."""
    return reject_rows(readings, unset_reason())


def validate_readings(
    readings: DataFrame, clock: datetime | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Drop stale readings, then flag those with unset values as rejected."""
    return check_sentinels(filter_current(readings, clock, rules))


def filter_valid_readings(
    readings: DataFrame, clock: datetime | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the readings that `validate_readings` accepts, using a filter that supports Parquet pushdown."""
    return readings.filter(~is_unset() & ~is_stale(clock, rules))


def classify_traffic(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the congestion class as `traffic`."""
    return readings.withColumn("traffic", traffic_class(rules))


def add_processing_time(df: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Add `processing_time`: the given clock reading, or else the wall clock."""
    return df.withColumn("processing_time", ntz_literal_or_now(clock))
