"""Publish-time windowing and deduplication of bounded input."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from roadflow.functions.times import (
    format_duration,
    floor_timestamp,
    to_micros,
    shift_timestamp,
    utc_date,
)
from roadflow.functions.traffic import is_measured
from roadflow.operators.screening import REASON
from roadflow.rules import DEFAULT_RULES
from roadflow.schemas import ARRIVAL_ORDER, LINE_KEY, MEASUREMENT_KEY


def dedup_by_key(
    df: DataFrame, key: Sequence[Column | str], order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Keep one full row per key: the first by `order_by`, or an arbitrary one if no ordering is given.

    Spark plans this as a group limit on both sides of the shuffle. Each map task emits at most one
    row per key, so a heavily skewed key costs no more than any other.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key).orderBy(*(order_by or key))
    )
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def dedup_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by `message_id`. Rows with the same id are copies, so any of them can be kept."""
    return dedup_by_key(messages, ["message_id"], ["publish_time"])


def get_first_per_measurement(readings: DataFrame) -> DataFrame:
    """Return the first reading of each measurement in arrival order."""
    return dedup_by_key(readings, MEASUREMENT_KEY, ARRIVAL_ORDER)


def observations(readings: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the deduplicated measured speeds, as first reported, for use in reports and models.

    The result has `segment_id`, `last_update`, `speed` and any `extra_columns`.
    """
    deduped = get_first_per_measurement(readings.filter(is_measured()))
    return deduped.select(*MEASUREMENT_KEY, "speed", *extra_columns)


def get_latest_per_segment(readings: DataFrame, *tiebreakers: str) -> DataFrame:
    """Return each segment's latest measurement, breaking ties by arrival order, then `tiebreakers`."""
    return dedup_by_key(
        readings, ["segment_id"], [desc("last_update"), *ARRIVAL_ORDER, *tiebreakers]
    )


def assign_window(
    df: DataFrame, duration: timedelta = DEFAULT_RULES.window
) -> DataFrame:
    """Add `window`, the tumbling window `[start, end)` that contains `publish_time`."""
    return df.withColumn("window", window("publish_time", format_duration(duration)))


def build_publish_window_filter(
    df: DataFrame, duration: timedelta = DEFAULT_RULES.window
) -> Column:
    """Build a predicate covering the publish-time windows in `df`. Triggers a Spark job.

    Duplicates of these rows can only occur in those windows, so a deduplication scan can skip all other
    files. There is one range per run of consecutive dates, so an old outlier adds only its own window.
    """
    window_start = unix_micros(floor_timestamp("publish_time", duration))
    daily_bounds = df.groupBy(utc_date("publish_time")).agg(
        F.min(window_start), F.max(window_start)
    )
    ranges, prev_day = [], None
    for day, first, last in sorted(daily_bounds.dropna().collect()):
        ranges.append(
            (
                ranges.pop()[0] if prev_day and (day - prev_day).days == 1 else first,
                last,
            )
        )
        prev_day = day
    predicate = lit(False)
    for first, last in ranges:
        bounds = (
            timestamp_micros(lit(micros))
            for micros in (first, last + to_micros(duration) - 1)
        )
        predicate |= col("publish_time").between(*bounds)
    return predicate


def rejected_line_key(df: DataFrame, key_columns: Sequence[str] = LINE_KEY) -> Column:
    """Return a deduplication key component that distinguishes rejected lines; null for accepted rows."""
    if REASON not in df.columns:
        return lit(None).cast("string")
    return when(col(REASON).isNotNull(), concat_ws("\n", *key_columns))


def dedup_readings(
    readings: DataFrame, duration: timedelta = DEFAULT_RULES.window
) -> DataFrame:
    """Keep the first reading of each measurement in each publish-time window.

    Duplicates in different windows are retained. Each rejected line passes through once.
    """
    key = [
        floor_timestamp("publish_time", duration),
        *MEASUREMENT_KEY,
        rejected_line_key(readings),
    ]
    return dedup_by_key(readings, key, ARRIVAL_ORDER)


def group_segments(
    readings: DataFrame, duration: timedelta = DEFAULT_RULES.window
) -> DataFrame:
    """Collect readings per segment and window into a sorted array of (`last_update`, `speed`).

    Each array is limited to one segment and one window, regardless of history length. The arrays
    are for inspecting a window's contents and are not used for deduplication.
    """
    entries = sort_array(collect_list(struct("last_update", "speed")))
    return (
        readings.groupBy(
            floor_timestamp("publish_time", duration).alias("window_start"),
            "segment_id",
        )
        .agg(count("*").alias("reading_count"), entries.alias("readings"))
        .withColumn("window_end", shift_timestamp("window_start", duration))
        .select("window_start", "window_end", "segment_id", "reading_count", "readings")
    )
