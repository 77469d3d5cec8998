"""Measure the impact of late data and window size on the output table, using the arrival log.

Deliveries with the same arrival time form a *batch*. Its *watermark* is the maximum publish time of
all earlier batches. A delivery is on time until the watermark reaches the end of its window, late
until the watermark reaches the window end plus the allowed lateness, and dropped from then on.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    floor,
    inline,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    transform,
    unix_micros,
    when,
)

from roadflow.folders import save, create_scratch_folder
from roadflow.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_timestamp,
    floor_to_multiple,
    to_micros,
    utc_date,
)
from roadflow.operators.dedup import dedup_by_key, dedup_messages
from roadflow.operators.parsing import extract_readings
from roadflow.operators.screening import filter_valid_readings
from roadflow.operators.skew import join_lookup_table, with_running_total
from roadflow.rules import DEFAULT_RULES, Rules
from roadflow.schemas import ARRIVAL_ORDER, LINE_KEY, MEASUREMENT_KEY
from roadflow.sources.dataset import QUERY_CLOCK, Dataset


def add_delivery_lateness(
    messages: DataFrame,
    deliveries: DataFrame,
    window_size: timedelta = DEFAULT_RULES.window,
) -> DataFrame:
    """Return the distinct deliveries of known messages, with `window_start` and `overdue` added.

    `overdue` is how many microseconds the watermark was past the window end. It is negative for
    on-time deliveries. Only message ids and timestamps are read, and the single-task stage
    processes only one row per hour of the log.
    """
    scratch_dir = create_scratch_folder(messages.sparkSession, "deliveries")
    publish_times = messages.select("message_id", "publish_time").distinct()
    matched_deliveries = save(
        deliveries.distinct().join(publish_times, "message_id"), scratch_dir
    )
    batches = matched_deliveries.groupBy("arrival_time").agg(
        F.max("publish_time").alias("newest")
    )
    arrival = unix_micros("arrival_time")
    running_max = with_running_total(
        batches, "watermark", "max", col("newest"), [], arrival, to_micros(HOUR)
    )
    watermarks = save(running_max.drop("newest"), scratch_dir)
    overdue = (
        unix_micros("watermark") - unix_micros("window_start") - to_micros(window_size)
    )
    return (
        join_lookup_table(
            matched_deliveries, watermarks, ["arrival_time"], spread_by=["message_id"]
        )
        .withColumn("window_start", floor_timestamp("publish_time", window_size))
        .withColumn("overdue", coalesce(overdue, lit(-1)))
        .drop("watermark")
    )


def assign_panes(
    deliveries: DataFrame, allowed_lateness: timedelta = DEFAULT_RULES.lateness
) -> DataFrame:
    """Assign messages to the panes they fire in: 0 if on time, then 1, 2, ... for each late batch."""
    accepted = deliveries.filter(col("overdue") < to_micros(allowed_lateness))
    firing_key = ["window_start", "arrival_time"]
    pane_index = row_number().over(
        Window.partitionBy("window_start").orderBy("arrival_time")
    )
    late_firings = (
        accepted.filter(col("overdue") >= 0)
        .select(*firing_key)
        .distinct()
        .withColumn("pane", pane_index)
    )
    late_firings = save(
        late_firings, create_scratch_folder(deliveries.sparkSession, "firings")
    )
    return (
        join_lookup_table(accepted, late_firings, firing_key, spread_by=["message_id"])
        .select("message_id", "window_start", coalesce("pane", lit(0)).alias("pane"))
        .distinct()
    )


def dedup_within_panes(
    messages: DataFrame,
    deliveries: DataFrame,
    clock: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Deduplicate valid readings within each window pane, keeping no state between firings."""
    panes = assign_panes(
        add_delivery_lateness(messages, deliveries, rules.window), rules.lateness
    )
    pane_messages = dedup_messages(messages).join(panes, "message_id")
    dedup_key = ["window_start", "pane", *MEASUREMENT_KEY]
    valid_readings = filter_valid_readings(
        extract_readings(pane_messages), clock, rules
    )
    return dedup_by_key(valid_readings, dedup_key, ARRIVAL_ORDER).select(
        *dedup_key, "speed"
    )


def count_losses_by_lateness(
    deliveries: DataFrame, lateness_minutes: Sequence[int] = (0, 1, 5, 15, 60)
) -> DataFrame:
    """Count on-time, late and dropped deliveries and lost messages per publish date and allowed lateness."""
    overdue = col("overdue")

    def count_outcomes(allowed_minutes: int) -> Column:
        is_dropped = overdue >= to_micros(allowed_minutes * MINUTE)
        return struct(
            lit(allowed_minutes).alias("lateness_minutes"),
            count_if(overdue < 0).alias("on_time"),
            count_if((overdue >= 0) & ~is_dropped).alias("late"),
            count_if(is_dropped).alias("dropped"),
            bool_and(is_dropped).cast("int").alias("lost_messages"),
        )

    count_columns = ("on_time", "late", "dropped", "lost_messages")
    return (
        deliveries.groupBy(utc_date("publish_time").alias("publish_date"), "message_id")
        .agg(array(*map(count_outcomes, lateness_minutes)).alias("outcomes"))
        .select("publish_date", inline("outcomes"))
        .groupBy("publish_date", "lateness_minutes")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )


def count_duplicates_by_window(
    readings: DataFrame, window_minutes: Sequence[int] = (1, 5, 15, 60, 1440)
) -> DataFrame:
    """Count the rows and remaining duplicates after deduplication, per publish date and window size.

    All window sizes share one shuffle, which collects the minutes of the day (at most 1,440) in
    which each measurement was published.
    """
    micros_since_midnight = pmod(unix_micros("publish_time"), to_micros(DAY))
    dated_readings = readings.withColumns(
        {
            "publish_date": utc_date("publish_time"),
            "minute": floor(micros_since_midnight / to_micros(MINUTE)).cast("smallint"),
        }
    )

    def count_rows_written(size: int) -> Column:
        windows = array_distinct(
            transform("minutes", lambda minute: floor_to_multiple(minute, size))
        )
        return struct(
            lit(size).alias("window_minutes"),
            F.sum(when(F.size("minutes") > 1, F.size(windows)).otherwise(1)).alias(
                "rows_written"
            ),
        )

    counts_by_size = (
        dated_readings.groupBy("publish_date", *MEASUREMENT_KEY)
        .agg(collect_set("minute").alias("minutes"))
        .groupBy("publish_date")
        .agg(
            count("*").alias("measurements"),
            array(*map(count_rows_written, window_minutes)).alias("sizes"),
        )
    )
    reading_counts = dated_readings.groupBy("publish_date").agg(
        count_distinct(*LINE_KEY).alias("readings")
    )
    return (
        counts_by_size.join(reading_counts, "publish_date")
        .select("*", inline("sizes"))
        .select(
            "publish_date",
            "window_minutes",
            "readings",
            "rows_written",
            (col("rows_written") - col("measurements")).alias("repeats_written"),
        )
    )


def audit_deliveries(messages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Reconcile the stored topic with the arrival log and report delivery latency per UTC date.

    Messages are grouped by publish date. Those delivered but never stored have no publish time,
    so they fall back to their first arrival date. Latency is measured to the first arrival.
    """
    stored_messages = messages.select("message_id", "publish_time").distinct()
    arrivals = deliveries.groupBy("message_id").agg(
        F.min("arrival_time").alias("first_arrival"),
        F.max("arrival_time").alias("last_arrival"),
    )
    delay_seconds = (
        unix_micros("first_arrival") - unix_micros("publish_time")
    ) / MICROS_PER_SECOND
    return (
        stored_messages.join(arrivals, "message_id", "full")
        .groupBy(
            utc_date(coalesce("publish_time", "first_arrival")).alias("audit_date")
        )
        .agg(
            count("publish_time").alias("stored"),
            count_if(isnull("first_arrival")).alias("never_delivered"),
            count_if(isnull("publish_time")).alias("never_stored"),
            count_if(col("last_arrival") > col("first_arrival")).alias("redelivered"),
            avg(delay_seconds).alias("mean_delay_seconds"),
            F.max(delay_seconds).alias("max_delay_seconds"),
        )
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of messages that were never delivered, never stored or redelivered."""
    dataset = Dataset(spark, data_dir)
    return audit_deliveries(dataset.read("feed_messages"), dataset.deliveries())


def pane_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic using the arrival log and return the rows of every on-time and late firing."""
    dataset = Dataset(spark, data_dir)
    return dedup_within_panes(
        dataset.read("feed_messages"), dataset.deliveries(), QUERY_CLOCK
    )


def lateness_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data loss for each allowed lateness setting."""
    dataset = Dataset(spark, data_dir)
    return count_losses_by_lateness(
        add_delivery_lateness(dataset.read("feed_messages"), dataset.deliveries())
    )


def window_size_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many duplicates would be written for each window size."""
    return count_duplicates_by_window(
        filter_valid_readings(Dataset(spark, data_dir).readings(), QUERY_CLOCK)
    )
