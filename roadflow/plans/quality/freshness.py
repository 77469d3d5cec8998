"""Compare measurement time with publish time to detect sensor clock skew and cached snapshots."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from roadflow.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    to_micros,
    utc_date,
)
from roadflow.functions.traffic import publish_lag_micros, has_segment, is_measured
from roadflow.schemas import LINE_KEY, MEASUREMENT_KEY
from roadflow.sources.dataset import Dataset


def find_future_timestamps(
    readings: DataFrame, tolerance: timedelta = MINUTE
) -> DataFrame:
    """Find segments and publish dates with measurements timestamped after their first publish time.

    A future-dated measurement is treated as its segment's latest until its timestamp has passed.
    Until then it masks every valid measurement in the live state, the register and the alerts.
    """
    clock_skew_micros = -publish_lag_micros()
    return (
        readings.filter(has_segment())
        .groupBy(*MEASUREMENT_KEY)
        .agg(F.min("publish_time").alias("publish_time"))
        .groupBy("segment_id", utc_date("publish_time").alias("publish_date"))
        .agg(
            count("*").alias("measurements"),
            count_if(clock_skew_micros > to_micros(tolerance)).alias("ahead"),
            (F.max(clock_skew_micros) / MICROS_PER_SECOND).alias("max_lead_seconds"),
        )
        .filter(col("ahead") > 0)
    )


def find_stale_messages(
    readings: DataFrame, max_age: timedelta = HOUR / 2
) -> DataFrame:
    """Find messages in which most measured speeds were older than `max_age` at publish time.

    Cached responses are well-formed, so no other check distinguishes them from the live feed.
    The majority rule avoids false negatives from one fast clock and false positives from one slow sensor.
    """
    age = col("age")
    return (
        readings.filter(is_measured())
        .select(*LINE_KEY, "publish_time", publish_lag_micros().alias("age"))
        .distinct()
        .groupBy("message_id", "publish_time")
        .agg(
            count("*").alias("measured"),
            count_if(age > to_micros(max_age)).alias("outdated"),
            (avg(age) / MICROS_PER_SECOND).alias("mean_age_seconds"),
        )
        .filter(2 * col("outdated") > col("measured"))
    )


def fast_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the segments whose clocks ran ahead, for each day of the history."""
    return find_future_timestamps(Dataset(spark, data_dir).readings())


def cached_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the messages in the history that contained a stale snapshot."""
    return find_stale_messages(Dataset(spark, data_dir).readings())
