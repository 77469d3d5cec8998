"""Sensor quality checks: inactive sensors, stuck values, reporting gaps and conflicting readings."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lag,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from roadflow.folders import save, create_scratch_folder
from roadflow.functions.times import (
    floor_ntz,
    floor_timestamp,
    to_micros,
    micros_between,
    seconds_between,
)
from roadflow.functions.traffic import has_segment, is_measured, is_stale
from roadflow.operators.dedup import observations
from roadflow.operators.screening import filter_valid_readings
from roadflow.operators.series import CONTINUITY, find_runs
from roadflow.rules import DEFAULT_RULES, Rules
from roadflow.schemas import ARRIVAL_ORDER, LINE_KEY, MEASUREMENT_KEY
from roadflow.session import bounded_tasks
from roadflow.sources.dataset import QUERY_CLOCK, Dataset


def find_stale_segments(
    readings: DataFrame, clock: datetime | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find segments with stale readings, flagging them `unused` if their latest readings are all stale."""
    stale = is_stale(clock, rules)
    latest_fresh_update = F.max(when(~stale, col("last_update")))
    return (
        readings.filter(has_segment())
        .select(*LINE_KEY, *MEASUREMENT_KEY, "speed")
        .distinct()
        .groupBy("segment_id")
        .agg(
            count_if(stale).alias("stale_readings"),
            count_if(~stale).alias("current_readings"),
            F.max("last_update").alias("newest_update"),
            (~latest_fresh_update.eqNullSafe(F.max("last_update"))).alias("unused"),
        )
        .filter(col("stale_readings") > 0)
    )


def find_speed_conflicts(
    readings: DataFrame, window_size: timedelta = DEFAULT_RULES.window
) -> DataFrame:
    """Find measurements that were reported with more than one speed.

    A cheap first pass finds the conflicting keys, so only their few readings are sorted and collected.
    """
    conflict_keys = (
        readings.groupBy(*MEASUREMENT_KEY)
        .agg((F.min("speed") < F.max("speed")).alias("disputed"))
        .filter("disputed")
        .drop("disputed")
    )
    conflict_keys = save(
        conflict_keys, create_scratch_folder(readings.sparkSession, "disputed")
    )
    window_stats = (
        readings.join(conflict_keys, list(MEASUREMENT_KEY), "left_semi")
        .select(*MEASUREMENT_KEY, *ARRIVAL_ORDER, "speed")
        .distinct()
        .groupBy(
            *MEASUREMENT_KEY,
            floor_timestamp("publish_time", window_size).alias("window_start")
        )
        .agg(
            count("*").alias("readings"),
            collect_set("speed").alias("speeds"),
            min_by("speed", struct(*ARRIVAL_ORDER)).alias("first_speed"),
        )
    )
    # One row per window and speed: count readings only at position 0; later positions mean an in-window conflict.
    exploded_speeds = window_stats.select(
        "*", posexplode("speeds").alias("place", "speed")
    )
    return exploded_speeds.groupBy(*MEASUREMENT_KEY).agg(
        F.sum(when(col("place") == 0, col("readings"))).alias("readings"),
        sort_array(collect_set("speed")).alias("speeds"),
        min_by("first_speed", "window_start").alias("first_speed"),
        (F.max("place") > 0).alias("within_window"),
    )


def find_gaps(
    readings: DataFrame, gap_threshold: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Find gaps longer than `gap_threshold` between a segment's consecutive measured speeds.

    No such gap fits inside a time bucket of that size, so each bucket is reduced to its first and
    last timestamp before sorting. This avoids skew from segments that report frequently.
    """
    buckets = (
        readings.filter(is_measured())
        .groupBy("segment_id", floor_ntz("last_update", gap_threshold))
        .agg(F.min("last_update").alias("first"), F.max("last_update").alias("last"))
    )
    previous_update = lag("last").over(
        Window.partitionBy("segment_id").orderBy("first")
    )
    return (
        buckets.select(
            "segment_id",
            previous_update.alias("gap_start"),
            col("first").alias("gap_end"),
        )
        .filter(micros_between("gap_start", "gap_end") > to_micros(gap_threshold))
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    )


def find_constant_runs(observations_df: DataFrame, min_length: int = 6) -> DataFrame:
    """Find each segment's continuous runs of at least `min_length` observations with the same speed."""
    runs = find_runs(
        observations_df, ["speed"], CONTINUITY, keep=col("run_length") >= min_length
    )
    observation_count = col("run_length").alias("observations")
    return runs.select("segment_id", "run_start", "run_end", "speed", observation_count)


def unused_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the segments affected by the staleness filter and flag those no longer in use."""
    return find_stale_segments(Dataset(spark, data_dir).readings(), QUERY_CLOCK)


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the measurements for which deduplication silently picks one of several speeds."""
    return find_speed_conflicts(
        filter_valid_readings(Dataset(spark, data_dir).readings(), QUERY_CLOCK)
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps of more than 30 minutes in each segment's measured speeds."""
    return find_gaps(Dataset(spark, data_dir).readings())


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the periods in which a sensor kept sending the same speed with new timestamps."""
    readings = Dataset(spark, data_dir).readings()
    with bounded_tasks(readings):
        return save(
            find_constant_runs(observations(readings)),
            create_scratch_folder(spark, "stuck_sensors"),
        )
