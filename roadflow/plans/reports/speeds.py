"""Speed aggregations by hour, week, street and grid cell."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    grouping_id,
    hour,
    lag,
    lead,
    least,
    lit,
    median,
    pmod,
    sequence,
    stddev_samp,
    trunc,
    try_divide,
    weekday,
    when,
)

from roadflow.functions.geo import is_on_globe
from roadflow.functions.times import (
    HOUR,
    WEEK,
    ntz_to_date,
    micros_to_ntz,
    ntz_to_micros,
    floor_ntz,
    floor_to_multiple,
    to_micros,
    micros_between,
)
from roadflow.functions.traffic import (
    TRAFFIC_CLASSES,
    is_heavy,
    is_measured,
    is_medium,
    traffic_class,
)
from roadflow.operators.dedup import dedup_by_key, observations
from roadflow.operators.series import CONTINUITY
from roadflow.rules import DEFAULT_RULES, Rules
from roadflow.schemas import ARRIVAL_ORDER, COORDINATES
from roadflow.sinks.catalog import read_table, create_scratch_database
from roadflow.sinks.tables import replace_table
from roadflow.sources.dataset import Dataset


def hourly_speeds(
    observations_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate speed statistics and traffic class counts by segment and clock hour."""
    traffic = traffic_class(rules)
    return observations_df.groupBy(
        "segment_id", floor_ntz("last_update", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("observations"),
        avg("speed").alias("mean_speed"),
        F.min("speed").alias("min_speed"),
        F.max("speed").alias("max_speed"),
        *(count_if(traffic == name).alias(f"{name}_count") for name in TRAFFIC_CLASSES),
    )


def write_hourly_summary(
    readings: DataFrame, database: str, table: str, rules: Rules = DEFAULT_RULES
) -> None:
    """Overwrite a dashboard table with hourly speeds and traffic class counts per segment."""
    replace_table(hourly_speeds(observations(readings), rules), database, table)


def aggregate_speeds_by_hour_of_week(observations_df: DataFrame) -> DataFrame:
    """Compute the mean, median and standard deviation of speed by segment and hour of the week.

    Monday is day 1. The median is exact; Spark keeps a count per distinct speed instead of buffering rows.
    """
    return observations_df.groupBy(
        "segment_id",
        (weekday(ntz_to_date("last_update")) + 1).alias("day_of_week"),
        hour("last_update").alias("hour_of_day"),
    ).agg(
        F.count("*").alias("observations"),
        avg("speed").alias("mean_speed"),
        median("speed").alias("median_speed"),
        stddev_samp("speed").alias("speed_stddev"),
    )


def compute_weekly_change(hourly_df: DataFrame) -> DataFrame:
    """Compare each week's hourly speeds with those exactly seven days earlier."""
    hour_of_week = pmod(ntz_to_micros("hour_start"), to_micros(WEEK))
    window = Window.partitionBy("segment_id", hour_of_week).orderBy("hour_start")
    has_prior_week = micros_between(
        lag("hour_start").over(window), "hour_start"
    ) == to_micros(WEEK)
    return (
        hourly_df.withColumn(
            "previous_speed", when(has_prior_week, lag("mean_speed").over(window))
        )
        .filter(col("previous_speed").isNotNull())
        .groupBy(
            "segment_id", trunc(ntz_to_date("hour_start"), "week").alias("week_start")
        )
        .agg(
            F.count("*").alias("matched_hours"),
            avg("mean_speed").alias("mean_speed"),
            avg("previous_speed").alias("previous_speed"),
        )
        .withColumn("speed_ratio", try_divide("mean_speed", "previous_speed"))
    )


def roll_up_by_street(
    observations_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Roll up congestion from date, street and direction (level 0) to the grand total (level 3).

    Observations are pre-aggregated by segment and day, so the rollup expands only the aggregated rows.
    """
    rollup_cols = ("update_date", "street", "direction")
    segment_daily_df = (
        observations_df.withColumn("update_date", ntz_to_date("last_update"))
        .groupBy(*rollup_cols, "segment_id")
        .agg(
            F.count("*").alias("count"),
            F.sum("speed").alias("speed"),
            count_if(is_heavy(rules)).alias("heavy"),
            count_if(is_medium(rules)).alias("medium"),
        )
    )
    count = F.sum("count")
    metrics = {
        "observations": count,
        "segments": count_distinct("segment_id"),
        "mean_speed": F.sum("speed") / count,
        "heavy_share": F.sum("heavy") / count,
        "medium_share": F.sum("medium") / count,
    }
    level = bit_count(grouping_id()).alias("rollup_level")
    return (
        segment_daily_df.rollup(*rollup_cols)
        .agg(level, *(metric.alias(name) for name, metric in metrics.items()))
        .select("rollup_level", *rollup_cols, *metrics)
    )


def aggregate_by_grid_cell(
    observations_df: DataFrame,
    cells_per_degree: int = 100,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate speed and congestion by hour of day and the grid cell of each observation's midpoint."""

    def cell_index(axis: str) -> Column:
        midpoint = (col(f"start_{axis}") + col(f"end_{axis}")) / 2
        return floor(midpoint * cells_per_degree).cast("int")

    return (
        observations_df.filter(is_on_globe("start") & is_on_globe("end"))
        .groupBy(
            cell_index("latitude").alias("cell_y"),
            cell_index("longitude").alias("cell_x"),
            hour("last_update").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("observations"),
            count_distinct("segment_id").alias("segments"),
            avg("speed").alias("mean_speed"),
            avg(is_heavy(rules).cast("int")).alias("heavy_share"),
        )
    )


def resample_speeds(
    readings: DataFrame,
    step: timedelta = timedelta(minutes=5),
    max_age: timedelta = CONTINUITY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Forward-fill each segment's measured speed at multiples of `step` while its age is under `max_age`.

    Only the latest measurement at or before each grid time is used, so the others are dropped before
    the first shuffle. This leaves at most one row per segment and grid time.
    """
    event_micros = ntz_to_micros("last_update")
    step_micros = to_micros(step)
    measured_df = readings.filter(is_measured()).withColumn(
        "shown_from", -floor_to_multiple(-event_micros, step_micros)
    )
    latest_df = dedup_by_key(
        measured_df, ["segment_id", "shown_from"], [desc("last_update"), *ARRIVAL_ORDER]
    )
    next_start = lead("shown_from").over(
        Window.partitionBy("segment_id").orderBy("shown_from")
    )
    return (
        latest_df.withColumn(
            "shown_until", least(next_start, event_micros + to_micros(max_age)) - 1
        )
        .filter(col("shown_from") <= col("shown_until"))
        .withColumn(
            "tick", explode(sequence("shown_from", "shown_until", lit(step_micros)))
        )
        .select(
            "segment_id",
            micros_to_ntz(col("tick")).alias("grid_time"),
            col("last_update").alias("observed_at"),
            "speed",
            traffic_class(rules).alias("traffic"),
        )
    )


def hourly_segment_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly per-segment dashboard table and return its contents."""
    database = create_scratch_database(spark, "hourly_segment_speeds")
    write_hourly_summary(Dataset(spark, data_dir).readings(), database, "hourly")
    return read_table(spark, database, "hourly")


def weekly_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's typical speed by hour of the week."""
    return aggregate_speeds_by_hour_of_week(
        observations(Dataset(spark, data_dir).readings())
    )


def week_over_week_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's week-over-week speed change across matching hours."""
    return compute_weekly_change(
        hourly_speeds(observations(Dataset(spark, data_dir).readings()))
    )


def street_congestion_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily congestion by street and direction, with subtotals."""
    return roll_up_by_street(
        observations(Dataset(spark, data_dir).readings(), "street", "direction")
    )


def congestion_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speed and congestion by 0.01-degree grid cell and hour of day."""
    return aggregate_by_grid_cell(
        observations(Dataset(spark, data_dir).readings(), *COORDINATES)
    )


def regular_speed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment speeds resampled to a common five-minute grid."""
    return resample_speeds(Dataset(spark, data_dir).readings())
