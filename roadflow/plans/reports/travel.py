"""Corridor travel times and travel time reliability metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, percentile

from roadflow.functions.geo import has_length
from roadflow.functions.times import QUARTER_HOUR, floor_ntz
from roadflow.operators.dedup import observations
from roadflow.sources.dataset import Dataset

# Speeds are clamped to this minimum so that stopped traffic has a finite travel time.
MIN_TRAVEL_SPEED = 1

_CORRIDOR_KEY = ["street", "direction"]


def compute_corridor_times(
    observations_df: DataFrame,
    register_df: DataFrame,
    interval: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Compute travel time in minutes over the observed segments, by street, direction and time slot."""
    miles = col("segment_length").cast("double").alias("miles")
    segments_df = (
        register_df.filter(has_length())
        .select("segment_id", *_CORRIDOR_KEY, miles)
        .dropna()
    )
    corridor_lengths_df = segments_df.groupBy(*_CORRIDOR_KEY).agg(
        F.sum("miles").alias("corridor_miles")
    )
    speeds_df = observations_df.groupBy(
        "segment_id", floor_ntz("last_update", interval).alias("slot_start")
    ).agg(greatest(avg("speed"), lit(MIN_TRAVEL_SPEED)).alias("speed"))
    travel_times_df = (
        speeds_df.join(segments_df, "segment_id")
        .groupBy(*_CORRIDOR_KEY, "slot_start")
        .agg(
            count("*").alias("segments"),
            F.sum("miles").alias("covered_miles"),
            F.sum(60 * col("miles") / col("speed")).alias("travel_minutes"),
        )
    )
    return travel_times_df.join(corridor_lengths_df, _CORRIDOR_KEY).select(
        *_CORRIDOR_KEY,
        "slot_start",
        "segments",
        "covered_miles",
        "corridor_miles",
        "travel_minutes"
    )


def compute_reliability_indices(
    observations_df: DataFrame, min_observations: int = 20
) -> DataFrame:
    """Compute each segment's mean and 95th percentile travel time relative to free flow.

    Free-flow speed is the segment's 85th percentile speed. The percentiles are exact; Spark keeps a
    count per distinct speed, so memory use does not grow with the number of observations.
    """
    speed = greatest("speed", lit(MIN_TRAVEL_SPEED))
    summary_df = observations_df.groupBy("segment_id").agg(
        count("*").alias("observations"),
        percentile(speed, [0.85, 0.05]).alias("percentiles"),
        avg(1 / speed).alias("mean_pace"),
    )
    free_flow_speed = col("percentiles")[0]
    slow_speed = col("percentiles")[1]
    return summary_df.filter(col("observations") >= min_observations).select(
        "segment_id",
        "observations",
        free_flow_speed.alias("free_flow_speed"),
        slow_speed.alias("slow_speed"),
        (free_flow_speed * col("mean_pace")).alias("travel_time_index"),
        (free_flow_speed / slow_speed).alias("planning_time_index"),
    )


def corridor_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return travel time by street, direction and 15-minute interval."""
    dataset = Dataset(spark, data_dir)
    return compute_corridor_times(observations(dataset.readings()), dataset.register())


def travel_time_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's travel time index and planning time index."""
    return compute_reliability_indices(
        observations(Dataset(spark, data_dir).readings())
    )
