"""Compare each segment's traffic with that of its upstream and opposite-direction segments."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    hour,
    least,
    lit,
    try_divide,
)

from roadflow.folders import save, create_scratch_folder
from roadflow.functions.geo import junction
from roadflow.functions.times import QUARTER_HOUR, floor_ntz, seconds_between
from roadflow.functions.traffic import is_heavy
from roadflow.operators.dedup import observations
from roadflow.operators.series import BLOCK, CONTINUITY, with_neighbours
from roadflow.rules import DEFAULT_RULES, Rules
from roadflow.schemas import MEASUREMENT_KEY
from roadflow.sources.dataset import Dataset


def find_jam_onsets(
    observations_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return heavy-traffic observations whose previous observation, within `CONTINUITY`, was not heavy."""
    with_previous = with_neighbours(observations_df, ["speed"], back=CONTINUITY)
    is_onset = is_heavy(rules) & ~is_heavy(rules, "before.speed")
    return with_previous.filter(is_onset).select(*MEASUREMENT_KEY)


def compute_spillback(
    onsets: DataFrame, register: DataFrame, max_lag: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Compute how often and how quickly new jams spread from each segment to each upstream neighbour.

    This is a forward as-of join: each onset is inserted as a probe row into its upstream segments' time series
    and matched to the next onset there, avoiding a many-to-many join of onsets. Adjacent pairs come from the
    register and are joined to onsets by segment and time block, reducing skew from high-volume segments.
    """
    folder = create_scratch_folder(onsets.sparkSession, "onsets")
    onsets = save(onsets, folder)
    time_block = floor_ntz("last_update", BLOCK).alias("block")
    downstream_onsets = onsets.select(
        col("segment_id").alias("downstream_id"), "last_update", time_block
    )
    onset_blocks = save(
        downstream_onsets.select("downstream_id", "block").distinct(), folder
    )
    adjacent_pairs = (
        register.select(
            col("segment_id").alias("downstream_id"),
            junction("start").alias("junction"),
        )
        .join(onset_blocks, "downstream_id", "left_semi")
        .join(
            register.select("segment_id", junction("end").alias("junction")), "junction"
        )
        .filter(col("segment_id") != col("downstream_id"))
    )
    probes = downstream_onsets.join(
        onset_blocks.join(adjacent_pairs, "downstream_id"), ["downstream_id", "block"]
    )
    probes = probes.drop("junction", "block")
    is_probe = col("downstream_id").isNotNull()
    series = probes.unionByName(onsets, allowMissingColumns=True)
    return (
        with_neighbours(series, ["last_update"], ahead=max_lag, among=~is_probe)
        .filter(is_probe)
        .groupBy("downstream_id", col("segment_id").alias("upstream_id"))
        .agg(
            count("*").alias("onsets"),
            count("after").alias("followed"),
            avg(seconds_between("last_update", "after.last_update")).alias(
                "mean_lag_seconds"
            ),
        )
    )


def compare_opposite_directions(
    observations_df: DataFrame, register: DataFrame
) -> DataFrame:
    """Compare mean speeds by hour of day for segment pairs with the same endpoints in opposite directions."""
    endpoints = register.select(
        "segment_id", junction("start").alias("a"), junction("end").alias("b")
    )
    hourly_speeds = (
        observations_df.groupBy("segment_id", hour("last_update").alias("hour_of_day"))
        .agg(avg("speed").alias("mean_speed"))
        .join(endpoints, "segment_id")
    )
    hourly_speeds = save(
        hourly_speeds,
        create_scratch_folder(observations_df.sparkSession, "hourly_speeds"),
    )
    opposite_speeds = hourly_speeds.select(
        "segment_id", "hour_of_day", "mean_speed", "b", "a"
    ).toDF("opposite_id", "hour_of_day", "opposite_speed", "a", "b")
    speed_columns = ("mean_speed", "opposite_speed")
    speed_ratio = coalesce(
        try_divide(least(*speed_columns), greatest(*speed_columns)), lit(1.0)
    )
    return (
        hourly_speeds.join(opposite_speeds, ["a", "b", "hour_of_day"])
        .filter(col("segment_id") < col("opposite_id"))
        .select(
            "segment_id",
            "opposite_id",
            "hour_of_day",
            *speed_columns,
            speed_ratio.alias("speed_ratio")
        )
    )


def jam_spillback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often new jams spread to upstream segments, to identify bottlenecks."""
    dataset = Dataset(spark, data_dir)
    return compute_spillback(
        find_jam_onsets(observations(dataset.readings())), dataset.register()
    )


def direction_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare speeds in both directions of each road section by hour of day, to show commuting patterns."""
    dataset = Dataset(spark, data_dir)
    return compare_opposite_directions(
        observations(dataset.readings()), dataset.register()
    )
