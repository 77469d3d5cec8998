"""Shortest-path distances and travel times over registered segments, using their last known speeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from roadflow.functions.geo import has_length
from roadflow.functions.traffic import is_heavy
from roadflow.operators.routes import (
    compute_cost_to_nearest_target,
    find_routes_below_cost,
)
from roadflow.rules import DEFAULT_RULES, Rules
from roadflow.sources.dataset import Dataset

_SECONDS_PER_HOUR = 3600


def miles_to_jam(register: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the miles from each segment's start to the nearest downstream jam, or null if unreachable."""
    edges = register.filter(has_length()).withColumns(
        {"cost": col("segment_length").cast("double"), "is_target": is_heavy(rules)}
    )
    return compute_cost_to_nearest_target(edges).withColumnRenamed(
        "remaining", "miles_to_jam"
    )


def find_reachable_pairs(register: DataFrame, max_seconds: int = 300) -> DataFrame:
    """Return segment pairs whose fastest route takes at most `max_seconds`, to the nearest second."""
    seconds_at_one_mph = _SECONDS_PER_HOUR * col("segment_length").cast("double")
    drivable_segments = register.filter(has_length() & (col("speed") > 0))
    edges = drivable_segments.withColumn(
        "cost", try_divide(seconds_at_one_mph, col("speed"))
    )
    return find_routes_below_cost(edges, max_seconds + 0.5).withColumnRenamed(
        "cost", "travel_seconds"
    )


def distance_to_jam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's driving distance to the nearest jam, for queue warnings."""
    return miles_to_jam(Dataset(spark, data_dir).register())


def travel_time_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return travel times for all segment pairs within a five-minute drive."""
    return find_reachable_pairs(Dataset(spark, data_dir).register())
