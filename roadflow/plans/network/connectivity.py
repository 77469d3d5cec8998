"""Connected components of the segment graph: road networks and gridlock clusters."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadflow.functions.times import (
    QUARTER_HOUR,
    micros_to_ntz,
    ntz_to_micros,
    floor_to_multiple,
    to_micros,
)
from roadflow.functions.traffic import is_heavy
from roadflow.operators.components import find_connected_components
from roadflow.operators.dedup import observations
from roadflow.rules import DEFAULT_RULES, Rules
from roadflow.sources.dataset import Dataset


def find_connected_networks(register: DataFrame) -> DataFrame:
    """Label each segment with its connected component's minimum segment id and size, ignoring direction."""
    components = find_connected_components(
        register.withColumn("layer", lit(0).cast("bigint"))
    )
    return components.drop("layer").toDF("segment_id", "network_id", "network_size")


def find_gridlock_clusters(
    observations_df: DataFrame,
    register: DataFrame,
    slot_duration: timedelta = QUARTER_HOUR,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Cluster registered segments that are connected and had heavy traffic in the same time slot.

    Each slot is a separate layer of a single graph, so all slots are processed together.
    """
    layer = floor_to_multiple(
        ntz_to_micros("last_update"), to_micros(slot_duration)
    ).alias("layer")
    jammed_segments = (
        observations_df.filter(is_heavy(rules)).select(layer, "segment_id").distinct()
    )
    return (
        find_connected_components(jammed_segments.join(register, "segment_id"))
        .withColumn("layer", micros_to_ntz(col("layer")))
        .toDF("slot_start", "segment_id", "cluster_id", "cluster_size")
    )


def road_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the register into connected networks to identify disconnected segments."""
    return find_connected_networks(Dataset(spark, data_dir).register())


def jam_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gridlock clusters for each 15-minute slot."""
    dataset = Dataset(spark, data_dir)
    return find_gridlock_clusters(observations(dataset.readings()), dataset.register())
