"""Segment register quality checks: geometry validation and reporting coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, explode, lit, when

from roadflow.functions.geo import has_length, is_on_globe, straight_miles
from roadflow.functions.times import ntz_to_date
from roadflow.functions.traffic import has_segment, is_measured
from roadflow.schemas import LINE_KEY
from roadflow.sources.dataset import Dataset


def find_geometry_errors(
    register: DataFrame, length_tolerance: float = 0.25
) -> DataFrame:
    """Return one row for each error in a segment's coordinates, length or direction."""
    has_valid_coords = is_on_globe("start") & is_on_globe("end")
    lat_delta = col("end_latitude") - col("start_latitude")
    lon_delta = col("end_longitude") - col("start_longitude")
    direction = col("direction")
    delta_along_direction = (
        when(direction == "NB", lat_delta)
        .when(direction == "SB", -lat_delta)
        .when(direction == "EB", lon_delta)
        .when(direction == "WB", -lon_delta)
    )
    length = col("segment_length").cast("double")
    has_length_mismatch = F.abs(straight_miles() - length) > length_tolerance * length
    error_conditions = {
        "bad_point": ~has_valid_coords,
        "bad_length": ~has_length(),
        "zero_extent": has_valid_coords & (lat_delta == 0) & (lon_delta == 0),
        "length_mismatch": has_valid_coords & has_length() & has_length_mismatch,
        "wrong_direction": has_valid_coords & (delta_along_direction <= 0),
    }
    errors = array(
        *(when(condition, name) for name, condition in error_conditions.items())
    )
    return register.select("segment_id", explode(errors).alias("fault")).dropna()


def coverage(register: DataFrame, readings: DataFrame) -> DataFrame:
    """Classify each segment in either table as unregistered, silent, unmeasured or active."""
    measured_on = when(is_measured(), ntz_to_date("last_update")).alias("measured_on")
    reading_stats = (
        readings.filter(has_segment())
        .select("segment_id", *LINE_KEY, "publish_time", measured_on)
        .distinct()
        .groupBy("segment_id")
        .agg(
            count("*").alias("readings"),
            count_distinct("measured_on").alias("measured_days"),
            F.max("publish_time").alias("last_publish_time"),
        )
    )
    status = (
        when(col("registered").isNull(), "unregistered")
        .when(col("readings") == 0, "silent")
        .when(col("measured_days") == 0, "unmeasured")
        .otherwise("active")
    )
    registered_segments = register.filter(has_segment()).select(
        "segment_id", lit(True).alias("registered")
    )
    return (
        reading_stats.join(registered_segments, "segment_id", "full")
        .fillna(0, ["readings", "measured_days"])
        .withColumn("coverage", status)
        .drop("registered")
    )


def geometry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report errors in the register's coordinates, lengths and directions."""
    return find_geometry_errors(Dataset(spark, data_dir).register())


def register_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which registered segments have no readings and which reporting segments are unregistered."""
    dataset = Dataset(spark, data_dir)
    return coverage(dataset.register(), dataset.readings())
