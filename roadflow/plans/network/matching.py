"""Fill in missing segment ids by spatially matching readings to registered segments."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    lit,
    radians,
    sequence,
    sin,
    struct,
)

from roadflow.folders import save, create_scratch_folder
from roadflow.functions.geo import (
    EARTH_RADIUS_MILES,
    coordinates,
    is_on_globe,
    miles_between,
)
from roadflow.functions.traffic import has_segment
from roadflow.operators.dedup import dedup_by_key
from roadflow.operators.screening import REASON
from roadflow.operators.skew import join_lookup_table
from roadflow.schemas import COORDINATES, LINE_KEY
from roadflow.sinks.catalog import create_scratch_database
from roadflow.sinks.screened import quarantine_table_name
from roadflow.sinks.tables import Table
from roadflow.sources.dataset import Dataset

_ENDPOINTS = ("start", "end")
# Grid cell size as a multiple of the search radius. At this size, each reading searches about four cells.
_CELL_SIZE_IN_RADII = 8
_MIN_RADIUS_MILES = 1e-3


def _cartesian_coordinates() -> list[Column]:
    """Return both endpoints' 3D coordinates in miles, avoiding grid discontinuities at the poles and date line."""
    axes = []
    for endpoint in _ENDPOINTS:
        lat, lon = map(radians, coordinates(endpoint))
        axes += [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)]
    return [EARTH_RADIUS_MILES * axis for axis in axes]


def _explode_grid_cells(
    locations: DataFrame, cell_size: float, radius: float
) -> DataFrame:
    """Explode each location into one row per grid `cell` within `radius` on all six axes.

    Chord distance never exceeds great-circle distance, so no match is missed.
    """
    index_columns = [f"_step_{i}" for i in range(6)]
    for index_column, axis in zip(index_columns, _cartesian_coordinates()):
        cell_indices = sequence(
            floor((axis - radius) / cell_size), floor((axis + radius) / cell_size)
        )
        locations = locations.withColumn(index_column, explode(cell_indices))
    return locations.withColumn("cell", array(*index_columns)).drop(*index_columns)


def match_nearest_segments(
    readings: DataFrame, register: DataFrame, within_miles: float = 0.05
) -> DataFrame:
    """Match readings to the nearest segment, adding `candidates`, `matched_segment_id` and `offset_miles`.

    The offset is the larger of the start-to-start and end-to-end distances. Candidates are register entries
    with an offset of at most `within_miles`; the nearest is chosen, with ties broken by lowest id. Both sides
    are first deduplicated by coordinates, so even a heavily skewed location is matched only once.
    """
    if not 0 <= within_miles < math.inf:
        raise ValueError("within_miles must be finite and not negative")
    has_valid_coordinates = is_on_globe("start") & is_on_globe("end")
    radius = max(within_miles, _MIN_RADIUS_MILES) * (1 + 1e-6)
    cell_size = _CELL_SIZE_IN_RADII * radius
    entries = (
        register.filter(has_valid_coordinates & has_segment())
        .groupBy(*COORDINATES)
        .agg(F.min("segment_id").alias("least_id"), count("*").alias("entries"))
    )
    entries = _explode_grid_cells(entries, cell_size, 0.0)
    entries = entries.withColumnsRenamed(
        {name: f"entry_{name}" for name in COORDINATES}
    )
    reading_cells = _explode_grid_cells(
        readings.filter(has_valid_coordinates).select(*COORDINATES).distinct(),
        cell_size,
        radius,
    )
    offset = greatest(
        *(
            miles_between(coordinates(endpoint), coordinates(f"entry_{endpoint}"))
            for endpoint in _ENDPOINTS
        )
    )
    nearest = F.min(struct(offset.alias("offset"), "least_id"))
    matches = (
        reading_cells.join(entries, "cell")
        .filter(offset <= within_miles)
        .groupBy(*COORDINATES)
        .agg(
            F.sum("entries").alias("candidates"),
            nearest["least_id"].alias("matched_segment_id"),
            nearest["offset"].alias("offset_miles"),
        )
    )
    matches = save(matches, create_scratch_folder(readings.sparkSession, "matches"))
    return join_lookup_table(readings, matches, COORDINATES, LINE_KEY).fillna(
        0, "candidates"
    )


def rescue_unset_ids(
    readings: DataFrame,
    register: DataFrame,
    database: str,
    table: str,
    within_miles: float = 0.05,
) -> DataFrame:
    """Fill unset ids from the nearest segment, staging matched readings and quarantining unmatched ones.

    Reruns are idempotent. Returns both sets of readings with the columns added by `match_nearest_segments`.
    """
    spark = readings.sparkSession
    unset_readings = dedup_by_key(readings.filter(~has_segment()), LINE_KEY)
    results = save(
        match_nearest_segments(unset_readings, register, within_miles),
        create_scratch_folder(spark, "rescued"),
    )
    matched_id = col("matched_segment_id")
    matched = (
        results.filter(matched_id.isNotNull())
        .withColumn("segment_id", matched_id)
        .select(*readings.columns)
    )
    unmatched = results.filter(matched_id.isNull()).select(
        *readings.columns, lit("no_match").alias(REASON)
    )
    for table_name, df in ((table, matched), (quarantine_table_name(table), unmatched)):
        Table(spark, database, table_name, df.schema).append_missing(df, LINE_KEY)
    return results


def unset_id_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match historical readings that have no segment id to the nearest registered segment."""
    dataset = Dataset(spark, data_dir)
    database = create_scratch_database(spark, "unset_id_matching")
    results = rescue_unset_ids(
        dataset.readings(), dataset.register(), database, "rescued"
    )
    return results.select(
        *LINE_KEY,
        "last_update",
        "speed",
        "candidates",
        "matched_segment_id",
        "offset_miles",
    )
