"""Approximate aggregates with stated error bounds, computed from mergeable, bounded-size sketches."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from roadflow.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    floor_timestamp,
    utc_date,
    floor_div,
)
from roadflow.functions.traffic import publish_lag_micros, is_measured
from roadflow.operators.screening import filter_valid_readings
from roadflow.schemas import MEASUREMENT_KEY
from roadflow.sinks.catalog import create_scratch_database
from roadflow.sinks.tables import Table
from roadflow.sources.dataset import QUERY_CLOCK, Dataset

# 2**14 registers take 8 to 16 KB and have a standard error of 0.8%, a sixth of the 5% error bound.
_HLL_LG_CONFIG_K = 14
_SKETCH_COLUMNS = ("segments", "measurements")


def _aggregate_percentiles(
    grouped: GroupedData,
    value: Column,
    percentiles: Mapping[str, float],
    rank_error: float,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute each group's `readings` count, `percentiles` within `rank_error`, and any `extra_aggs`."""
    # Merging sketches increases their error, so use ten times the accuracy required of the result.
    estimates = percentile_approx(
        value, list(percentiles.values()), int(10 / rank_error)
    )
    summary = grouped.agg(
        count("*").alias("readings"), estimates.alias("_estimates"), *extra_aggs
    )
    percentile_columns = [
        col("_estimates")[index].alias(name) for index, name in enumerate(percentiles)
    ]
    index = summary.columns.index("_estimates")
    return summary.select(
        *summary.columns[:index], *percentile_columns, *summary.columns[index + 1 :]
    )


def estimate_street_percentiles(
    readings: DataFrame, rank_error: float = 0.01
) -> DataFrame:
    """Estimate the p15, median and p85 (free-flow) speed per street and direction, including duplicates."""
    by_street = readings.filter(is_measured()).groupBy("street", "direction")
    percentiles = {"p15": 0.15, "p50": 0.5, "p85": 0.85}
    return _aggregate_percentiles(by_street, col("speed"), percentiles, rank_error)


def estimate_age_percentiles(
    readings: DataFrame, rank_error: float = 0.005
) -> DataFrame:
    """Estimate publish lag percentiles of measured speeds, in whole seconds, per publish hour."""
    by_hour = (
        readings.filter(is_measured())
        .withColumn("age", floor_div(publish_lag_micros(), MICROS_PER_SECOND))
        .groupBy(floor_timestamp("publish_time", HOUR).alias("hour_start"))
    )
    percentiles = {"p50_age": 0.5, "p90_age": 0.9, "p99_age": 0.99}
    return _aggregate_percentiles(
        by_hour, col("age"), percentiles, rank_error, F.max("age").alias("max_age")
    )


def store_daily_sketches(
    readings: DataFrame, database: str, table_name: str
) -> DataFrame:
    """Write segment and measurement HLL sketches for each publish date and return the full table.

    Only dates present in `readings` are overwritten, so a daily run needs only that day's data.
    """
    sketches = readings.groupBy(utc_date("publish_time").alias("publish_date")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("segment_id", _HLL_LG_CONFIG_K).alias("segments"),
        hll_sketch_agg(xxhash64(*MEASUREMENT_KEY), _HLL_LG_CONFIG_K).alias(
            "measurements"
        ),
    )
    sketch_table = Table(
        readings.sparkSession,
        database,
        table_name,
        sketches.schema,
        by=["publish_date"],
    )
    sketch_table.replace(sketches)
    return sketch_table.read()


def _estimate_distinct(sketch: Column | str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))


def estimate_distinct_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct segments and measurements in an inclusive date range from the sketches alone."""
    in_range = sketches.filter(col("publish_date").between(start_date, end_date))
    return in_range.agg(
        *(_estimate_distinct(name).alias(name) for name in _SKETCH_COLUMNS)
    )


def estimate_trailing_distinct(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct counts for each date in `sketches` and the `days`-day window ending on it."""
    is_same_day = col("days_on") == 0
    return (
        sketches.withColumn("days_on", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("publish_date", "days_on").alias("publish_date"))
        .agg(
            F.max(when(is_same_day, col("row_count"))).alias("row_count"),
            *(
                F.max(when(is_same_day, hll_sketch_estimate(name))).alias(name)
                for name in _SKETCH_COLUMNS
            ),
            *(
                _estimate_distinct(name).alias(f"{name}_{days}d")
                for name in _SKETCH_COLUMNS
            ),
        )
        .filter(col("row_count").isNotNull())
    )


def find_frequent_segments(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all segments with at least `min_share` of a publish date's rows, and none below half of that.

    A frequent-items sketch with m counters is off by at most 3.5 / m of the rows, regardless of row order.
    With 20 / `min_share` counters the error is under a fifth of `min_share`, so a cutoff at 75% of it is safe.
    """
    top_k = int(2 / min_share)
    num_counters = int(20 / min_share)
    daily_top_segments = readings.groupBy(
        utc_date("publish_time").alias("publish_date")
    ).agg(
        expr(f"approx_top_k(segment_id, {top_k}, {num_counters})").alias("top"),
        count("*").alias("day_rows"),
    )
    return daily_top_segments.select(
        "publish_date", inline("top").alias("segment_id", "estimated_rows"), "day_rows"
    ).filter(col("estimated_rows") >= 0.75 * min_share * col("day_rows"))


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed percentiles per street and direction over the full history."""
    return estimate_street_percentiles(Dataset(spark, data_dir).readings())


def approx_reading_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of measurement age at publish time."""
    return estimate_age_percentiles(Dataset(spark, data_dir).readings())


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct segments and measurements per day and trailing week from stored daily sketches."""
    valid_readings = filter_valid_readings(
        Dataset(spark, data_dir).readings(), QUERY_CLOCK
    )
    database = create_scratch_database(spark, "approx_distinct_counts")
    return estimate_trailing_distinct(
        store_daily_sketches(valid_readings, database, "daily_sketches")
    )


def chatty_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the segments that account for roughly 1% or more of a day's readings."""
    return find_frequent_segments(Dataset(spark, data_dir).readings())
