"""Hourly loading of the readings table, and a report on the effects of table maintenance."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, unix_micros

from roadflow import schemas
from roadflow.folders import save, create_scratch_folder
from roadflow.functions.times import HOUR, to_micros, utc_date, floor_div
from roadflow.sinks.catalog import create_scratch_database
from roadflow.sinks.tables import Table
from roadflow.sinks.upkeep import get_partition_file_stats, keep_up
from roadflow.sources.dataset import QUERY_CLOCK, Dataset


def store_readings(readings: DataFrame, database: str, table: str) -> None:
    """Append unmodified readings to a table partitioned by `publish_date`, with separate files per hour."""
    schema = f"{schemas.READINGS_SCHEMA}, publish_date date"
    target = Table(readings.sparkSession, database, table, schema, by=["publish_date"])
    hour = floor_div(unix_micros("publish_time"), to_micros(HOUR))
    rebalanced = (
        readings.withColumn("hour", hour).hint("rebalance", "hour").drop("hour")
    )
    target.append(
        rebalanced.withColumn("publish_date", utc_date("publish_time")), apart=hour
    )


def table_upkeep(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = QUERY_CLOCK,
    retention: timedelta = timedelta(days=10),
) -> DataFrame:
    """Return row and file counts per date partition before and after maintenance of a table loaded hourly."""
    database = create_scratch_database(spark, "table_upkeep")
    store_readings(Dataset(spark, data_dir).readings(), database, "readings")
    target = Table(spark, database, "readings")

    def get_partition_counts(suffix: str) -> DataFrame:
        return (
            get_partition_file_stats(target)
            .drop("fullest")
            .toDF("publish_date", f"rows_{suffix}", f"files_{suffix}")
        )

    counts_before = save(
        get_partition_counts("before"), create_scratch_folder(spark, "upkeep")
    )
    outcomes = keep_up(spark, database, "readings", clock, retention)
    reading_stats = (
        target.read()
        .groupBy("publish_date")
        .agg(
            count_distinct("segment_id").alias("segments"),
            F.sum("speed").alias("speed_sum"),
        )
    )
    return (
        spark.createDataFrame(
            list(outcomes.items()), "publish_date date, outcome string"
        )
        .join(counts_before, "publish_date")
        .join(
            get_partition_counts("after").join(reading_stats, "publish_date"),
            "publish_date",
            "left",
        )
        .fillna(0)
    )
