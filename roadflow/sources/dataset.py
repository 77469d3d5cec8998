"""Readers for the six input tables of the named queries, each stored as `<name>.parquet` in a data folder."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadflow import schemas
from roadflow.sources.messages import repartition_small_scan

# Fixed reference time for the named queries, so their results do not depend on the run date.
QUERY_CLOCK = datetime(2024, 3, 18)

TABLE_SCHEMAS = {
    "feed_messages": schemas.MESSAGES_SCHEMA,
    "message_deliveries": schemas.DELIVERIES_SCHEMA,
    "snapshot_files": schemas.SNAPSHOT_FILES_SCHEMA,
    "archive_lines": schemas.ARCHIVE_LINES_SCHEMA,
    "segment_readings": schemas.READINGS_SCHEMA,
    "road_segments": schemas.REGISTER_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables in a data folder, using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def messages(self) -> DataFrame:
        """Read the stored topic messages. Rows with the same `message_id` are duplicates."""
        return repartition_small_scan(self.read("feed_messages"))

    def deliveries(self) -> DataFrame:
        """Read the subscriber's log of message arrival times."""
        return self.read("message_deliveries")

    def snapshot_files(self) -> DataFrame:
        """Read the landing folder's snapshot files, one row per file."""
        return self.read("snapshot_files")

    def archive(self) -> DataFrame:
        """Read the text archive lines, which have no publish times."""
        return repartition_small_scan(self.read("archive_lines"))

    def readings(self) -> DataFrame:
        """Read the typed historical readings. Rows with the same `message_id` and `line_no` are duplicates."""
        return self.read("segment_readings")

    def register(self) -> DataFrame:
        """Read the segment register: one row per known segment, with its latest attributes and speed."""
        return self.read("road_segments")
