"""Batch and streaming readers for snapshot messages and typed readings.

A source is a Parquet file, a folder of Parquet files (read recursively), or a glob. Batch jobs can also
read another job's table as `table://database.name`. Messages can be read from a Kafka topic, given as
`kafka://host:port/topic`, if Spark's Kafka connector is on the classpath.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, format_string, make_valid_utf8
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from roadflow import schemas
from roadflow.folders import Folder
from roadflow.session import estimate_size_bytes

Reader = DataFrameReader | DataStreamReader

_SMALL_SPLIT_BYTES = 2 << 20

# By default, Spark skips files a week older than the newest file, as well as a topic's backlog.
_READ_FROM_EARLIEST_OPTIONS = {"maxFileAge": "365000d", "startingOffsets": "earliest"}


@dataclass(frozen=True)
class StreamReadOptions:
    """Options for reading a streaming source.

    Attributes:
        batch_limit: Maximum number of files or Kafka messages per micro-batch; None for no limit. The
            rest are deferred to later batches, oldest first, and are never skipped.
        source_options: Additional Spark reader options, such as credentials or `startingOffsets`.
    """

    batch_limit: int | None = 10_000
    source_options: Mapping[str, str] | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        limit_keys = (
            ("maxFilesPerTrigger", "maxOffsetsPerTrigger") if self.batch_limit else ()
        )
        options = (
            _READ_FROM_EARLIEST_OPTIONS
            | dict.fromkeys(limit_keys, self.batch_limit)
            | dict(self.source_options or {})
        )
        return spark.readStream.options(**options)


DEFAULT_READ_OPTIONS = StreamReadOptions()


def require_source(spark: SparkSession, source: str | None) -> str:
    """Validate that the source is set and exists, so a job fails before it creates any output."""
    if not source:
        raise ValueError("a source is required")
    if not Folder(spark, source).exists():
        raise FileNotFoundError(f"source does not exist: {source}")
    return str(source)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition an input across all cores if it is too small for Spark to split.

    Parsing is expensive enough to justify the shuffle. Larger inputs are returned without shuffling.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if estimate_size_bytes(df) < parallelism * _SMALL_SPLIT_BYTES
        else df
    )


def kafka_reader_options(source: str) -> dict[str, str]:
    """Parse `kafka://host:port/topic` into Kafka reader options."""
    url = urlsplit(source)
    topic = url.path.strip("/")
    if not url.netloc or not topic:
        raise ValueError(f"expected kafka://host:port/topic, got {source}")
    return {"kafka.bootstrap.servers": url.netloc, "subscribe": topic}


def messages_from_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages whose IDs sort by offset within each partition."""
    return records.select(
        format_string("%s-%05d-%019d", "topic", "partition", "offset").alias(
            "message_id"
        ),
        col("timestamp").alias("publish_time"),
        make_valid_utf8(col("value").cast("string")).alias("payload"),
    )


def _read_parquet(
    spark: SparkSession, reader: Reader, source: str, schema: str
) -> DataFrame:
    if str(source).startswith("table://"):
        if isinstance(reader, DataStreamReader):
            raise ValueError("a stream reads a folder or a topic, not a table")
        table_name = source.removeprefix("table://")
        spark.catalog.refreshTable(table_name)
        return spark.table(table_name).select(*StructType.fromDDL(schema).names)
    return reader.schema(schema).parquet(
        require_source(spark, source), recursiveFileLookup=True
    )


def _read_messages(spark: SparkSession, reader: Reader, source: str) -> DataFrame:
    if str(source).startswith("kafka://"):
        return messages_from_records(
            reader.load(format="kafka", **kafka_reader_options(source))
        )
    return _read_parquet(spark, reader, source, schemas.MESSAGES_SCHEMA)


def read_messages(
    spark: SparkSession, source: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read messages (`message_id`, `publish_time`, `payload`) from a source as a batch."""
    return repartition_small_scan(
        _read_messages(spark, spark.read.options(**(options or {})), source)
    )


def read_message_stream(
    spark: SparkSession,
    source: str,
    read_options: StreamReadOptions = DEFAULT_READ_OPTIONS,
) -> DataFrame:
    """Read messages from a source as an unbounded stream."""
    return _read_messages(spark, read_options.reader(spark), source)


def read_delivered_stream(
    spark: SparkSession,
    source: str,
    read_options: StreamReadOptions = DEFAULT_READ_OPTIONS,
) -> DataFrame:
    """Read a stream of messages that include each delivery's `arrival_time`."""
    return _read_parquet(
        spark, read_options.reader(spark), source, schemas.DELIVERED_MESSAGES_SCHEMA
    )


def read_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Read a delivery log with the `message_id` and `arrival_time` of each delivery."""
    return _read_parquet(spark, spark.read, source, schemas.DELIVERIES_SCHEMA)


def read_register(spark: SparkSession, source: str) -> DataFrame:
    """Read a segment register with one row per segment."""
    return _read_parquet(spark, spark.read, source, schemas.REGISTER_SCHEMA)


def read_readings(spark: SparkSession, source: str) -> DataFrame:
    """Read typed readings from a source as a batch."""
    return _read_parquet(spark, spark.read, source, schemas.READINGS_SCHEMA)


def read_reading_stream(
    spark: SparkSession,
    source: str,
    read_options: StreamReadOptions = DEFAULT_READ_OPTIONS,
) -> DataFrame:
    """Read typed readings from a source as an unbounded stream."""
    return _read_parquet(
        spark, read_options.reader(spark), source, schemas.READINGS_SCHEMA
    )
