"""Replay stored rows through a streaming job, to backfill its tables or test it on historical traffic.

The rows are staged in numbered *slices*. Slices are moved into the job's source directory one at a time,
and each becomes one micro-batch, so the job evicts state incrementally, as it would in production.
"""

import math
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    octet_length,
    spark_partition_id,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from roadflow.folders import Folder, create_scratch_folder
from roadflow.functions.times import DAY, to_micros, floor_div
from roadflow.operators.dedup import dedup_messages
from roadflow.schemas import ARRIVAL_ORDER
from roadflow.session import temporary_settings, get_missing_settings
from roadflow.sinks.catalog import read_table, create_scratch_database
from roadflow.sources.dataset import Dataset
from roadflow.sources.files import restore_files
from roadflow.sources.messages import StreamReadOptions

_SLICE_COLUMN = "slice"
_READINGS_PER_CORE = 300_000
_MAX_FILES_PER_SLICE = 128
_ROW_GROUP_BYTES = 4 << 20

# Tracking the row count costs the state store an extra lookup on every write or delete. The count
# only appears in progress reports, which a replay does not expose.
_NO_STATE_ROW_TRACKING_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}

# The raw feed text column of each table that has one, and the size of a typical line.
_TEXT_COLUMNS = {"feed_messages": "payload", "snapshot_files": "file_text"}
_BYTES_PER_LINE = 160


def _default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def count_readings(dataset: Dataset, table: str) -> int:
    """Return the number of readings in a table, estimated from byte size for raw feed text."""
    df = dataset.read(table)
    if table not in _TEXT_COLUMNS:
        return df.count()
    return (
        df.agg(F.sum(octet_length(_TEXT_COLUMNS[table]))).first()[0] or 0
    ) // _BYTES_PER_LINE


def slice_rows(df: DataFrame, readings: int, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows into at least two slices, using the `readings` count to bound the load per core."""
    cores = _default_parallelism(df.sparkSession)
    num_slices = max(2, math.ceil(readings / (cores * _READINGS_PER_CORE)))
    files_per_slice = min(cores, _MAX_FILES_PER_SLICE)
    partitioned_df = df.repartitionByRange(num_slices * files_per_slice, *order_by)
    return partitioned_df.withColumn(
        _SLICE_COLUMN, floor_div(spark_partition_id(), files_per_slice)
    )


def slice_in_order(
    dataset: Dataset, table: str, order_by: Sequence[str], *columns: str
) -> DataFrame:
    """Split a stored table into ordered slices, optionally selecting only `columns`."""
    # The row index within the file breaks ties, so even many identical rows are split across partitions.
    df = dataset.read(table).select(
        *(columns or ["*"]), col("_metadata.row_index").alias("_place")
    )
    return slice_rows(df, count_readings(dataset, table), [*order_by, "_place"]).drop(
        "_place"
    )


def slice_messages_in_order(dataset: Dataset) -> DataFrame:
    """Slice the stored messages in publish order, so the replay has no late data."""
    return slice_in_order(dataset, "feed_messages", ["publish_time", "message_id"])


def slice_readings_in_order(dataset: Dataset, *columns: str) -> DataFrame:
    """Slice historical readings in arrival order, selecting publish time, segment ID, speed and `columns`."""
    columns = ("publish_time", "segment_id", "speed", *columns)
    order_by = [name for name in ARRIVAL_ORDER if name in columns]
    return slice_in_order(dataset, "segment_readings", order_by, *columns)


def slice_messages_by_arrival_date(dataset: Dataset) -> DataFrame:
    """Split the stored messages into one slice per UTC arrival date in the delivery log.

    A message appears exactly once for each date on which it was delivered.
    """
    cores = _default_parallelism(dataset.spark)
    arrival_day = floor_div(unix_micros("arrival_time"), to_micros(DAY)).alias(
        _SLICE_COLUMN
    )
    first_arrival = F.min("arrival_time").alias("arrival_time")
    deliveries = (
        dataset.deliveries().groupBy("message_id", arrival_day).agg(first_arrival)
    )
    delivered_df = dedup_messages(dataset.read("feed_messages")).join(
        deliveries, "message_id"
    )
    return delivered_df.repartition(cores, "message_id")


def as_parquet(sliced: DataFrame, folder: Folder) -> None:
    """Stage slices as Parquet, with small row groups so all cores can read a slice regardless of file size."""
    sliced.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
        _SLICE_COLUMN
    ).parquet(folder.path)


def as_snapshot_files(sliced: DataFrame, folder: Folder) -> None:
    """Stage each row as its original snapshot file."""
    restore_files(sliced, folder, concat_ws("=", lit(_SLICE_COLUMN), _SLICE_COLUMN))


class Replay:
    """A single run of a streaming job with its own scratch database, source directory and checkpoint."""

    def __init__(self, spark: SparkSession, table: str) -> None:
        self._spark = spark
        self._work = create_scratch_folder(spark, "replay")
        self.database = create_scratch_database(spark, table)
        self.table = table
        self.inbox, self.checkpoint = (self._work / "inbox").make().path, (
            self._work / "checkpoint"
        ).path

    def feed(
        self,
        sliced: DataFrame,
        start_job: Callable[..., StreamingQuery],
        stage: Callable[[DataFrame, Folder], None] = as_parquet,
        **job_kwargs: object,
    ) -> None:
        """Run a `start_*` job over the slices, using the same state store and checkpointing as a live run."""
        spark = self._spark
        staging_dir = self._work / "staged"
        stage(sliced, staging_dir)
        slice_names = [
            name for name in staging_dir.names() if name.startswith(f"{_SLICE_COLUMN}=")
        ]
        slice_names.sort(key=lambda name: int(name.partition("=")[2]))
        # Slices are already sized for the core count, so the batch limit must not split them further.
        job_kwargs |= {
            "trigger": timedelta(0),
            "intake": StreamReadOptions(batch_limit=None),
        }
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(_default_parallelism(spark))
        }
        with temporary_settings(
            spark,
            get_missing_settings(spark, shuffle_conf | _NO_STATE_ROW_TRACKING_CONF),
        ):
            query = start_job(
                spark,
                self.inbox,
                self.database,
                self.table,
                self.checkpoint,
                **job_kwargs,
            )
            try:
                for name in slice_names:
                    (staging_dir / name).move_to(self._work / "inbox" / name)
                    query.processAllAvailable()
            finally:
                query.stop()

    def result(self, table: str | None = None) -> DataFrame:
        """Delete the working directory and return `table`, which defaults to the job's main output table."""
        self._work.remove()
        return read_table(self._spark, self.database, table or self.table)


def replay(
    sliced: DataFrame,
    start_job: Callable[..., StreamingQuery],
    table: str,
    **kwargs: object,
) -> DataFrame:
    """Replay the slices through a job and return its output table. `kwargs` are passed to `Replay.feed`."""
    run = Replay(sliced.sparkSession, table)
    run.feed(sliced, start_job, **kwargs)
    return run.result()
