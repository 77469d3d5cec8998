"""Helpers for starting streaming queries with exactly-once micro-batch writes."""

from collections.abc import Callable
from datetime import timedelta
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadflow.folders import Folder, ManagedFolder
from roadflow.functions.times import format_duration
from roadflow.session import create_empty_df, temporary_settings, get_missing_settings
from roadflow.sinks.tables import Table

# The micro-batch interval, or "available-now" to process all available data and then stop.
Trigger = timedelta | Literal["available-now"]
AVAILABLE_NOW = "available-now"
EVERY_MINUTE = timedelta(minutes=1)

# Unless the session overrides these, state is stored off-heap in RocksDB, uses changelog checkpointing,
# and is evicted by the next batch that has data.
_STATE_STORE_CONF = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default Spark filters late rows using the previous batch's watermark, to support chained
# aggregations. No job here uses those, and a single watermark makes the allowed lateness exact.
_SINGLE_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


class MicroBatch(NamedTuple):
    """A micro-batch whose `load_id` is stable across retries and unique across streams."""

    rows: DataFrame
    number: int
    load_id: str


def start_query(
    stream: DataFrame,
    batch_handler: Callable[[MicroBatch], None],
    checkpoint: str,
    trigger: Trigger = EVERY_MINUTE,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `batch_handler`, which must write it under its `load_id`."""
    if not checkpoint:
        raise ValueError("a checkpoint folder is required")
    spark = stream.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_handler(MicroBatch(batch_df, batch_id, f"{query_id}@{batch_id}"))

    writer = stream.writeStream.outputMode(mode).foreachBatch(write_batch)
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=format_duration(trigger))
    with temporary_settings(
        spark, get_missing_settings(spark, _STATE_STORE_CONF) | _SINGLE_WATERMARK_CONF
    ):
        return writer.start(checkpointLocation=str(checkpoint))


def start_append_query(
    stream: DataFrame, database: str, table: str, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    """Append a stream to a table, creating the table if it does not exist."""
    sink = Table(stream.sparkSession, database, table, stream.schema)

    def append_batch(batch: MicroBatch) -> None:
        sink.append(batch.rows, batch.load_id)

    return start_query(stream, append_batch, checkpoint, trigger)


class CheckpointedState:
    """A state table persisted between micro-batches in the stream's checkpoint directory.

    Spark's built-in keyed state sends all rows for a key to one task. Jobs that may have hot keys
    store their state here instead and update it with regular DataFrame operations that use partial
    aggregation. A retried batch starts from the same state as the original attempt.
    """

    def __init__(self, spark: SparkSession, checkpoint: str, schema: str) -> None:
        self._spark = spark
        self._checkpoint = Folder(spark, checkpoint)
        self._folder = self._checkpoint / "carried"
        self._schema = schema
        self._own: dict[int, ManagedFolder] = {}

    def _after(self, batch_id: int) -> DataFrame:
        attempts = self._folder.finished(prefix=f"{batch_id}_")
        if not attempts:
            raise FileNotFoundError(
                f"{self._folder.path} lacks the state after batch {batch_id}"
            )
        return self._spark.read.schema(self._schema).parquet(attempts[-1].path)

    def before(self, batch: MicroBatch) -> DataFrame:
        """Return the state saved by the previous batch, or an empty DataFrame for the first batch."""
        return (
            self._after(batch.number - 1)
            if batch.number
            else create_empty_df(self._spark, self._schema)
        )

    def remainder(self) -> MicroBatch | None:
        """Return a stopped stream's remaining state as a final micro-batch, or None if no batch has run."""
        last_planned_id, last_committed_id = (
            max(
                (
                    int(name)
                    for name in (self._checkpoint / log).names()
                    if name.isdigit()
                ),
                default=None,
            )
            for log in ("offsets", "commits")
        )
        if last_planned_id != last_committed_id:
            raise RuntimeError(
                f"the stream of {self._checkpoint.path} stopped within a batch; run it again"
            )
        if last_committed_id is None:
            return None
        query_id = (self._checkpoint / "metadata").read_json()["id"]
        return MicroBatch(
            self._after(last_committed_id),
            last_committed_id,
            f"{query_id}_end@{last_committed_id}",
        )

    def hand_on(self, batch: MicroBatch, state_df: DataFrame) -> None:
        """Save the state after a batch, and delete this run's older snapshot that retries no longer need."""
        with self._folder.writing(f"{batch.number}_") as snapshot_dir:
            state_df.write.mode("append").parquet(snapshot_dir.path)
        self._own[batch.number] = snapshot_dir
        if expired_dir := self._own.pop(batch.number - 2, None):
            expired_dir.remove()
