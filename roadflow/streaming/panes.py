"""Windowed output in panes: an on-time pane when a window ends, then a late pane per pull with late rows.

A *pull* is the set of deliveries sharing an arrival time. Its watermark is the maximum publish time of
earlier pulls. Panes are deduplicated independently, so a duplicate in a late pane is written again.

A micro-batch may contain many pulls or part of one, so Spark's built-in watermark, which advances between
batches, cannot be used. Deliveries that cannot be emitted yet are buffered in state: on-time ones for an
open window, and the latest pull, which may continue in the next batch. These include the delivery with the
maximum publish time so far, so the state also preserves the watermark.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from roadflow import schemas
from roadflow.functions.times import HOUR, floor_timestamp, to_micros, shift_timestamp
from roadflow.operators.dedup import dedup_by_key, dedup_messages, rejected_line_key
from roadflow.operators.fields import Field, FieldMode, project_fields, table_schema
from roadflow.operators.screening import accepted
from roadflow.operators.skew import join_lookup_table, with_running_total
from roadflow.plans.ingest.traffic import (
    enrich_readings,
    parse_and_validate_messages,
    traffic_fields,
    create_traffic_sink,
)
from roadflow.rules import DEFAULT_RULES, Rules
from roadflow.schemas import ARRIVAL_ORDER, MEASUREMENT_KEY
from roadflow.session import cached, run_concurrently
from roadflow.sinks.screened import OnInvalid
from roadflow.sinks.tables import Table
from roadflow.sources.dataset import QUERY_CLOCK, Dataset
from roadflow.sources.messages import (
    DEFAULT_READ_OPTIONS,
    StreamReadOptions,
    read_delivered_stream,
)
from roadflow.streaming.replay import Replay, count_readings, slice_rows
from roadflow.streaming.runtime import (
    EVERY_MINUTE,
    CheckpointedState,
    MicroBatch,
    Trigger,
    start_query,
)


def pane_log_table_name(table: str) -> str:
    return f"{table}_panes"


def _compute_watermarks(deliveries: DataFrame) -> DataFrame:
    """Compute the `watermark` of each pull (null for the first pull)."""
    pulls = deliveries.groupBy("arrival_time").agg(
        F.max("publish_time").alias("newest")
    )
    arrival_micros = unix_micros("arrival_time")
    watermarks = with_running_total(
        pulls, "watermark", "max", col("newest"), [], arrival_micros, to_micros(HOUR)
    )
    return watermarks.drop("newest")


class _PaneWriter:
    """Writes a job's panes to its output tables and buffers pending deliveries in checkpointed state."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        table: str,
        checkpoint: str,
        clock: datetime | None,
        rules: Rules,
        on_invalid: OnInvalid,
    ) -> None:
        self._spark = spark
        self._clock = clock
        self._rules = rules
        self._traffic = create_traffic_sink(spark, database, table, on_invalid)
        pane_fields = [
            Field("window_start", "timestamp"),
            Field("late_arrival", "timestamp", mode=FieldMode.NULLABLE),
        ]
        self._log_fields = [*pane_fields, *traffic_fields()]
        self._log = Table(
            spark, database, pane_log_table_name(table), table_schema(self._log_fields)
        )
        self._carried = CheckpointedState(
            spark, checkpoint, schemas.DELIVERED_MESSAGES_SCHEMA
        )

    def _write(self, deliveries: DataFrame, load_id: str) -> None:
        pane_key = ["window_start", "late_arrival"]
        validated = parse_and_validate_messages(deliveries, self._clock, self._rules)
        deduped = dedup_by_key(
            validated,
            [*pane_key, *MEASUREMENT_KEY, rejected_line_key(validated)],
            ARRIVAL_ORDER,
        )
        with cached(enrich_readings(deduped, self._clock, self._rules)) as enriched:
            self._traffic.write(enriched, load_id)
            self._log.append(
                project_fields(accepted(enriched), self._log_fields), load_id
            )

    def _fire(self, batch: MicroBatch, deliveries: DataFrame, is_end: bool) -> None:
        with cached(_compute_watermarks(deliveries)) as watermarks:
            max_times = watermarks.agg(
                F.max(unix_micros("arrival_time")), F.max(unix_micros("watermark"))
            )
            max_arrival, max_watermark = (
                timestamp_micros(lit(micros).cast("bigint"))
                for micros in max_times.first()
            )
            window_start = floor_timestamp("publish_time", self._rules.window)
            window_end = shift_timestamp(window_start, self._rules.window)
            is_late = coalesce(col("watermark") >= window_end, lit(False))
            is_expired = is_late & (
                col("watermark") >= shift_timestamp(window_end, self._rules.lateness)
            )
            unexpired = join_lookup_table(
                deliveries, watermarks, ["arrival_time"], ["message_id"]
            ).filter(~is_expired)
            is_ready = coalesce(
                (col("arrival_time") < max_arrival) & (max_watermark >= window_end),
                lit(False),
            )

            pane_cols = {
                "window_start": window_start,
                "late_arrival": when(is_late, col("arrival_time")),
            }
            ready, pending = unexpired.filter(is_ready | lit(is_end)).withColumns(
                pane_cols
            ), unexpired.filter(~is_ready)
            pending = pending.select(*deliveries.columns)
            if is_end:
                # Clear the payloads so these deliveries preserve the watermark but are not emitted again.
                self._write(ready, batch.load_id)
                self._carried.hand_on(batch, pending.withColumn("payload", lit("")))
            else:
                run_concurrently(
                    self._spark,
                    lambda: self._write(ready, batch.load_id),
                    lambda: self._carried.hand_on(batch, pending),
                )

    def advance(self, batch: MicroBatch) -> None:
        self._fire(
            batch, batch.rows.unionByName(self._carried.before(batch)), is_end=False
        )

    def finish(self) -> None:
        if final_batch := self._carried.remainder():
            self._fire(final_batch, final_batch.rows, is_end=True)


def start_live_panes(
    spark: SparkSession,
    source: str,
    database: str,
    table: str,
    checkpoint: str,
    clock: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    trigger: Trigger = EVERY_MINUTE,
    intake: StreamReadOptions = DEFAULT_READ_OPTIONS,
    on_invalid: OnInvalid = "quarantine",
) -> StreamingQuery:
    """Append a window's traffic rows when the watermark reaches its end, then append late rows per pull.

    The source must provide delivered messages ordered by `arrival_time`. The same rows are written to
    `<table>_panes` with their `window_start` and, for late rows, their `late_arrival`.
    """
    deliveries = read_delivered_stream(spark, source, intake)
    writer = _PaneWriter(spark, database, table, checkpoint, clock, rules, on_invalid)
    return start_query(deliveries, writer.advance, checkpoint, trigger)


def finish_live_panes(
    spark: SparkSession,
    database: str,
    table: str,
    checkpoint: str,
    clock: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    on_invalid: OnInvalid = "quarantine",
) -> None:
    """Flush the panes that are still open after a bounded stream has ended. This is idempotent."""
    _PaneWriter(spark, database, table, checkpoint, clock, rules, on_invalid).finish()


def stream_live_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored topic by arrival time, falling back to publish time, and return the emitted panes."""
    dataset = Dataset(spark, data_dir)
    deliveries = (
        dedup_messages(dataset.read("feed_messages"))
        .join(dataset.deliveries().distinct(), "message_id", "left")
        .withColumn("arrival_time", coalesce("arrival_time", "publish_time"))
    )
    sliced = slice_rows(
        deliveries,
        count_readings(dataset, "feed_messages"),
        ["arrival_time", "message_id"],
    )
    replay = Replay(spark, "traffic")
    replay.feed(sliced, start_live_panes, clock=QUERY_CLOCK)
    finish_live_panes(
        spark, replay.database, replay.table, replay.checkpoint, QUERY_CLOCK
    )
    return replay.result(pane_log_table_name(replay.table))
