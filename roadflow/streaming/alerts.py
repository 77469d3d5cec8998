"""Streaming alerts for segments that become congested or stop reporting."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lead,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.times import (
    QUARTER_HOUR,
    ntz_to_micros,
    floor_to_multiple,
    to_micros,
)
from roadflow.functions.traffic import is_heavy, is_measured, is_medium
from roadflow.operators.dedup import get_first_per_measurement
from roadflow.operators.series import BLOCK, find_runs
from roadflow.operators.skew import PartialAggregate, with_running_total
from roadflow.rules import DEFAULT_RULES, Rules
from roadflow.schemas import ARRIVAL_ORDER, LINE_KEY, MEASUREMENT_KEY
from roadflow.session import cached, run_concurrently
from roadflow.sinks.tables import Table
from roadflow.sources.dataset import Dataset
from roadflow.sources.messages import (
    DEFAULT_READ_OPTIONS,
    StreamReadOptions,
    read_reading_stream,
)
from roadflow.streaming.replay import slice_readings_in_order, replay
from roadflow.streaming.runtime import (
    EVERY_MINUTE,
    CheckpointedState,
    MicroBatch,
    Trigger,
    start_query,
)

_ALERTS_SCHEMA = "segment_id bigint, last_update timestamp_ntz, alert string, speed int, publish_time timestamp"
# Per segment: the latest measurement time so far, and the speed that last set the alert state.
_ALERT_STATE_SCHEMA = "segment_id bigint, last_update timestamp_ntz, speed int"
_SILENCE_ALERTS_SCHEMA = "segment_id bigint, last_heard timestamp, alert_time timestamp"
# Intervals, in epoch microseconds, in which a segment reported with no gap over the silence threshold.
# Rows with a null segment only advance the stream's event time.
_ACTIVITY_STATE_SCHEMA = "segment_id bigint, first bigint, last bigint"


def _drop_out_of_order(measurements: DataFrame) -> DataFrame:
    """Keep only measurements that arrived before all newer measurements of the same segment."""
    arrival_order = struct(*ARRIVAL_ORDER)
    latest_first = -ntz_to_micros("last_update")
    with_min_arrival = with_running_total(
        measurements,
        "overtaken",
        "min",
        arrival_order,
        ["segment_id"],
        latest_first,
        to_micros(BLOCK),
    )
    return with_min_arrival.filter(
        col("overtaken").isNull() | (arrival_order < col("overtaken"))
    )


def _find_alert_intervals(measurements: DataFrame, rules: Rules) -> DataFrame:
    """Return alternating intervals of heavy and free-flowing traffic, each with its first reading."""
    heavy_or_free = _drop_out_of_order(measurements).filter(~is_medium(rules))
    first_reading_aggs = {
        name: PartialAggregate(
            min_by(name, "last_update"), lambda partial: min_by(partial, "run_start")
        )
        for name in ("speed", "publish_time")
    }
    return find_runs(
        heavy_or_free.withColumn("heavy", is_heavy(rules)),
        ["heavy"],
        measures=first_reading_aggs,
    )


def _find_alert_transitions(intervals: DataFrame) -> DataFrame:
    """Return an alert per interval starting in this batch, except free-flow ones with no alert to clear."""
    heavy = col("heavy")
    return intervals.filter(
        col("publish_time").isNotNull() & (heavy | ~col("is_first"))
    ).select(
        "segment_id",
        col("run_start").alias("last_update"),
        when(heavy, "raised").otherwise("cleared").alias("alert"),
        "speed",
        "publish_time",
    )


def _build_alert_state(measurements: DataFrame, intervals: DataFrame) -> DataFrame:
    latest_updates = measurements.groupBy("segment_id").agg(
        F.max("last_update").alias("last_update")
    )
    open_intervals = intervals.filter(col("next_start").isNull()).select(
        "segment_id", "speed"
    )
    return latest_updates.join(open_intervals, "segment_id", "left")


def start_congestion_alerts(
    spark: SparkSession,
    source: str,
    database: str,
    table: str,
    checkpoint: str,
    rules: Rules = DEFAULT_RULES,
    trigger: Trigger = EVERY_MINUTE,
    intake: StreamReadOptions = DEFAULT_READ_OPTIONS,
) -> StreamingQuery:
    """Raise an alert when a segment's traffic becomes heavy, and clear it only once traffic flows freely.

    A reading is ignored unless it was measured later than all of the segment's earlier arrivals. The saved
    state is unioned into each batch as readings with a null publish time, so it sorts first in arrival order.
    """
    measured = read_reading_stream(spark, source, intake).filter(is_measured())
    sink = Table(spark, database, table, _ALERTS_SCHEMA)
    state = CheckpointedState(spark, checkpoint, _ALERT_STATE_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        rows_with_state = batch.rows.unionByName(
            state.before(batch), allowMissingColumns=True
        )
        with (
            cached(get_first_per_measurement(rows_with_state)) as measurements,
            cached(_find_alert_intervals(measurements, rules)) as intervals,
        ):
            run_concurrently(
                spark,
                lambda: sink.append(_find_alert_transitions(intervals), batch.load_id),
                lambda: state.hand_on(
                    batch, _build_alert_state(measurements, intervals)
                ),
            )

    rows = measured.select(*MEASUREMENT_KEY, "speed", *ARRIVAL_ORDER)
    return start_query(rows, process_batch, checkpoint, trigger)


def start_silence_alerts(
    spark: SparkSession,
    source: str,
    database: str,
    table: str,
    checkpoint: str,
    longer_than: timedelta = QUARTER_HOUR,
    grace: timedelta = timedelta(0),
    trigger: Trigger = EVERY_MINUTE,
    intake: StreamReadOptions = DEFAULT_READ_OPTIONS,
) -> StreamingQuery:
    """Alert once when a segment has reported no measured speed for `longer_than`.

    The alert fires as soon as any row advances event time more than `grace` past that timeout. Out-of-order
    streams need a grace period. Spark's watermarks have only millisecond precision, so the job tracks event
    time in its own state. Rows are pre-aggregated into intervals, so a hot segment shuffles only a few rows.
    """
    publish_micros = unix_micros("publish_time")
    activity = read_reading_stream(spark, source, intake).select(
        when(is_measured(), col("segment_id")), publish_micros, publish_micros
    )
    sink = Table(spark, database, table, _SILENCE_ALERTS_SCHEMA)
    state = CheckpointedState(spark, checkpoint, _ACTIVITY_STATE_SCHEMA)
    timeout_at = col("last") + to_micros(longer_than)

    def has_timed_out(intervals: DataFrame) -> Column:
        max_event_time = intervals.agg(F.max("last")).first()[0]
        return (
            lit(False)
            if max_event_time is None
            else timeout_at < max_event_time - to_micros(grace)
        )

    def process_batch(batch: MicroBatch) -> None:
        previous_state = state.before(batch)
        merged = (
            batch.rows.filter(~has_timed_out(previous_state))
            .unionByName(previous_state)
            .groupBy(
                "segment_id",
                floor_to_multiple(col("first"), to_micros(longer_than)).alias("span"),
            )
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .withColumn(
                "next",
                lead("first").over(Window.partitionBy("segment_id").orderBy("span")),
            )
        )
        with cached(merged) as intervals:
            is_expired = has_timed_out(intervals)
            has_gap = coalesce(col("next") > timeout_at, lit(True))
            alerts = intervals.filter(
                is_expired & has_gap & col("segment_id").isNotNull()
            ).select(
                "segment_id",
                timestamp_micros("last").alias("last_heard"),
                timestamp_micros(timeout_at).alias("alert_time"),
            )
            run_concurrently(
                spark,
                lambda: sink.append(alerts, batch.load_id),
                lambda: state.hand_on(
                    batch, intervals.filter(~is_expired).select(*previous_state.columns)
                ),
            )

    return start_query(
        activity.toDF("segment_id", "first", "last"), process_batch, checkpoint, trigger
    )


def stream_congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay historical readings and return the congestion alerts raised and cleared."""
    sliced = slice_readings_in_order(Dataset(spark, data_dir), "last_update", *LINE_KEY)
    return replay(sliced, start_congestion_alerts, "congestion_alerts")


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay historical readings and return the silence alerts."""
    return replay(
        slice_readings_in_order(Dataset(spark, data_dir)),
        start_silence_alerts,
        "silences",
    )
