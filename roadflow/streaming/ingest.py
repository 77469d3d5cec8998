"""Streaming ingestion into the traffic table from a topic or a landing folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.times import utc_date
from roadflow.operators.parsing import extract_readings
from roadflow.operators.screening import filter_valid_readings
from roadflow.plans.ingest.traffic import (
    enrich_readings,
    parse_and_validate_messages,
    create_traffic_sink,
)
from roadflow.rules import DEFAULT_RULES, Rules
from roadflow.schemas import MEASUREMENT_KEY
from roadflow.sinks.screened import OnInvalid
from roadflow.sinks.catalog import default_table_name
from roadflow.sources.dataset import QUERY_CLOCK, Dataset
from roadflow.sources.files import read_file_stream, snapshots_to_messages
from roadflow.sources.messages import (
    DEFAULT_READ_OPTIONS,
    StreamReadOptions,
    read_delivered_stream,
    read_message_stream,
)
from roadflow.streaming.replay import (
    as_snapshot_files,
    slice_messages_by_arrival_date,
    slice_messages_in_order,
    replay,
    slice_in_order,
)
from roadflow.streaming.runtime import (
    EVERY_MINUTE,
    Trigger,
    start_append_query,
    start_query,
)
from roadflow.streaming.windows import dedup_stream, with_expiring_window


def start_traffic_stream(
    messages: DataFrame,
    database: str,
    table: str,
    checkpoint: str,
    clock: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    trigger: Trigger = EVERY_MINUTE,
    on_invalid: OnInvalid = "quarantine",
) -> StreamingQuery:
    """Load a stream of messages into the traffic table and its quarantine table.

    If `clock` is not set, each micro-batch uses the time at which it was first planned. With
    `on_invalid="fail"`, a missing ID or speed fails the stream before that batch is written.
    """
    validated = parse_and_validate_messages(
        with_expiring_window(messages, rules.window, rules.lateness), clock, rules
    )
    enriched = enrich_readings(dedup_stream(validated).drop("window"), clock, rules)
    sink = create_traffic_sink(messages.sparkSession, database, table, on_invalid)
    return start_query(
        enriched,
        lambda batch: sink.write(batch.rows, batch.load_id),
        checkpoint,
        trigger,
    )


def start_stream_ingest(
    spark: SparkSession,
    source: str,
    database: str,
    table: str | None,
    checkpoint: str,
    clock: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    trigger: Trigger = EVERY_MINUTE,
    intake: StreamReadOptions = DEFAULT_READ_OPTIONS,
    on_invalid: OnInvalid = "quarantine",
    job_name: str = "traffic-ingest",
) -> StreamingQuery:
    """Ingest snapshot messages into the traffic table as they arrive.

    If `table` is not set, the table name is derived from `job_name`.
    """
    messages = read_message_stream(spark, source, intake)
    table = table or default_table_name(job_name)
    return start_traffic_stream(
        messages, database, table, checkpoint, clock, rules, trigger, on_invalid
    )


def start_folder_ingest(
    spark: SparkSession,
    folder: str,
    database: str,
    table: str,
    checkpoint: str,
    clock: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    trigger: Trigger = EVERY_MINUTE,
    intake: StreamReadOptions = DEFAULT_READ_OPTIONS,
    on_invalid: OnInvalid = "quarantine",
) -> StreamingQuery:
    """Watch a landing folder and ingest each new snapshot file as a message published at its landing time."""
    messages = snapshots_to_messages(read_file_stream(spark, folder, intake))
    return start_traffic_stream(
        messages, database, table, checkpoint, clock, rules, trigger, on_invalid
    )


def start_acceptance_log(
    spark: SparkSession,
    source: str,
    database: str,
    table: str,
    checkpoint: str,
    clock: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    trigger: Trigger = EVERY_MINUTE,
    intake: StreamReadOptions = DEFAULT_READ_OPTIONS,
) -> StreamingQuery:
    """Log the measurements accepted under the window and allowed lateness in `rules`, with arrival dates.

    The source has one row per message delivery, including redeliveries, each with its `arrival_time`.
    """
    deliveries = with_expiring_window(
        read_delivered_stream(spark, source, intake), rules.window, rules.lateness
    )
    keys = filter_valid_readings(extract_readings(deliveries), clock, rules).select(
        "window", *MEASUREMENT_KEY, utc_date("arrival_time").alias("arrival_date")
    )
    accepted = dedup_stream(keys).select(
        col("window.start").alias("window_start"), *MEASUREMENT_KEY, "arrival_date"
    )
    return start_append_query(accepted, database, table, checkpoint, trigger)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored topic in publish order and return the traffic table."""
    sliced = slice_messages_in_order(Dataset(spark, data_dir))
    return replay(sliced, start_stream_ingest, "traffic", clock=QUERY_CLOCK)


def snapshot_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored snapshot files through a watched folder and return the traffic table."""
    sliced = slice_in_order(
        Dataset(spark, data_dir), "snapshot_files", ["modified_time"]
    )
    return replay(
        sliced,
        start_folder_ingest,
        "traffic",
        stage=as_snapshot_files,
        clock=QUERY_CLOCK,
    )


def stream_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each day's deliveries, including late ones, as one batch and return the accepted measurements."""
    sliced = slice_messages_by_arrival_date(Dataset(spark, data_dir))
    return replay(sliced, start_acceptance_log, "accepted", clock=QUERY_CLOCK)
