"""Cut over a traffic table created and populated by another loader, without gaps or duplicates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from roadflow.folders import Folder
from roadflow.functions.times import floor_timestamp, timestamp_literal
from roadflow.operators.parsing import extract_readings
from roadflow.operators.screening import REASON, filter_valid_readings
from roadflow.plans.ingest.traffic import (
    enrich_readings,
    parse_and_validate_messages,
    create_traffic_sink,
)
from roadflow.rules import DEFAULT_RULES, Rules
from roadflow.schemas import MEASUREMENT_KEY
from roadflow.sinks.screened import OnInvalid
from roadflow.sources.messages import (
    DEFAULT_READ_OPTIONS,
    StreamReadOptions,
    read_message_stream,
    read_messages,
)
from roadflow.streaming.runtime import EVERY_MINUTE, Trigger, start_query
from roadflow.streaming.windows import dedup_stream, with_expiring_window


def _load_pre_cutover_state(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    handover: datetime,
    rules: Rules,
    intake: StreamReadOptions,
) -> DataFrame:
    """Return the deduplication keys already loaded in the cutover window, as a `written` struct column.

    They are computed on the first start and saved in the checkpoint, as the topic may not retain the messages.
    """
    state_dir = Folder(spark, checkpoint) / "handover"
    if not state_dir.finished():
        publish_time = col("publish_time")
        window_start = floor_timestamp(timestamp_literal(handover), rules.window)
        messages = read_messages(spark, source, intake.source_options)
        pre_cutover_df = messages.filter(
            (publish_time >= window_start)
            & (publish_time < timestamp_literal(handover))
        )
        dedup_key = struct(window_start.alias("start"), *MEASUREMENT_KEY).alias(
            "written"
        )
        keys_df = (
            filter_valid_readings(extract_readings(pre_cutover_df), handover, rules)
            .select(dedup_key)
            .distinct()
        )
        with state_dir.writing() as folder:
            keys_df.write.mode("append").parquet(folder.path)
    return spark.read.parquet(state_dir.finished()[0].path)


def start_takeover(
    spark: SparkSession,
    source: str,
    database: str,
    table: str,
    checkpoint: str,
    handover: datetime,
    clock: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    trigger: Trigger = EVERY_MINUTE,
    intake: StreamReadOptions = DEFAULT_READ_OPTIONS,
    on_invalid: OnInvalid = "quarantine",
) -> StreamingQuery:
    """Append messages published at or after `handover` (UTC) to a table that contains the earlier ones.

    Assumes the previous loader used `handover` as its reference time. Readings it wrote in the cutover window
    are not written again. The backlog is processed in batches of `intake.batch_limit`. To avoid reading a long
    topic from the beginning, set the `startingTimestamp` source option to a time before that window.
    """
    messages = read_message_stream(spark, source, intake).filter(
        col("publish_time") >= timestamp_literal(handover)
    )
    sink = create_traffic_sink(spark, database, table, on_invalid)
    written_keys_df = _load_pre_cutover_state(
        spark, source, checkpoint, handover, rules, intake
    )
    deduped_df = dedup_stream(
        parse_and_validate_messages(
            with_expiring_window(messages, rules.window, rules.lateness), clock, rules
        )
    )
    is_duplicate = (struct("window.start", *MEASUREMENT_KEY) == col("written")) & col(
        REASON
    ).isNull()
    enriched_df = enrich_readings(
        deduped_df.join(written_keys_df, is_duplicate, "left_anti").drop("window"),
        clock,
        rules,
    )
    return start_query(
        enriched_df,
        lambda batch: sink.write(batch.rows, batch.load_id),
        checkpoint,
        trigger,
    )
