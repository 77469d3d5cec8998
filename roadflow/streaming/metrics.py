"""Streaming metrics aggregated over publish-time windows.

The queries run in update mode, so a window appears in its table when its first row arrives and is updated
until it expires, `rules.lateness` after its end. Its state is then evicted. The tables are partitioned by
`epoch_hour`, the window start in hours since the Unix epoch, and a batch rewrites only affected partitions.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.times import HOUR, format_duration, to_micros, floor_div
from roadflow.functions.traffic import is_measured
from roadflow.operators.dedup import dedup_by_key
from roadflow.operators.parsing import count_lines
from roadflow.operators.screening import classify_traffic, filter_valid_readings
from roadflow.rules import DEFAULT_RULES, Rules
from roadflow.schemas import ARRIVAL_ORDER, MEASUREMENT_KEY
from roadflow.sinks.tables import Table
from roadflow.sources.dataset import QUERY_CLOCK, Dataset
from roadflow.sources.messages import (
    DEFAULT_READ_OPTIONS,
    StreamReadOptions,
    read_message_stream,
    read_reading_stream,
)
from roadflow.streaming.replay import (
    slice_messages_in_order,
    slice_readings_in_order,
    replay,
)
from roadflow.streaming.runtime import EVERY_MINUTE, Trigger, start_query
from roadflow.streaming.windows import (
    with_expiring_window,
    drop_repeats,
    with_watermark,
)

EPOCH_HOUR = "epoch_hour"


def _start_upsert_query(
    aggregates: DataFrame,
    key_cols: Sequence[str],
    database: str,
    table: str,
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Upsert windowed aggregates into a table, keyed by `window_start` and `key_cols`."""
    rows = aggregates.withColumn("window", col("window.start")).withColumnRenamed(
        "window", "window_start"
    )
    rows = rows.withColumn(
        EPOCH_HOUR, floor_div(unix_micros("window_start"), to_micros(HOUR))
    )
    sink = Table(aggregates.sparkSession, database, table, rows.schema, by=[EPOCH_HOUR])

    def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
        combined = updates.withColumn("_age", lit(0)).unionByName(
            existing.withColumn("_age", lit(1))
        )
        return dedup_by_key(combined, ["window_start", *key_cols], ["_age"]).drop(
            "_age"
        )

    return start_query(
        rows,
        lambda batch: sink.merge(batch.rows, upsert),
        checkpoint,
        trigger,
        "update",
    )


def start_class_counts(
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
    """Count distinct measurements per window and congestion class."""
    valid_readings = filter_valid_readings(
        read_reading_stream(spark, source, intake), clock, rules
    )
    counts = (
        with_expiring_window(
            classify_traffic(valid_readings, rules), rules.window, rules.lateness
        )
        .select("window", "traffic", *MEASUREMENT_KEY)
        .transform(drop_repeats, ["window", "traffic", *MEASUREMENT_KEY])
        .groupBy("window", "traffic")
        .agg(count("*").alias("readings"))
    )
    return _start_upsert_query(
        counts, ["traffic"], database, table, checkpoint, trigger
    )


def start_sliding_speed(
    spark: SparkSession,
    source: str,
    database: str,
    table: str,
    checkpoint: str,
    length: timedelta = timedelta(minutes=15),
    every: timedelta = timedelta(minutes=5),
    rules: Rules = DEFAULT_RULES,
    trigger: Trigger = EVERY_MINUTE,
    intake: StreamReadOptions = DEFAULT_READ_OPTIONS,
) -> StreamingQuery:
    """Compute the mean and minimum speed per street and direction over sliding windows.

    A row belongs to several windows, so lateness is measured from its own publish time: a row more than
    `rules.lateness` late is dropped from all of its windows rather than only some.
    """
    corridor_cols = ["street", "direction"]
    measured = read_reading_stream(spark, source, intake).filter(is_measured())
    speeds = (
        with_watermark(
            measured.select(*ARRIVAL_ORDER, *corridor_cols, "speed"), rules.lateness
        )
        .transform(drop_repeats, ARRIVAL_ORDER)
        .groupBy(
            window("publish_time", format_duration(length), format_duration(every)),
            *corridor_cols
        )
        .agg(
            count("*").alias("readings"),
            avg("speed").alias("mean_speed"),
            F.min("speed").alias("min_speed"),
        )
    )
    return _start_upsert_query(
        speeds, corridor_cols, database, table, checkpoint, trigger
    )


def start_reject_rate(
    spark: SparkSession,
    source: str,
    database: str,
    table: str,
    checkpoint: str,
    spell: timedelta = timedelta(minutes=5),
    one_in: int = 20,
    rules: Rules = DEFAULT_RULES,
    trigger: Trigger = EVERY_MINUTE,
    intake: StreamReadOptions = DEFAULT_READ_OPTIONS,
) -> StreamingQuery:
    """Count the feed's messages and lines per tumbling window of duration `spell`.

    `alarm` is set if a window has no readings, or if the fraction of malformed lines exceeds `1 / one_in`.
    """
    messages = with_expiring_window(
        read_message_stream(spark, source, intake), spell, rules.lateness
    )
    line_counts = count_lines(messages).withColumn(
        "is_empty", coalesce("payload", lit("")) == ""
    )
    readings = col("readings")
    malformed = col("malformed")
    rates = (
        drop_repeats(line_counts.drop("payload"), ["window", "message_id"])
        .groupBy("window")
        .agg(
            count("*").alias("messages"),
            count_if("is_empty").alias("empty_messages"),
            F.sum(readings).alias("readings"),
            F.sum(malformed).alias("malformed"),
        )
        .withColumn(
            "alarm", (readings == 0) | (malformed * one_in > readings + malformed)
        )
    )
    return _start_upsert_query(rates, [], database, table, checkpoint, trigger)


def stream_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay historical readings and return per-minute counts by congestion class."""
    sliced = slice_readings_in_order(Dataset(spark, data_dir), "last_update")
    return replay(sliced, start_class_counts, "class_counts", clock=QUERY_CLOCK).drop(
        EPOCH_HOUR
    )


def stream_sliding_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay historical readings and return speed metrics over 15-minute sliding windows."""
    columns = ("message_id", "line_no", "street", "direction")
    sliced = slice_readings_in_order(Dataset(spark, data_dir), *columns)
    return replay(sliced, start_sliding_speed, "sliding_speed").drop(EPOCH_HOUR)


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored topic and return reject metrics per five-minute window."""
    sliced = slice_messages_in_order(Dataset(spark, data_dir))
    return replay(sliced, start_reject_rate, "reject_rate").drop(EPOCH_HOUR)
