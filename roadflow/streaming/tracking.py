"""Streaming jobs that track the latest segment state, new measurements and register mismatches."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    equal_null,
    greatest,
    isnotnull,
    lead,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions.times import HOUR, floor_timestamp, to_micros, floor_div
from roadflow.functions.traffic import has_segment
from roadflow.operators.dedup import get_latest_per_segment, build_publish_window_filter
from roadflow.operators.screening import classify_traffic, filter_valid_readings
from roadflow.operators.skew import join_lookup_table
from roadflow.rules import DEFAULT_RULES, Rules
from roadflow.schemas import ARRIVAL_ORDER, LINE_KEY, MEASUREMENT_KEY
from roadflow.session import cached, run_concurrently
from roadflow.sinks.tables import Table
from roadflow.sources.dataset import QUERY_CLOCK, Dataset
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

ID_BUCKET = "id_bucket"
# Segments with adjacent IDs report together, so each bucket holds contiguous ID ranges.
_IDS_PER_RUN, _BUCKETS = 1000, 128

_DESCRIPTION_COLUMNS = ("street", "direction")
_DEDUP_STATE_SCHEMA = "segment_id bigint, last_update timestamp_ntz, last_seen bigint"
_REGISTER_MISMATCH_SCHEMA = (
    "message_id string, line_no int, segment_id bigint, problem string, street string, "
    "direction string, registered_street string, registered_direction string, publish_time timestamp"
)


def start_latest_state(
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
    """Maintain a table of each segment's latest speed and traffic class.

    The table is the only state. Each row keeps its source metadata, so the merge is idempotent
    and independent of arrival order. The table is partitioned by `id_bucket`, and a batch
    rewrites only the partitions that contain changed rows.
    """
    valid_df = filter_valid_readings(
        read_reading_stream(spark, source, intake), clock, rules
    )
    classified_df = classify_traffic(valid_df, rules).select(
        *MEASUREMENT_KEY,
        "speed",
        "traffic",
        *_DESCRIPTION_COLUMNS,
        "comments",
        *ARRIVAL_ORDER,
    )
    classified_df = classified_df.withColumn(
        ID_BUCKET, pmod(floor_div(col("segment_id"), _IDS_PER_RUN), _BUCKETS)
    )
    state_table = Table(spark, database, table, classified_df.schema, by=[ID_BUCKET])

    def merge_latest(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return get_latest_per_segment(incoming_df.unionByName(existing_df))

    def upsert_batch(batch: MicroBatch) -> None:
        with cached(get_latest_per_segment(batch.rows)) as incoming_df:
            affected_buckets = incoming_df.agg(collect_set(ID_BUCKET)).first()[0]
            existing_df = state_table.read().filter(
                col(ID_BUCKET).isin(affected_buckets)
            )
            # Use a union, since a join would broadcast the existing rows through the driver on every batch.
            combined_df = incoming_df.withColumn("_is_new", lit(True)).unionByName(
                existing_df.withColumn("_is_new", lit(False))
            )
            changed_df = (
                get_latest_per_segment(combined_df, "_is_new")
                .filter("_is_new")
                .drop("_is_new")
            )
            state_table.merge(changed_df, merge_latest)

    return start_query(classified_df, upsert_batch, checkpoint, trigger)


def aggregate_occurrences(
    occurrences_df: DataFrame, state_df: DataFrame, memory: timedelta
) -> DataFrame:
    """Aggregate each measurement's occurrences to `first_seen` and `last_seen` per `memory`-long time bucket.

    Only a bucket's first occurrence can be `is_new`, so only the aggregates are shuffled, however many duplicates
    a stuck sensor sends. `is_latest` marks the bucket to keep in state. Times are in microseconds.
    """
    publish_micros = unix_micros("publish_time")
    buckets_df = (
        occurrences_df.groupBy(
            *MEASUREMENT_KEY, floor_timestamp("publish_time", memory).alias("span")
        )
        .agg(
            F.min(publish_micros).alias("first_seen"),
            F.max(publish_micros).alias("last_seen"),
        )
        .unionByName(state_df, allowMissingColumns=True)
    )
    window_spec = Window.partitionBy(*MEASUREMENT_KEY).orderBy(
        asc_nulls_first("first_seen")
    )
    prev_last_seen = F.max("last_seen").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return buckets_df.select(
        *MEASUREMENT_KEY,
        "first_seen",
        greatest("last_seen", prev_last_seen).alias("last_seen"),
        coalesce(
            col("first_seen") > prev_last_seen + to_micros(memory),
            isnotnull("first_seen"),
        ).alias("is_new"),
        lead("last_seen").over(window_spec).isNull().alias("is_latest"),
    )


def start_new_readings(
    spark: SparkSession,
    source: str,
    database: str,
    table: str,
    checkpoint: str,
    memory: timedelta = HOUR,
    clock: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    trigger: Trigger = EVERY_MINUTE,
    intake: StreamReadOptions = DEFAULT_READ_OPTIONS,
) -> StreamingQuery:
    """Append each occurrence of a measurement unless it also occurred within the preceding `memory` interval.

    Every occurrence resets the TTL, which `dropDuplicatesWithinWatermark` would not do.
    """
    valid_df = filter_valid_readings(
        read_reading_stream(spark, source, intake), clock, rules
    )
    occurrences_df = valid_df.select(*MEASUREMENT_KEY, "publish_time")
    sink = Table(spark, database, table, occurrences_df.schema)
    state = CheckpointedState(spark, checkpoint, _DEDUP_STATE_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        with cached(
            aggregate_occurrences(batch.rows, state.before(batch), memory)
        ) as buckets_df:
            max_event_time = buckets_df.agg(F.max("last_seen")).first()[0] or 0
            is_unexpired = col("last_seen") >= max_event_time - to_micros(
                memory + rules.lateness
            )
            next_state_df = buckets_df.filter(col("is_latest") & is_unexpired)
            new_df = buckets_df.filter("is_new").withColumn(
                "publish_time", timestamp_micros("first_seen")
            )
            run_concurrently(
                spark,
                lambda: sink.append(
                    new_df.select(*occurrences_df.columns), batch.load_id
                ),
                lambda: state.hand_on(
                    batch, next_state_df.select(*MEASUREMENT_KEY, "last_seen")
                ),
            )

    return start_query(occurrences_df, process_batch, checkpoint, trigger)


def find_register_mismatches(readings: DataFrame, register: DataFrame) -> DataFrame:
    """Return distinct readings whose segment is not in the register or has a different street or direction."""
    lookup_df = register.select(
        "segment_id",
        lit(True).alias("registered"),
        *(col(name).alias(f"registered_{name}") for name in _DESCRIPTION_COLUMNS),
    )
    mismatch_reason = (
        when(col("registered").isNull(), "unknown_segment")
        .when(~equal_null("street", "registered_street"), "street_differs")
        .when(~equal_null("direction", "registered_direction"), "direction_differs")
    )
    return (
        join_lookup_table(
            readings, lookup_df, ["segment_id"], LINE_KEY, broadcast=False
        )
        .withColumn("problem", mismatch_reason)
        .filter(col("problem").isNotNull())
        .drop("registered")
        .distinct()
    )


def start_register_check(
    spark: SparkSession,
    source: str,
    database: str,
    table: str,
    checkpoint: str,
    register: DataFrame,
    trigger: Trigger = EVERY_MINUTE,
    intake: StreamReadOptions = DEFAULT_READ_OPTIONS,
) -> StreamingQuery:
    """Write readings that do not match the register to a table for manual review.

    Duplicates can arrive arbitrarily late, so batches are deduplicated against the target table and the
    stream is stateless. Only the table's files covering the batch's publish times are read. Neither they nor
    the register are broadcast, since the driver would collect them again for every batch.
    """
    readings = read_reading_stream(spark, source, intake).filter(has_segment())
    sink = Table(spark, database, table, _REGISTER_MISMATCH_SCHEMA)

    def append_mismatches(batch: MicroBatch) -> None:
        with cached(find_register_mismatches(batch.rows, register)) as mismatches_df:
            existing_df = (
                sink.read()
                .filter(build_publish_window_filter(mismatches_df))
                .hint("merge")
            )
            sink.append(
                mismatches_df.join(existing_df, list(LINE_KEY), "left_anti"),
                batch.load_id,
            )

    projected_df = readings.select(*ARRIVAL_ORDER, "segment_id", *_DESCRIPTION_COLUMNS)
    return start_query(projected_df, append_mismatches, checkpoint, trigger)


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay historical readings and return each segment's latest state."""
    columns = ("last_update", *_DESCRIPTION_COLUMNS, "comments", *LINE_KEY)
    sliced = slice_readings_in_order(Dataset(spark, data_dir), *columns)
    return replay(sliced, start_latest_state, "latest_state", clock=QUERY_CLOCK).drop(
        *LINE_KEY, ID_BUCKET
    )


def stream_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay historical readings and return those with no duplicate in the preceding hour."""
    sliced = slice_readings_in_order(Dataset(spark, data_dir), "last_update")
    return replay(sliced, start_new_readings, "new_readings", clock=QUERY_CLOCK)


def stream_register_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay historical readings and return those that do not match the register."""
    dataset = Dataset(spark, data_dir)
    sliced = slice_readings_in_order(dataset, *_DESCRIPTION_COLUMNS, *LINE_KEY)
    mismatches_df = replay(
        sliced, start_register_check, "diverted", register=dataset.register()
    )
    return mismatches_df.drop("publish_time")
