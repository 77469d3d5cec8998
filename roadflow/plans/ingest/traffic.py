"""The traffic table schema, and batch jobs that load the table from messages, text or typed readings."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from roadflow.folders import create_scratch_folder
from roadflow.functions.times import ntz_to_date, floor_ntz, timestamp_literal, utc_date
from roadflow.operators.dedup import dedup_readings, dedup_by_key, rejected_line_key
from roadflow.operators.fields import Field, FieldMode, project_fields
from roadflow.operators.parsing import (
    MALFORMED_REASONS,
    parse_lines,
    parse_text,
    skip_header,
)
from roadflow.operators.screening import (
    accepted,
    classify_traffic,
    validate_readings,
    add_processing_time,
    clear_accepted_line_text,
)
from roadflow.rules import DEFAULT_RULES, Rules
from roadflow.schemas import MEASUREMENT_KEY
from roadflow.sinks.screened import OnInvalid, QuarantiningSink
from roadflow.sinks.catalog import (
    read_table,
    create_scratch_database,
    qualified_table_name,
)
from roadflow.sinks.text import write_comment_lines
from roadflow.sources.dataset import QUERY_CLOCK, Dataset
from roadflow.sources.files import read_lines, restore_archive
from roadflow.sources.messages import read_messages, repartition_small_scan

_SECOND = timedelta(seconds=1)


def traffic_fields() -> list[Field]:
    """Return the traffic table's column definitions. Timestamps are truncated to whole seconds."""
    return [
        Field("segment_id", "bigint"),
        Field("direction", "string"),
        Field("from_street", "string"),
        Field("last_update", "timestamp_ntz", floor_ntz("last_update", _SECOND)),
        Field("start_latitude", "double"),
        Field("end_latitude", "double"),
        Field("end_longitude", "double"),
        Field("street_heading", "string"),
        Field("to_street", "string"),
        Field("speed", "bigint"),
        Field("traffic", "string"),
        Field("comments", "string", mode=FieldMode.NULLABLE),
        Field("start_longitude", "double"),
        Field("street", "string"),
        Field(
            "processing_time", "timestamp_ntz", floor_ntz("processing_time", _SECOND)
        ),
    ]


def create_traffic_sink(
    spark: SparkSession,
    database: str,
    table: str,
    on_invalid: OnInvalid = "quarantine",
    dated: bool = False,
) -> QuarantiningSink:
    """Create a sink for the traffic table and its quarantine. Malformed lines are common and never fail a load.

    With `dated`, the table is partitioned by an extra `publish_date` column, which enables partition pruning
    and per-date compaction by `keep_up`. Existing dated tables are detected automatically. Archived text has
    no publish time, so it is partitioned by measurement date instead.
    """
    qualified_name = qualified_table_name(database, table)
    dated = dated or (
        spark.catalog.tableExists(qualified_name)
        and "publish_date" in spark.table(qualified_name).columns
    )
    partition_date = coalesce(utc_date("publish_time"), ntz_to_date("last_update"))
    partition_fields = (
        [Field("publish_date", "date", partition_date, FieldMode.NULLABLE)]
        if dated
        else []
    )
    fields = [*traffic_fields(), *partition_fields]
    partition_by = [field.name for field in partition_fields]
    return QuarantiningSink(
        spark,
        database,
        table,
        fields,
        on_invalid,
        tolerated=MALFORMED_REASONS,
        by=partition_by,
    )


def create_dated_table(spark: SparkSession, database: str, table: str) -> None:
    """Create a traffic table partitioned by `publish_date`, for use by a long-running stream."""
    create_traffic_sink(spark, database, table, dated=True)


def parse_and_validate_messages(
    messages: DataFrame, clock: datetime | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse messages, drop stale rows and flag invalid ones, before batch or streaming deduplication."""
    validated = validate_readings(parse_text(messages), clock, rules)
    return clear_accepted_line_text(validated).drop("segment_length")


def enrich_readings(
    readings: DataFrame, clock: datetime | None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the congestion class and processing time. Ingest jobs apply this after deduplication."""
    return add_processing_time(classify_traffic(readings, rules), clock)


def project_output(readings: DataFrame) -> DataFrame:
    """Project enriched readings onto the traffic table schema."""
    return project_fields(readings, traffic_fields())


def traffic_batch(
    messages: DataFrame, clock: datetime | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Transform messages into traffic table rows, as one lazy plan with a single shuffle."""
    deduplicated = dedup_readings(
        accepted(parse_and_validate_messages(messages, clock, rules)), rules.window
    )
    return project_output(enrich_readings(deduplicated, clock, rules))


def run_batch_ingest(
    spark: SparkSession,
    source: str,
    database: str,
    table: str,
    clock: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    on_invalid: OnInvalid = "quarantine",
    load_id: str | None = None,
) -> None:
    """Append readings from stored snapshot messages to the traffic table.

    Malformed lines and readings with unset values are quarantined. Reruns with the same `load_id` are
    idempotent; without a `load_id`, a rerun appends duplicate rows.
    """
    validated = parse_and_validate_messages(read_messages(spark, source), clock, rules)
    sink = create_traffic_sink(spark, database, table, on_invalid)
    sink.write(
        enrich_readings(dedup_readings(validated, rules.window), clock, rules), load_id
    )


def run_text_backfill(
    spark: SparkSession,
    source: str,
    database: str,
    table: str,
    clock: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    on_invalid: OnInvalid = "quarantine",
    load_id: str | None = None,
) -> None:
    """Append readings from archived text files to the traffic table.

    Text has no publish times or line numbers, so it is deduplicated as a single window. Keeping the
    lexicographically smallest line per measurement makes the result independent of line order and file layout.
    """
    lines = skip_header(repartition_small_scan(read_lines(spark, source)))
    validated = validate_readings(parse_lines(lines), clock, rules).drop(
        "segment_length"
    )
    dedup_key = [
        *MEASUREMENT_KEY,
        rejected_line_key(validated, ["file_name", "line_text"]),
    ]
    deduplicated = dedup_by_key(validated, dedup_key, ["line_text"])
    sink = create_traffic_sink(spark, database, table, on_invalid)
    sink.write(
        enrich_readings(clear_accepted_line_text(deduplicated), clock, rules), load_id
    )


def load_readings(
    readings: DataFrame,
    database: str,
    table: str,
    clock: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    on_invalid: OnInvalid = "quarantine",
    load_id: str | None = None,
) -> None:
    """Append staged typed readings to the traffic table.

    Required fields are checked after deduplication, so a rejected reading is never replaced by a duplicate.
    """
    validated = validate_readings(readings.drop("segment_length"), clock, rules)
    sink = create_traffic_sink(readings.sparkSession, database, table, on_invalid)
    sink.write(
        enrich_readings(dedup_readings(validated, rules.window), clock, rules), load_id
    )


def run_comment_export(
    spark: SparkSession,
    source: str,
    output: str,
    clock: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Export the segment id and comment of each valid, deduplicated reading to text files."""
    write_comment_lines(
        traffic_batch(read_messages(spark, source), clock, rules), output
    )


def batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored topic into a new traffic table and return its rows."""
    database = create_scratch_database(spark, "batch_ingest")
    source = Dataset(spark, data_dir).path("feed_messages")
    run_batch_ingest(spark, source, database, "traffic", QUERY_CLOCK)
    return read_table(spark, database, "traffic")


def text_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new traffic table from the archived text files and return its rows."""
    archive_folder = create_scratch_folder(spark, "archive")
    restore_archive(Dataset(spark, data_dir).archive(), archive_folder / "text")
    database = create_scratch_database(spark, "text_backfill")
    run_text_backfill(
        spark, (archive_folder / "text").path, database, "traffic", QUERY_CLOCK
    )
    archive_folder.remove()
    return read_table(spark, database, "traffic")


def load_traffic_table(
    spark: SparkSession, data_dir: str, split_time: datetime = datetime(2024, 3, 11)
) -> DataFrame:
    """Build and return a traffic table from historical readings, in two runs split by publish time."""
    readings = Dataset(spark, data_dir).readings()
    database = create_scratch_database(spark, "load_traffic_table")
    in_first_run = col("publish_time") < timestamp_literal(split_time)
    load_readings(readings.filter(in_first_run), database, "traffic", QUERY_CLOCK)
    load_readings(readings.filter(~in_first_run), database, "traffic", QUERY_CLOCK)
    return read_table(spark, database, "traffic")


def comment_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export comments from the stored topic and return the exported lines."""
    output = (create_scratch_folder(spark, "comment_export") / "comments").path
    run_comment_export(
        spark, Dataset(spark, data_dir).path("feed_messages"), output, QUERY_CLOCK
    )
    return spark.read.text(output, pathGlobFilter="*.txt").toDF("line_text")
