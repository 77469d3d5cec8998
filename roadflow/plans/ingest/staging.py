"""Standalone jobs for individual ingest steps, used to stage readings and inspect rejected rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count

from roadflow.functions.times import format_ntz
from roadflow.operators.dedup import assign_window, dedup_messages, group_segments
from roadflow.operators.fields import (
    Field,
    FieldMode,
    enforce_schema,
    has_missing_required,
    missing_fields,
)
from roadflow.operators.layouts import parse_quoted
from roadflow.operators.parsing import parse_text, extract_readings
from roadflow.operators.screening import (
    REASON,
    refused,
    validate_readings,
    filter_valid_readings,
)
from roadflow.plans.ingest.traffic import enrich_readings, traffic_fields
from roadflow.rules import DEFAULT_RULES, Rules
from roadflow.schemas import FEED_FIELDS, LINE_KEY, MEASUREMENT_KEY
from roadflow.session import bounded_tasks
from roadflow.sinks.screened import (
    OnInvalid,
    QuarantiningSink,
    enforce_invalid_row_policy,
)
from roadflow.sinks.catalog import read_table, create_scratch_database
from roadflow.sinks.tables import append_table
from roadflow.sources.dataset import QUERY_CLOCK, Dataset
from roadflow.sources.messages import read_messages


def feed_fields() -> list[Field]:
    """Return column definitions for the 14 typed fields of a feed line."""
    return [Field(field.name, field.type) for field in FEED_FIELDS]


def run_staging(spark: SparkSession, source: str, database: str, table: str) -> None:
    """Stage every parseable message line as a typed reading, before any filtering."""
    readings = extract_readings(dedup_messages(read_messages(spark, source)))
    append_table(readings.drop("line_text"), database, table)


def malformed_lines(messages: DataFrame) -> DataFrame:
    """Return the lines that fail parsing, with their source message and rejection reason.

    Deduplication runs after parsing, so only the few rejected rows are shuffled.
    """
    rejected = refused(parse_text(messages))
    return rejected.select(
        "message_id", "publish_time", "line_no", "line_text", REASON
    ).distinct()


def find_unset_readings(
    readings: DataFrame,
    clock: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    on_invalid: OnInvalid = "quarantine",
) -> DataFrame:
    """Return non-stale readings with an unset segment id or speed. In "fail" mode, raise if any exist."""
    unset_readings = refused(validate_readings(readings, clock, rules)).select(
        *LINE_KEY, "publish_time", *MEASUREMENT_KEY, "speed", REASON
    )
    enforce_invalid_row_policy(unset_readings, on_invalid)
    return unset_readings.distinct()


def find_incomplete_readings(
    readings: DataFrame, on_invalid: OnInvalid = "quarantine"
) -> DataFrame:
    """Return readings with nulls in required traffic table fields, along with the names of those fields.

    In "fail" mode this raises instead, so it can validate a load before anything is written.
    """
    fields = traffic_fields()
    incomplete = enrich_readings(readings, clock=None).filter(
        has_missing_required(fields)
    )
    enforce_invalid_row_policy(enforce_schema(incomplete, fields), on_invalid)
    missing_field_names = missing_fields(fields).alias("missing_fields")
    return incomplete.select(*LINE_KEY, "segment_id", missing_field_names).distinct()


def load_field_table(
    df: DataFrame,
    fields: Sequence[Field],
    database: str,
    table: str,
    rules: Rules = DEFAULT_RULES,
    on_invalid: OnInvalid = "quarantine",
) -> None:
    """Append to a table defined by `fields`, which may reference the input columns and `window`."""
    sink = QuarantiningSink(df.sparkSession, database, table, fields, on_invalid)
    with bounded_tasks(df):
        sink.write(assign_window(df, rules.window))


def recover_rejects(archive: DataFrame, database: str, table: str) -> None:
    """Reparse each distinct malformed line in the archive with the quote-aware parser.

    Recovered lines are written to the table with their occurrence count; the rest are quarantined.
    """
    rejected = refused(parse_text(archive, "line_text"))
    line_counts = rejected.groupBy("line_text").agg(count("*").alias("copies"))
    fields = [Field("line_text", "string"), Field("copies", "bigint"), *feed_fields()]
    QuarantiningSink(archive.sparkSession, database, table, fields).write(
        parse_quoted(line_counts)
    )


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return a staging table of all readings in the stored topic, with source metadata."""
    database = create_scratch_database(spark, "parse_readings")
    run_staging(
        spark, Dataset(spark, data_dir).path("feed_messages"), database, "readings"
    )
    return read_table(spark, database, "readings")


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return a quarantine table of all malformed lines in the stored topic."""
    rejected = malformed_lines(Dataset(spark, data_dir).messages())
    return append_table(
        rejected, create_scratch_database(spark, "rejected_lines"), "quarantine"
    ).read()


def sentinel_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return a quarantine table of historical readings with an unset segment id or speed."""
    unset_readings = find_unset_readings(
        Dataset(spark, data_dir).readings(), QUERY_CLOCK
    )
    return append_table(
        unset_readings,
        create_scratch_database(spark, "sentinel_quarantine"),
        "quarantine",
    ).read()


def required_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical readings that are missing a value required by the traffic table."""
    return find_incomplete_readings(Dataset(spark, data_dir).readings())


def window_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group valid readings by segment and one-minute publish-time window, keeping duplicates."""
    return group_segments(
        filter_valid_readings(Dataset(spark, data_dir).readings(), QUERY_CLOCK)
    )


def field_spec_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return a `sightings` table from historical readings, using all three field modes."""
    fields = [
        Field("message_id", "string"),
        Field("line_no", "bigint"),
        Field("segment_id", "bigint"),
        Field("speed", "bigint"),
        Field("street", "string"),
        Field("window_start", "timestamp", col("window.start")),
        Field("window_end", "timestamp", col("window.end")),
        Field("last_update_text", "string", format_ntz("last_update")),
        Field("comments", "string", mode=FieldMode.NULLABLE),
        Field(
            "cross_streets",
            "string",
            array("from_street", "to_street"),
            FieldMode.REPEATED,
        ),
    ]
    input_columns = [*LINE_KEY, *MEASUREMENT_KEY, "publish_time", "speed", "comments"]
    input_columns += ["street", "from_street", "to_street"]
    readings = Dataset(spark, data_dir).readings().select(*input_columns).distinct()
    database = create_scratch_database(spark, "field_spec_table")
    load_field_table(readings, fields, database, "sightings")
    return read_table(spark, database, "sightings")


def reject_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover and return archived lines that were rejected only because quoted fields contain commas."""
    database = create_scratch_database(spark, "reject_recovery")
    recover_rejects(Dataset(spark, data_dir).archive(), database, "recovered")
    return read_table(spark, database, "recovered")
