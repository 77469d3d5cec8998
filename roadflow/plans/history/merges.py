"""In-place table updates: register upserts, history backfills and single-day reloads."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from roadflow import schemas
from roadflow.functions.text import strip_quotes
from roadflow.functions.times import ntz_to_date
from roadflow.operators.dedup import (
    dedup_by_key,
    get_first_per_measurement,
    get_latest_per_segment,
)
from roadflow.operators.parsing import parse_text, extract_readings
from roadflow.operators.screening import REASON, refused, filter_valid_readings
from roadflow.rules import DEFAULT_RULES, Rules
from roadflow.schemas import MEASUREMENT_KEY, REGISTER_COLUMNS
from roadflow.session import bounded_tasks, run_concurrently
from roadflow.sinks.screened import quarantine_table_name
from roadflow.sinks.catalog import read_table, create_scratch_database
from roadflow.sinks.tables import Table
from roadflow.sources.dataset import QUERY_CLOCK, Dataset

_MEASUREMENT_COLUMNS = (*REGISTER_COLUMNS, "comments")
_DAILY_SPEEDS_SCHEMA = (
    "segment_id bigint, last_update timestamp_ntz, update_date date, "
    "speed int, street string, direction string"
)


def open_register(spark: SparkSession, database: str, table: str) -> Table:
    """Open the register table. `outcome` records the last merge action for each row."""
    return Table(spark, database, table, f"{schemas.REGISTER_SCHEMA}, outcome string")


def open_history(spark: SparkSession, database: str, table: str) -> Table:
    """Open the history table, which has one row per measurement and records its source in `origin`."""
    schema = f"{schemas.REGISTER_SCHEMA}, comments string, origin string"
    return Table(spark, database, table, schema)


def open_daily_speeds(spark: SparkSession, database: str, table: str) -> Table:
    """Open the daily speeds table, which has one row per measurement and is partitioned by measurement date."""
    return Table(spark, database, table, _DAILY_SPEEDS_SCHEMA, by=["update_date"])


def load_register(register: DataFrame, database: str, table: str) -> None:
    """Initialize the register table from a list of known segments."""
    entries = register.withColumn("outcome", lit("inserted"))
    open_register(register.sparkSession, database, table).replace(entries)


def upsert_latest_readings(register: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the register with each segment's latest reading upserted, replacing older or undated entries."""
    values = struct(*REGISTER_COLUMNS[1:])
    entries = register.select("segment_id", values.alias("entry"))
    candidates = get_latest_per_segment(readings).select(
        "segment_id", values.alias("candidate")
    )
    entry = col("entry")
    candidate = col("candidate")
    outcome = (
        when(entry.isNull(), "inserted")
        .when(
            candidate.isNull() | (entry["last_update"] >= candidate["last_update"]),
            "kept",
        )
        .otherwise("updated")
    )
    return (
        entries.join(candidates, "segment_id", "full")
        .withColumn("outcome", outcome)
        .withColumn(
            "winner", when(col("outcome") == "kept", entry).otherwise(candidate)
        )
        .select("segment_id", "winner.*", "outcome")
    )


def upsert_register(
    readings: DataFrame,
    database: str,
    table: str,
    clock: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Upsert readings into the register. The old version stays readable until the new one is fully written."""
    register = open_register(readings.sparkSession, database, table)
    with bounded_tasks(readings, register.read()):
        register.replace(
            upsert_latest_readings(
                register.read(), filter_valid_readings(readings, clock, rules)
            )
        )


def load_history(
    readings: DataFrame,
    database: str,
    table: str,
    clock: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Initialize the history table from typed readings. The load is idempotent."""
    measurements = get_first_per_measurement(
        filter_valid_readings(readings, clock, rules)
    )
    history_rows = measurements.select(
        *_MEASUREMENT_COLUMNS, lit("stored").alias("origin")
    )
    open_history(readings.sparkSession, database, table).append(
        history_rows, load_id="stored"
    )


def extract_archive_measurements(
    archive: DataFrame, clock: datetime | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse the archive into one valid reading per measurement, keeping the one whose `line_text` sorts first."""
    valid_readings = filter_valid_readings(
        extract_readings(archive.select("line_text"), "line_text"), clock, rules
    )
    return dedup_by_key(valid_readings, MEASUREMENT_KEY, ["line_text"])


def merge_archive(
    archive: DataFrame,
    database: str,
    table: str,
    clock: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Backfill the history with missing measurements from the archive, and quarantine malformed lines.

    The merge is append-only and idempotent: existing rows are never updated or rewritten.
    """
    spark = archive.sparkSession
    history = open_history(spark, database, table)
    measurements = extract_archive_measurements(archive, clock, rules).select(
        *_MEASUREMENT_COLUMNS, lit("archive").alias("origin")
    )
    parsed = parse_text(archive, "line_text").select("file_name", "line_text", REASON)
    malformed = refused(parsed).distinct()
    quarantine = Table(spark, database, quarantine_table_name(table), malformed.schema)
    run_concurrently(
        spark,
        lambda: history.append_missing(measurements, MEASUREMENT_KEY),
        lambda: quarantine.append_missing(malformed, ["file_name", "line_text"]),
    )


def to_daily_speed_rows(measurements: DataFrame) -> DataFrame:
    """Project measurements to the daily speeds schema."""
    update_date = ntz_to_date("last_update").alias("update_date")
    return measurements.select(
        *MEASUREMENT_KEY, update_date, "speed", "street", "direction"
    )


def load_daily_speeds(
    readings: DataFrame,
    database: str,
    table: str,
    clock: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Load typed readings into the daily speeds table, overwriting the date partitions they cover."""
    speed_rows = to_daily_speed_rows(
        get_first_per_measurement(filter_valid_readings(readings, clock, rules))
    )
    open_daily_speeds(readings.sparkSession, database, table).replace(speed_rows)


def reload_day(
    archive: DataFrame,
    database: str,
    table: str,
    day: date,
    clock: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Overwrite one date partition from the archive. No other partition is read or written."""
    # Prefilter on the date substring to avoid parsing nearly all lines from other dates.
    contains_date = strip_quotes(col("line_text")).contains(day.isoformat())
    speed_rows = to_daily_speed_rows(
        extract_archive_measurements(archive.filter(contains_date), clock, rules)
    )
    speeds_table = open_daily_speeds(archive.sparkSession, database, table)
    speeds_table.replace(speed_rows.filter(col("update_date") == day), [day])


def register_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the register with the historical readings upserted."""
    dataset = Dataset(spark, data_dir)
    database = create_scratch_database(spark, "register_upsert")
    load_register(dataset.register(), database, "register")
    upsert_register(dataset.readings(), database, "register", QUERY_CLOCK)
    return read_table(spark, database, "register")


def backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurement history after backfilling it from the archive."""
    dataset = Dataset(spark, data_dir)
    database = create_scratch_database(spark, "backfill_merge")
    load_history(dataset.readings(), database, "history", QUERY_CLOCK)
    merge_archive(dataset.archive(), database, "history", QUERY_CLOCK)
    return read_table(spark, database, "history")


def day_reload(
    spark: SparkSession, data_dir: str, day: date = date(2024, 3, 8)
) -> DataFrame:
    """Return the historical speeds after reloading one day from the archive."""
    dataset = Dataset(spark, data_dir)
    database = create_scratch_database(spark, "day_reload")
    load_daily_speeds(dataset.readings(), database, "speeds", QUERY_CLOCK)
    reload_day(dataset.archive(), database, "speeds", day, QUERY_CLOCK)
    return open_daily_speeds(spark, database, "speeds").read()
