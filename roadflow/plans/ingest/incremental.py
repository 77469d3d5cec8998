"""Incremental daily load that ingests each message exactly once, despite late or duplicate deliveries.

It maintains three tables, all partitioned by run date: the readings, the ledger of loaded messages
(`<table>_messages`) and the run log (`<table>_runs`). A run appends only rows missing from the first two,
then derives its log counts from them, so rerunning a completed or interrupted run is idempotent.
"""

from datetime import date, datetime, time
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit

from roadflow import schemas
from roadflow.folders import Folder, save, create_scratch_folder
from roadflow.functions.times import DAY, floor_timestamp, timestamp_literal, utc_date
from roadflow.operators.dedup import (
    dedup_by_key,
    dedup_messages,
    build_publish_window_filter,
)
from roadflow.operators.parsing import extract_readings
from roadflow.operators.screening import filter_valid_readings
from roadflow.rules import DEFAULT_RULES, Rules
from roadflow.schemas import ARRIVAL_ORDER, MEASUREMENT_KEY
from roadflow.session import run_concurrently
from roadflow.sinks.catalog import create_scratch_database
from roadflow.sinks.tables import Table
from roadflow.sources.dataset import QUERY_CLOCK, Dataset
from roadflow.sources.messages import read_deliveries, read_messages

_MAX_CONCURRENT_DATES = 8
_LEDGER_SCHEMA = "message_id string, publish_time timestamp, run_date date"
_LOG_SCHEMA = (
    "run_date date, new_messages bigint, skipped_messages bigint, "
    "rows_appended bigint, table_rows bigint"
)


def _is_on_or_after(column: str, day: date) -> Column:
    """Build a predicate for timestamps on or after a UTC date that supports Parquet pushdown."""
    return col(column) >= timestamp_literal(datetime.combine(day, time.min))


def get_messages_delivered_on(
    messages: DataFrame, deliveries: DataFrame, day: date, folder: Folder
) -> DataFrame:
    """Return the `message_id` and `publish_time` of the stored messages delivered on `day`.

    Nearly all are published on that day or the day before. Only unmatched ids are looked up in the rest of
    the topic. They are materialized first so Spark knows the set is small and can use it to filter the scan.
    """
    arrived_on_day = _is_on_or_after("arrival_time", day) & ~_is_on_or_after(
        "arrival_time", day + DAY
    )
    delivered_ids = deliveries.filter(arrived_on_day).select("message_id").distinct()
    stored_messages = messages.select("message_id", "publish_time")
    is_recent = _is_on_or_after("publish_time", day - DAY)
    is_recent &= ~_is_on_or_after("publish_time", day + DAY)
    recent_messages = stored_messages.filter(is_recent).distinct()
    unmatched_ids = save(
        delivered_ids.join(recent_messages, "message_id", "left_anti"), folder
    )
    other_messages = (
        stored_messages.filter(~is_recent)
        .join(unmatched_ids, "message_id", "left_semi")
        .distinct()
    )
    return recent_messages.join(delivered_ids, "message_id", "left_semi").union(
        other_messages
    )


class DailyLoad:
    """Incremental daily loader. Creates its tables if they do not exist."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        table: str,
        clock: datetime | None = None,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        self._spark = spark
        self._clock = clock
        self._rules = rules
        self.readings = Table(
            spark,
            database,
            table,
            f"{schemas.READINGS_SCHEMA}, run_date date",
            by=["run_date"],
        )
        self.ledger = Table(
            spark, database, f"{table}_messages", _LEDGER_SCHEMA, by=["run_date"]
        )
        self.log = Table(spark, database, f"{table}_runs", _LOG_SCHEMA, by=["run_date"])

    def run(self, messages: DataFrame, deliveries: DataFrame, run_date: date) -> None:
        """Load each UTC date that has deliveries, from the last logged date through `run_date`.

        The last logged date is reprocessed because it may have been incomplete. Earlier dates are final.
        """
        pending = deliveries.filter(~_is_on_or_after("arrival_time", run_date + DAY))
        if last_run := self.log.read().orderBy(desc("run_date")).first():
            pending = pending.filter(_is_on_or_after("arrival_time", last_run.run_date))
        days = sorted(pending.agg(collect_set(utc_date("arrival_time"))).first()[0])
        table_rows = (
            last_run.table_rows - last_run.rows_appended * (last_run.run_date in days)
            if last_run
            else 0
        )
        for offset in range(0, len(days), _MAX_CONCURRENT_DATES):
            batch_days, scratch_folder = days[
                offset : offset + _MAX_CONCURRENT_DATES
            ], create_scratch_folder(self._spark, "daily_load")
            # A date's deliveries do not depend on earlier runs, so backlog lookups can run concurrently.
            lookups = (
                partial(self._look_up, messages, deliveries, day, scratch_folder)
                for day in batch_days
            )
            for day, (delivered, window_filter) in zip(
                batch_days, run_concurrently(self._spark, *lookups)
            ):
                table_rows += self._run_date(
                    messages, delivered, window_filter, day, table_rows
                )
            scratch_folder.remove()

    def _look_up(
        self,
        messages: DataFrame,
        deliveries: DataFrame,
        day: date,
        scratch_folder: Folder,
    ) -> tuple[DataFrame, Column]:
        """Return the messages delivered on `day` and a filter for their publish-time windows."""
        delivered = save(
            get_messages_delivered_on(messages, deliveries, day, scratch_folder),
            scratch_folder,
        )
        return delivered, build_publish_window_filter(delivered, self._rules.window)

    def _run_date(
        self,
        messages: DataFrame,
        delivered: DataFrame,
        window_filter: Column,
        day: date,
        rows_before: int,
    ) -> int:
        """Load one date and return its row count. The run is logged only if a stored message was delivered."""
        is_run_date = col("run_date") == day
        ledger_entries = self.ledger.read().filter(window_filter)
        previously_loaded = ledger_entries.filter(col("run_date") < day)
        new_messages = delivered.join(previously_loaded, "message_id", "left_anti")
        payloads = dedup_messages(messages.filter(window_filter)).join(
            new_messages, "message_id", "left_semi"
        )

        def append_and_count(table: Table, df: DataFrame) -> int:
            table.append(df.withColumn("run_date", lit(day)))
            return table.read().filter(is_run_date).count()

        rows_appended, loaded_count, skipped_count = run_concurrently(
            self._spark,
            lambda: append_and_count(
                self.readings,
                self._unseen(payloads, self.readings.read().filter(window_filter)),
            ),
            lambda: append_and_count(
                self.ledger, delivered.join(ledger_entries, "message_id", "left_anti")
            ),
            delivered.join(previously_loaded, "message_id", "left_semi").count,
        )
        if loaded_count or skipped_count:
            log_values = map(
                lit,
                (
                    day,
                    loaded_count,
                    skipped_count,
                    rows_appended,
                    rows_before + rows_appended,
                ),
            )
            schema = self.log.read().schema
            self.log.replace(
                self._spark.range(1).select(*log_values).toDF(*schema.names).to(schema)
            )
        return rows_appended

    def _unseen(self, payloads: DataFrame, existing_readings: DataFrame) -> DataFrame:
        """Return valid readings deduplicated by window and measurement, excluding those already stored."""
        window = floor_timestamp("publish_time", self._rules.window).alias(
            "window_start"
        )
        key = ["window_start", *MEASUREMENT_KEY]
        valid_readings = filter_valid_readings(
            extract_readings(payloads), self._clock, self._rules
        )
        return (
            dedup_by_key(valid_readings.select("*", window), key, ARRIVAL_ORDER)
            .join(existing_readings.select(window, *MEASUREMENT_KEY), key, "left_anti")
            .drop("window_start", "line_text")
        )


def run_incremental_ingest(
    spark: SparkSession,
    source: str,
    deliveries: str,
    database: str,
    table: str,
    run_date: date,
    clock: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Load the messages first delivered on or before `run_date`. Reruns are idempotent."""
    inputs = read_messages(spark, source), read_deliveries(spark, deliveries)
    DailyLoad(spark, database, table, clock, rules).run(*inputs, run_date)


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load for every date with deliveries and return the run log."""
    dataset = Dataset(spark, data_dir)
    loader = DailyLoad(
        spark,
        create_scratch_database(spark, "incremental_ingest"),
        "readings",
        QUERY_CLOCK,
    )
    if (
        last_delivery_date := dataset.deliveries()
        .agg(F.max(utc_date("arrival_time")))
        .first()[0]
    ):
        loader.run(
            dataset.read("feed_messages"), dataset.deliveries(), last_delivery_date
        )
    return loader.log.read()
