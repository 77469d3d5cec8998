"""Raw feed quality checks: line accounting, message health, header drift and archive reconciliation."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    lit,
    min_by,
    nullif,
    sha2,
    split,
    struct,
    try_divide,
    unhex,
    when,
)

from roadflow.folders import save, create_scratch_folder
from roadflow.functions.text import parse_header_names
from roadflow.functions.times import ntz_to_date, floor_timestamp, utc_date
from roadflow.functions.traffic import is_stale, is_unset
from roadflow.operators.layouts import missing_header_names
from roadflow.operators.parsing import classify_raw_lines, extract_readings
from roadflow.operators.skew import PartialAggregate, with_group_totals
from roadflow.rules import DEFAULT_RULES, Rules
from roadflow.schemas import HEADER_NAMES, MEASUREMENT_KEY
from roadflow.session import bounded_tasks
from roadflow.sources.dataset import QUERY_CLOCK, Dataset


def _count_lines_per_message(condition: Column) -> Column:
    """Count the matching lines per copy in a group containing all stored copies of one message.

    Each copy has exactly one line 0. Dividing by the copy count avoids shuffling the payloads.
    """
    copy_count = count_if(col("line_no") == 0)
    return try_divide(count_if(condition), copy_count).cast("bigint")


def account_for_lines(
    messages: DataFrame, clock: datetime | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count header, malformed, stale, unset, duplicate and written lines per publish date.

    Grouping sets need only one parse and one shuffle to aggregate both by message (for the line
    counts) and by deduplication key (one group per written row).
    """
    line_status = col("fate")
    lines = classify_raw_lines(messages).withColumn(
        "fate",
        when(col("kind") != "reading", col("kind"))
        .when(is_stale(clock, rules), "stale")
        .when(is_unset(), "unset")
        .otherwise("usable"),
    )
    dedup_key = {
        "window_start": floor_timestamp("publish_time", rules.window),
        **{name: col(name) for name in MEASUREMENT_KEY},
    }
    count_conditions = {
        "line_count": line_status != "blank",
        "headers": line_status == "header",
        "malformed": line_status == "malformed",
        "stale": line_status == "stale",
        "unset_values": line_status == "unset",
        "usable": line_status == "usable",
    }
    grouped_counts = (
        lines.withColumns(
            {
                name: when(line_status == "usable", expr)
                for name, expr in dedup_key.items()
            }
        )
        .withColumn("publish_date", utc_date("publish_time"))
        .groupingSets(
            [["publish_date", "message_id"], ["publish_date", *dedup_key]],
            *["publish_date", "message_id", *dedup_key],
        )
        .agg(
            *(
                _count_lines_per_message(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    is_message_group = col("message_id").isNotNull()
    daily_counts = grouped_counts.groupBy("publish_date").agg(
        count("message_id").alias("messages"),
        *(
            F.sum(when(is_message_group, col(name))).alias(name)
            for name in count_conditions
        ),
        count("window_start").alias("written"),
    )
    with_duplicate_counts = daily_counts.withColumn(
        "usable", col("usable") - col("written")
    )
    return with_duplicate_counts.withColumnRenamed("usable", "duplicates")


def grade_messages(messages: DataFrame) -> DataFrame:
    """Assign each message a health status and link duplicate payloads to the original message.

    Payloads are compared by their SHA-256 digests, so no payload is shuffled.
    """
    payload = col("payload")
    kind = col("kind")
    line_no = col("line_no")
    hashed_messages = messages.withColumns(
        {
            "digest": when(payload != "", unhex(sha2(payload, 256))),
            "is_whole": payload.endswith("\n") | payload.endswith("\r"),
        }
    )
    message_stats = (
        classify_raw_lines(hashed_messages)
        .groupBy("message_id", "publish_time", "digest", "is_whole")
        .agg(
            _count_lines_per_message(kind == "reading").alias("readings"),
            _count_lines_per_message(kind == "malformed").alias("malformed"),
            min_by(kind == "header", when(kind != "blank", line_no)).alias(
                "has_header"
            ),
        )
    )
    publish_order = struct("publish_time", "message_id")
    with_original = with_group_totals(
        save(
            message_stats,
            create_scratch_folder(messages.sparkSession, "message_counts"),
        ),
        key=["digest"],
        spread_by=["message_id"],
        totals={"original": PartialAggregate(F.min(publish_order), F.min)},
    )
    health = (
        when(col("digest").isNull(), "empty")
        .when(~col("is_whole"), "cut_off")
        .when(col("readings") == 0, "no_readings")
        .when(~col("has_header"), "no_header")
        .otherwise("ok")
    )
    return with_original.select(
        "message_id",
        "publish_time",
        "readings",
        "malformed",
        health.alias("health"),
        nullif("original.message_id", "message_id").alias("copy_of"),
    )


def audit_header_layouts(files: DataFrame) -> DataFrame:
    """Report each distinct header layout, its missing columns and whether positional parsing is safe."""
    layouts = files.groupBy(
        array_join(parse_header_names(col("file_text")), ",").alias("layout")
    ).agg(
        count("*").alias("file_count"),
        F.min("modified_time").alias("first_seen"),
        F.max("modified_time").alias("last_seen"),
    )
    column_names = split("layout", ",")
    return layouts.withColumns(
        {
            "missing_names": missing_header_names(column_names),
            "positional": F.slice(column_names, 1, len(HEADER_NAMES))
            == lit(list(HEADER_NAMES)),
        }
    )


def reconcile_measurements(
    archived_readings: DataFrame, stored_readings: DataFrame
) -> DataFrame:
    """Count archive-only, stored-only, matching and mismatched measurements per segment and date."""

    def tag_source(readings: DataFrame, is_archive: bool) -> DataFrame:
        flags = lit(is_archive).alias("archived"), lit(not is_archive).alias("stored")
        return readings.select(*MEASUREMENT_KEY, "speed", *flags)

    source_flag_aggs = bool_or("archived").alias("archived"), bool_or("stored").alias(
        "stored"
    )
    in_both_sources = col("archived") & col("stored")
    return (
        tag_source(archived_readings, True)
        .union(tag_source(stored_readings, False))
        .groupBy(*MEASUREMENT_KEY, "speed")
        .agg(*source_flag_aggs)
        .groupBy(*MEASUREMENT_KEY)
        .agg(*source_flag_aggs, bool_and(in_both_sources).alias("same_speeds"))
        .groupBy("segment_id", ntz_to_date("last_update").alias("update_date"))
        .agg(
            count_if(~col("stored")).alias("only_archive"),
            count_if(~col("archived")).alias("only_stored"),
            count_if("same_speeds").alias("agreeing"),
            count_if(in_both_sources & ~col("same_speeds")).alias("differing"),
        )
    )


def line_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored topic's daily line counts by processing outcome."""
    return account_for_lines(Dataset(spark, data_dir).messages(), QUERY_CLOCK)


def snapshot_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored message's health to detect failed fetches, truncation and duplicate payloads."""
    return grade_messages(Dataset(spark, data_dir).messages())


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header layouts found in the landed files."""
    return audit_header_layouts(Dataset(spark, data_dir).snapshot_files())


def archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the text archive with the typed history."""
    dataset = Dataset(spark, data_dir)
    archive = dataset.archive()
    stored_readings = dataset.readings()
    with bounded_tasks(archive, stored_readings):
        reconciliation = reconcile_measurements(
            extract_readings(archive, "line_text"), stored_readings
        )
        return save(
            reconciliation, create_scratch_folder(spark, "archive_reconciliation")
        )
