"""Consolidation of readings from all four sources into a single measurements table."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    bool_or,
    col,
    lit,
    min_by,
    struct,
    when,
)

from roadflow.operators.dedup import rejected_line_key
from roadflow.operators.fields import Field, FieldMode
from roadflow.operators.parsing import parse_text
from roadflow.operators.screening import (
    REASON,
    validate_readings,
    clear_accepted_line_text,
)
from roadflow.rules import DEFAULT_RULES, Rules
from roadflow.schemas import (
    ARRIVAL_ORDER,
    FEED_FIELDS,
    LINE_KEY,
    MEASUREMENT_KEY,
    REGISTER_COLUMNS,
)
from roadflow.session import bounded_tasks
from roadflow.sinks.catalog import read_table, create_scratch_database
from roadflow.sinks.screened import QuarantiningSink
from roadflow.sources.dataset import QUERY_CLOCK, Dataset

_LINE_IDENTITY_COLUMNS = ("origin", "file_name", *LINE_KEY, "line_text")
_LINEAGE_COLUMNS = ("file_name", *ARRIVAL_ORDER)


def union_and_dedup(
    sources: Mapping[str, DataFrame], key: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Union named sources of validated readings, keeping one complete row per `key` and per rejected line.

    Keeps the first row by `order`, or an arbitrary row if no order is given. `origin` names its source,
    `sources` lists all sources containing the key, and `disputed` flags conflicting speeds. This uses a
    single aggregation, so each task shuffles at most one row per key.
    """
    labelled = (df.withColumn("origin", lit(name)) for name, df in sources.items())
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), labelled
    )
    line_key = rejected_line_key(
        combined, [name for name in _LINE_IDENTITY_COLUMNS if name in combined.columns]
    )
    selected_row = (
        min_by(struct("*"), struct(*order)) if order else any_value(struct("*"))
    )
    source_names = (
        when(bool_or(col("origin") == name), name) for name in sorted(sources)
    )
    return (
        combined.groupBy(*key, line_key)
        .agg(
            selected_row.alias("kept"),
            array_compact(array(*source_names)).alias("sources"),
            (F.min("speed") != F.max("speed")).alias("disputed"),
        )
        .select("kept.*", "sources", "disputed")
    )


def clear_unused_lineage(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Clear lineage columns not in `required_columns`, except on rows that may be quarantined.

    Ids and arrival times compress poorly, so they add more shuffle data than their length suggests.
    """
    unused_columns = {
        name for name in df.columns if name not in map(str.lower, required_columns)
    }
    may_be_rejected = col(REASON).isNotNull() | col("speed").isNull()
    lineage = {
        name: when(may_be_rejected, col(name))
        for name in _LINEAGE_COLUMNS
        if name in unused_columns
    }
    return df.withColumns(lineage).drop(*unused_columns & {"modified_time"})


def consolidate(
    messages: DataFrame,
    files: DataFrame,
    archive: DataFrame,
    readings: DataFrame,
    database: str,
    table: str,
    key: Sequence[str] = MEASUREMENT_KEY,
    order: Sequence[str] = (),
    clock: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Write deduplicated measurements from the topic, landed files, archive and history to a new table.

    Text is parsed by position. Malformed lines and rows with unset values are quarantined with their `origin`.
    Rerunning against the same table is idempotent.
    """
    text_sources = {
        "topic": (messages, "payload"),
        "files": (files, "file_text"),
        "archive": (archive, "line_text"),
    }
    sources = {
        name: clear_accepted_line_text(
            validate_readings(parse_text(df, column), clock, rules)
        )
        for name, (df, column) in text_sources.items()
    }
    sources["history"] = validate_readings(readings, clock, rules)
    sources = {
        name: clear_unused_lineage(df, [*key, *order]) for name, df in sources.items()
    }
    field_types = {field.name: field.type for field in FEED_FIELDS}
    fields = [
        Field(name, field_types[name], mode=FieldMode.NULLABLE)
        for name in (*REGISTER_COLUMNS, "comments")
    ]
    fields += [
        Field("origin", "string"),
        Field("sources", "string", mode=FieldMode.REPEATED),
    ]
    sink = QuarantiningSink(
        readings.sparkSession, database, table, [*fields, Field("disputed", "boolean")]
    )
    with bounded_tasks(messages, files, archive, readings):
        sink.write(union_and_dedup(sources, key, order), load_id="consolidated")


def source_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated valid measurements from all four sources, with their source names."""
    dataset = Dataset(spark, data_dir)
    database = create_scratch_database(spark, "source_consolidation")
    inputs = (
        dataset.messages(),
        dataset.snapshot_files(),
        dataset.archive(),
        dataset.readings(),
    )
    consolidate(*inputs, database, "measurements", clock=QUERY_CLOCK)
    return read_table(spark, database, "measurements")
