"""Maintenance for continuously loaded tables: partition retention and small-file compaction.

Each date partition is compacted into a new folder before its location is switched, so readers see either
all old files or all new ones. A manifest in the new folder lists the files it replaces. Any other file in
the old folder was appended concurrently and is copied over before the switch, after it, and on the next run.
No files are deleted; `superseded_folders` lists the folders that the table no longer references.
"""

import math
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from roadflow.folders import Folder
from roadflow.functions.times import DAY, to_utc
from roadflow.rules import DEFAULT_RULES, Rules
from roadflow.sinks.tables import Table

EXPIRED = "expired"
COMPACTED = "compacted"
OPEN = "open"
_COMPACTION_MANIFEST = "_replaces.json"


def get_partition_file_stats(table: Table) -> DataFrame:
    """Return each partition's row count, non-empty file count and maximum rows per file (`fullest`)."""
    rows_per_file_df = (
        table.spark.table(table.name)
        .groupBy(*table.partitioning, "_metadata.file_path")
        .count()
    )
    return rows_per_file_df.groupBy(*table.partitioning).agg(
        F.sum("count").alias("rows"),
        count("*").alias("files"),
        F.max("count").alias("fullest"),
    )


def _recover_concurrent_appends(compacted_dir: Folder) -> None:
    if (compacted_dir / _COMPACTION_MANIFEST).exists():
        manifest = (compacted_dir / _COMPACTION_MANIFEST).read_json()
        source_dir = Folder(compacted_dir.spark, manifest["folder"])
        for name in set(source_dir.data_files()) - {
            *manifest["files"],
            *compacted_dir.data_files(),
        }:
            (source_dir / name).copy_into(compacted_dir)


def _compact_partition(
    table: Table, partition: str, num_tasks: int, file_rows: int
) -> None:
    source_dir = table.location(partition)
    file_names = source_dir.data_files()
    reader = table.spark.read.schema(table.read().drop(*table.partitioning).schema)
    df = reader.parquet(*((source_dir / name).path for name in file_names))
    with table.replacing() as version_dir:
        compacted_dir = version_dir / partition
        df.coalesce(num_tasks).write.option("maxRecordsPerFile", file_rows).parquet(
            compacted_dir.path
        )
        (compacted_dir / _COMPACTION_MANIFEST).write_json(
            {"folder": source_dir.path, "files": file_names}
        )
        _recover_concurrent_appends(compacted_dir)
    _recover_concurrent_appends(compacted_dir)


def keep_up(
    spark: SparkSession,
    database: str,
    table: str,
    clock: datetime | None = None,
    retention: timedelta | None = None,
    file_rows: int = 1_000_000,
    rules: Rules = DEFAULT_RULES,
) -> dict[date, str]:
    """Expire partitions older than `retention`, if given, and compact closed partitions.

    The table must be partitioned by a UTC date. A partition closes `rules.lateness` after its day ends.
    A compacted partition has at most `file_rows` rows per file and no more files than it would need if
    each were half full; partitions already within these limits are not rewritten. Returns the status of
    each non-empty date. Concurrent loads are safe, but concurrent maintenance runs are not.
    """
    target = Table(spark, database, table)
    now = to_utc(clock or datetime.now(UTC))
    if [dict(target.read().dtypes)[column] for column in target.partitioning] != [
        "date"
    ]:
        raise ValueError(f"{target.name} is not partitioned by one date")
    for partition in target.partitions():
        _recover_concurrent_appends(target.location(partition))
    spark.catalog.refreshTable(target.name)

    statuses = {}
    for day, row_count, file_count, largest_file_rows in (
        get_partition_file_stats(target).dropna().collect()
    ):
        if retention is not None and day < (now - retention).date():
            statuses[day] = EXPIRED
        elif now < datetime.combine(day + DAY, time.min, UTC) + rules.lateness:
            statuses[day] = OPEN
        else:
            statuses[day] = COMPACTED
            if largest_file_rows > file_rows or file_count > math.ceil(
                2 * row_count / file_rows
            ):
                # Compaction does not shuffle. Even with skew, each task writes at most one partially
                # filled file, so this task count keeps the file count within the limit above.
                num_tasks = math.ceil(row_count / file_rows)
                _compact_partition(
                    target, f"{target.partitioning[0]}={day}", num_tasks, file_rows
                )
    if expired_days := [day for day, status in statuses.items() if status == EXPIRED]:
        target.replace(target.read().limit(0), emptied=expired_days)
    spark.catalog.refreshTable(target.name)
    return dict(sorted(statuses.items()))


def superseded_folders(
    spark: SparkSession,
    database: str,
    table: str,
    older_than: timedelta = timedelta(days=2),
) -> list[str]:
    """List folders whose data files were superseded more than `older_than` ago, for manual cleanup."""
    target = Table(spark, database, table)
    active_paths = {
        target.location(partition).path for partition in target.partitions() or [""]
    }
    latest, superseded = {}, []
    for version in target.layers(older_than):
        superseded += [
            latest[partition] for partition in version if partition in latest
        ]
        latest |= version
    # Exclude the table's root folder, since it also contains the later versions.
    unreferenced = (
        folder
        for folder in superseded
        if folder.path not in {*active_paths, target.folder.path}
    )
    return [folder.path for folder in unreferenced if folder.data_files()]
