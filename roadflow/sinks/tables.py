"""Fault-tolerant, retry-safe writes to plain Parquet tables.

Rows are first staged in a hidden folder. An append then moves the completed files into the table, while an
overwrite sets the table or partition locations to that folder. Tables have only their declared columns,
regardless of who created them. Tables created here are managed and can be removed with `DROP TABLE`. If only
the catalog entry is lost, as with the in-memory catalog between sessions, the existing files are recovered.
"""

import re
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from roadflow.folders import Folder, ManagedFolder, is_older_than
from roadflow.session import cached
from roadflow.sinks import catalog
from roadflow.sinks.catalog import identifier, quote_literal, partition_clause

# The staging subfolder that holds a write's rows. It is named like a partition so that one job can write
# both it and a sibling folder for another table.
SIDE, ROWS = "_side", "rows"
ROWS_FOLDER = f"{SIDE}={ROWS}"
VERSION_RETENTION = timedelta(hours=1)


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


class Table:
    """Handle to the Parquet table `database.table`.

    If `schema` is given, an existing table is validated against it, and a missing table is created with
    the partition columns in `by`. An instance deletes only superseded versions that it wrote itself, and
    retains them for `keep` so that in-flight reads can finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        table: str,
        schema: StructType | str | None = None,
        by: Sequence[str] = (),
        keep: timedelta = VERSION_RETENTION,
    ) -> None:
        self.spark = spark
        self.name = catalog.qualified_table_name(database, table)
        self._keep = keep
        self._receipts: dict[str, ManagedFolder] = {}
        self._shown: dict[str, ManagedFolder] = {}
        self._retired: deque[tuple[datetime, ManagedFolder]] = deque()
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        is_new = schema is not None and not spark.catalog.tableExists(self.name)
        if is_new:
            catalog.create_database(spark, database)
            partition_ddl = (
                f"PARTITIONED BY ({', '.join(map(identifier, by))})" if by else ""
            )
            spark.sql(
                f"CREATE TABLE {self.name} ({schema.toDDL()}) USING parquet {partition_ddl}"
            )
        metadata = catalog.describe(spark, self.name)
        if (
            "parquet"
            not in f"{metadata.get('provider')} {metadata.get('serde_library')}".lower()
        ):
            raise ValueError(f"{self.name} is not a Parquet table")
        if (
            "num_buckets" in metadata
            or (Folder(spark, metadata["location"]) / "_spark_metadata").exists()
        ):
            raise ValueError(
                f"{self.name} is bucketed or has a file sink's log, so it cannot take new files"
            )
        actual_schema = spark.table(self.name).schema
        self._types = _column_types(schema or actual_schema)
        self._check(actual_schema)
        self.partitioning: list[str] = metadata.get("partition_columns", [])
        if by and list(by) != self.partitioning:
            raise ValueError(f"{self.name} is not partitioned by {', '.join(by)}")
        # Spark requires an empty location to create a managed table, so the data goes in a sibling folder.
        root_path = (
            metadata["location"] + ".data"
            if is_new
            else metadata["location"].partition("/_versions/")[0]
        )
        self.folder = Folder(spark, root_path)
        if is_new:
            self._point({"": self.folder.make()})
            self._point(
                {
                    path: folder
                    for version in self.layers()
                    for path, folder in version.items()
                }
            )

    def _check(self, schema: StructType) -> None:
        if mismatched_cols := sorted(
            {name for name, _ in _column_types(schema).items() ^ self._types.items()}
        ):
            raise ValueError(
                f"columns do not match table {self.name}: {', '.join(mismatched_cols)}"
            )

    def _conform(self, rows: DataFrame) -> DataFrame:
        self._check(rows.schema)
        return rows.select(*map(identifier, self._types))

    def _partitions_in(self, folder: Folder) -> dict[str, Folder]:
        paths = [""]
        for column in self.partitioning:
            children = (
                (path, name) for path in paths for name in (folder / path).names()
            )
            paths = [
                f"{path}/{name}".lstrip("/")
                for path, name in children
                if name.startswith(f"{column}=")
            ]
        return {path: folder / path for path in paths}

    def _point(self, folders: Mapping[str, Folder]) -> None:
        locations = {
            path: f"LOCATION {quote_literal(folder.path)}"
            for path, folder in folders.items()
        }
        registered = {"", *self.partitions()}
        if new_specs := [
            f"{partition_clause(path)} {locations[path]}"
            for path in locations.keys() - registered
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(new_specs)}"
            )
        for path in locations.keys() & registered:
            self.spark.sql(
                f"ALTER TABLE {self.name} {partition_clause(path)} SET {locations[path]}"
            )

    def partitions(self) -> list[str]:
        """List the table's partition paths, such as `day=2024-03-04`."""
        partition_rows = (
            self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
            if self.partitioning
            else []
        )
        return [row[0] for row in partition_rows]

    def location(self, partition: str = "") -> Folder:
        return Folder(
            self.spark, catalog.describe(self.spark, self.name, partition)["location"]
        )

    def layers(self, older_than: timedelta = timedelta(0)) -> list[dict[str, Folder]]:
        """Return a partition-to-folder mapping for the base data, then one for each committed version."""
        versions = (
            v
            for v in (self.folder / "_versions").finished()
            if is_older_than(v, older_than)
        )
        return [
            self._partitions_in(root)
            for root in (self.folder, *(v / ROWS for v in versions))
        ]

    def read(self) -> DataFrame:
        return self._conform(self.spark.table(self.name))

    @contextmanager
    def loading(self, load_id: str | None = None) -> Iterator[ManagedFolder]:
        """Yield a staging folder and, on success, append its `ROWS_FOLDER` to the table.

        Loads are idempotent per `load_id`: the first committed attempt is used and its folder is kept as a
        commit marker, so retries only finish moving its files. An id of the form `<series>@<step>` removes
        the previous marker in that series.
        """
        if load_id is not None and not re.fullmatch(
            r"[\w.-]+(@\w+)?", load_id, re.ASCII
        ):
            raise ValueError(
                f"a load id may hold only letters, digits, _, . and -: {load_id!r}"
            )
        loads_dir = self.folder / "_loads"
        prefix = f"{load_id or ''}+"
        with loads_dir.writing(prefix) as staging_dir:
            yield staging_dir
        committed_dir = loads_dir.finished(prefix)[0] if load_id else staging_dir
        staged_partitions = self._partitions_in(committed_dir / ROWS_FOLDER)
        self._point(
            {
                path: self.folder / path
                for path in staged_partitions.keys() - {"", *self.partitions()}
            }
        )
        for path, folder in staged_partitions.items():
            target_dir = self.location(path).make()
            for file in folder.data_files(recursive=True):
                (folder / file).move_to(target_dir / re.sub("[/=]", "-", file))
        self.spark.catalog.refreshTable(self.name)

        if load_id is None or committed_dir.path != staging_dir.path:
            staging_dir.remove()
        elif "@" in load_id:
            series = load_id.partition("@")[0]
            if previous_marker := self._receipts.get(series):
                previous_marker.remove()
            self._receipts[series] = staging_dir

    def append(
        self, rows: DataFrame, load_id: str | None = None, apart: Column | None = None
    ) -> None:
        """Append rows idempotently per `load_id`. Each value of `apart` is written to separate files."""
        split_cols = {} if apart is None else {"part": apart}
        writer = (
            self._conform(rows)
            .withColumns(split_cols)
            .write.partitionBy(*self.partitioning, *split_cols)
        )
        with self.loading(load_id) as staging_dir:
            writer.parquet((staging_dir / ROWS_FOLDER).path)

    def append_missing(self, rows: DataFrame, key_cols: Sequence[str]) -> None:
        """Append rows whose key is not already in the table. Only the table's key columns are read."""
        self.append(
            rows.join(self.read().select(*key_cols), list(key_cols), "left_anti")
        )

    @contextmanager
    def replacing(self) -> Iterator[Folder]:
        """Yield a new version folder. On success, its partitions replace the matching table partitions."""
        with (self.folder / "_versions").writing() as version:
            yield version / ROWS
        staged_partitions = self._partitions_in(version / ROWS)
        self._point(staged_partitions)
        self.spark.catalog.refreshTable(self.name)

        tracked_versions = {version, *self._shown.values()}
        now = datetime.now(UTC)
        self._shown |= dict.fromkeys(staged_partitions, version)
        self._retired.extend(
            (now, folder) for folder in tracked_versions - set(self._shown.values())
        )
        while self._retired and now - self._retired[0][0] >= self._keep:
            self._retired.popleft()[1].remove()

    def replace(self, rows: DataFrame, emptied: Sequence[object] = ()) -> None:
        """Overwrite the whole table or, if it is partitioned, only the partitions present in `rows`.

        `rows` may be derived from the table itself. Partitions whose values are listed in `emptied` are
        overwritten even if they receive no rows.
        """
        rows = self._conform(rows)
        if self.partitioning:
            # Rebalance to write few files per partition while still splitting skewed partitions across tasks.
            rows = rows.hint("rebalance", *self.partitioning)
        with self.replacing() as version_dir:
            rows.write.partitionBy(*self.partitioning).parquet(version_dir.path)
            for value in emptied:
                (version_dir / f"{self.partitioning[0]}={value}").make()

    def merge(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite only the partitions affected by `rows` with `merge_fn(existing_rows, rows)`."""
        [partition_col] = self.partitioning
        with cached(rows):
            if partition_values := rows.agg(collect_set(partition_col)).first()[0]:
                self.replace(
                    merge_fn(
                        self.read().filter(col(partition_col).isin(partition_values)),
                        rows,
                    )
                )


def append_table(rows: DataFrame, database: str, table: str) -> Table:
    """Append `rows` to a table, creating it from their schema if it does not exist."""
    target = Table(rows.sparkSession, database, table, rows.schema)
    target.append(rows)
    return target


def replace_table(rows: DataFrame, database: str, table: str) -> Table:
    """Overwrite a table with `rows`, creating it from their schema if it does not exist."""
    target = Table(rows.sparkSession, database, table, rows.schema)
    target.replace(rows)
    return target
