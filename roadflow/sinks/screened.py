"""Sink that routes valid rows to a target table and rejected rows to its quarantine table."""

from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from roadflow.operators.fields import (
    Field,
    FieldMode,
    enforce_schema,
    project_fields,
    table_schema,
)
from roadflow.operators.screening import REASON, refused
from roadflow.session import temporary_settings
from roadflow.sinks.tables import ROWS, ROWS_FOLDER, SIDE, Table

OnInvalid = Literal["quarantine", "fail"]

# Source metadata and rejection reason for quarantined rows. Each job populates the fields it has.
_LINEAGE_FIELDS = (
    Field("message_id", "string", mode=FieldMode.NULLABLE),
    Field("file_name", "string", mode=FieldMode.NULLABLE),
    Field("publish_time", "timestamp", mode=FieldMode.NULLABLE),
    Field("line_no", "int", mode=FieldMode.NULLABLE),
    Field("line_text", "string", mode=FieldMode.NULLABLE),
    Field(REASON, "string", mode=FieldMode.NULLABLE),
)

# Concurrent writers let a task keep valid and rejected output files open, avoiding a sort before the write.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "5"}


class InvalidRowError(ValueError):
    """Raised when a job encounters an invalid row under the "fail" policy."""


def _validate_policy(on_invalid: OnInvalid) -> OnInvalid:
    if on_invalid not in get_args(OnInvalid):
        raise ValueError(
            f'on_invalid must be "quarantine" or "fail", not {on_invalid!r}'
        )
    return on_invalid


def enforce_invalid_row_policy(validated_df: DataFrame, on_invalid: OnInvalid) -> None:
    """Raise `InvalidRowError` if the policy is "fail" and any row was rejected."""
    if _validate_policy(on_invalid) == "fail" and (
        rejected_row := refused(validated_df).first()
    ):
        raise InvalidRowError(f"{rejected_row.reason}: {rejected_row.asDict()}")


def quarantine_table_name(table: str) -> str:
    return f"{table}_quarantine"


class QuarantiningSink:
    """Sink for a table defined by `fields` and a quarantine table that adds lineage and rejection reason.

    Rows rejected for a reason in `tolerated` are quarantined even under the "fail" policy. If the table
    does not exist, it is created with the partition columns in `by`.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        table: str,
        fields: Sequence[Field],
        on_invalid: OnInvalid = "quarantine",
        tolerated: Sequence[str] = (),
        by: Sequence[str] = (),
    ) -> None:
        self._on_invalid = _validate_policy(on_invalid)
        self._tolerated = list(tolerated)
        self._fields = fields
        field_names = {field.name for field in fields}
        if field_names & {REASON, SIDE}:
            raise ValueError(f"the field names {REASON} and {SIDE} are reserved")
        self._origin = [
            field for field in _LINEAGE_FIELDS if field.name not in field_names
        ]
        nullable_fields = [
            Field(field.name, field.column_type, mode=FieldMode.NULLABLE)
            for field in fields
        ]
        self._quarantine_schema = table_schema([*nullable_fields, *self._origin])
        self.table = Table(spark, database, table, table_schema(fields), by)
        self.quarantine = Table(
            spark,
            database,
            quarantine_table_name(table),
            self._quarantine_schema,
            self.table.partitioning,
        )
        if self.quarantine.partitioning != self.table.partitioning:
            raise ValueError(
                f"{self.quarantine.name} must be partitioned like {self.table.name}"
            )

    def write(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append one batch. Rows missing a required value are rejected along with those rejected upstream.

        A single job partitions the output into valid and rejected folders, and the rejected folder is then
        moved to the quarantine table. This avoids recomputing or caching the input.
        """
        missing_cols = {
            f.name: lit(None).cast(f.type)
            for f in self._origin
            if f.name not in df.columns
        }
        validated_df = enforce_schema(df.withColumns(missing_cols), self._fields)
        route = when(col(REASON).isNull(), ROWS).otherwise("refused")
        routed_df = project_fields(
            validated_df, [*self._fields, *self._origin]
        ).withColumn(SIDE, route)

        with self.table.loading(load_id) as staging_dir, self.quarantine.loading(
            load_id
        ) as quarantine_dir:
            with temporary_settings(df.sparkSession, _CONCURRENT_WRITERS_CONF):
                routed_df.write.mode("append").partitionBy(
                    SIDE, *self.table.partitioning
                ).parquet(staging_dir.path)
            (staging_dir / f"{SIDE}=refused").make().move_to(
                quarantine_dir / ROWS_FOLDER
            )
            if self._on_invalid == "fail":
                reader = df.sparkSession.read.schema(self._quarantine_schema)
                rejected_df = reader.parquet((quarantine_dir / ROWS_FOLDER).path)
                enforce_invalid_row_policy(
                    rejected_df.filter(~col(REASON).isin(self._tolerated)), "fail"
                )
