"""Declarative field lists that define both a table's schema and its column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    concat_ws,
    expr,
    lit,
    when,
)
from pyspark.sql.types import StructType

from roadflow.operators.screening import reject_rows


class FieldMode(StrEnum):
    REQUIRED = "required"
    NULLABLE = "nullable"
    REPEATED = "repeated"


@dataclass(frozen=True, eq=False)
class Field:
    """The definition of a table column.

    Attributes:
        name: The column name.
        type: The Spark SQL type, or the element type for a repeated field.
        value: Any expression over the input row, including its `window`, as a Column or SQL string.
            Defaults to the input column of the same name.
        mode: Rows with a null in a required field are rejected. A repeated field is an array that
            may be empty but is never null and contains no nulls.
    """

    name: str
    type: str
    value: Column | str | None = None
    mode: FieldMode = FieldMode.REQUIRED

    def __post_init__(self) -> None:
        if self.mode not in tuple(FieldMode):
            raise ValueError(f"field {self.name} has the unknown mode {self.mode!r}")

    @property
    def column_type(self) -> str:
        return f"array<{self.type}>" if self.mode == FieldMode.REPEATED else self.type

    def column(self) -> Column:
        """Return the field's expression, cast to its declared type."""
        value = f"`{self.name}`" if self.value is None else self.value
        typed = (expr(value) if isinstance(value, str) else value).cast(
            self.column_type
        )
        if self.mode == FieldMode.REPEATED:
            return coalesce(array_compact(typed), array().cast(self.column_type))
        return typed


def table_schema(fields: Sequence[Field]) -> StructType:
    """Build the schema. Modes are also stored as comments, since the catalog drops NOT NULL for Parquet."""
    names = [field.name.lower() for field in fields]
    if not names or len(set(names)) < len(names):
        raise ValueError("a field list needs at least one field and no name twice")
    schema = StructType.fromDDL(
        ", ".join(f"`{field.name}` {field.column_type}" for field in fields)
    )
    for field, struct_field in zip(fields, schema):
        struct_field.nullable = field.mode == FieldMode.NULLABLE
        struct_field.metadata = {"comment": str(field.mode)}
    return schema


def project_fields(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Select the columns defined by `fields`."""
    return df.select(*(field.column().alias(field.name) for field in fields))


def _missing_required_names(fields: Sequence[Field]) -> list[Column]:
    required = (field for field in fields if field.mode == FieldMode.REQUIRED)
    return [when(field.column().isNull(), field.name) for field in required]


def missing_fields(fields: Sequence[Field]) -> Column:
    """Return the names of the required fields that are null in each row, in declaration order."""
    return array_compact(array(*_missing_required_names(fields)).cast("array<string>"))


def has_missing_required(fields: Sequence[Field]) -> Column:
    """Check whether any required field is null, in a form that supports Parquet predicate pushdown."""
    any_missing = lit(False)
    for field in fields:
        if field.mode == FieldMode.REQUIRED:
            any_missing |= field.column().isNull()
    return any_missing


def enforce_schema(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Reject rows with a missing required value, since Parquet tables do not enforce NOT NULL."""
    missing_names = concat_ws(", ", *_missing_required_names(fields))
    return reject_rows(
        df, when(missing_names != "", concat(lit("missing: "), missing_names))
    )
