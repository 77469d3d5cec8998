"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    md5,
    sequence,
    shiftrightunsigned,
    transform,
    unhex,
    when,
)


def to_valid_utf8(column: str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def row_key() -> Column:
    """Return a non-null, 16-byte hash key that identifies a document by its id and text."""
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    return unhex(md5(concat_ws(":", doc_id, col("text").cast("string"))))


def hash_to_uniform(digest: Column) -> Column:
    """Map a 64-bit hash to [0, 1). Unlike a random number, it is deterministic across task retries."""
    return shiftrightunsigned(digest, 11) / float(1 << 53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    A named column does not guarantee this: the optimizer inlines its expression into filters and array
    functions, where it would be re-evaluated for every element.
    """
    return transform(array(value), lambda x: body(x))[0]


def indices(count: Column) -> Column:
    """Return an array from 0 to `count` - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
