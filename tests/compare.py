"""Compare Spark and DuckDB results by column names, types and rows, ignoring row order."""

import math
from datetime import date

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from roadflow.sources.dataset import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir` and any additional Arrow tables."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        for name, arrow_table in extra_tables.items():
            connection.register(name, arrow_table)
        return pa.table(connection.sql(sql))


def _normalize_type(data_type: pa.DataType) -> object:
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return {field.name: _normalize_type(field.type) for field in data_type}
    if pa.types.is_timestamp(data_type):
        return "instant" if data_type.tz else "clock reading"
    return str(data_type)


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, dict | list | tuple):
        elements = value.values() if isinstance(value, dict) else value
        return (1, [_sort_key(element) for element in elements])
    if isinstance(value, float):
        return (1, f"{value + 0.0:.6e}")
    return (1, value.isoformat() if isinstance(value, date) else value)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if _normalize_type(column.type) == "instant"
            else column
        )
        for column in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    schemas = [
        [(field.name, _normalize_type(field.type)) for field in t.schema]
        for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns differ: {schemas}"
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
