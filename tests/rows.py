"""Builders for small test inputs. All streets, notices and feed text are synthetic."""

import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from roadflow import schemas

HEADER = ",".join(f'"{name}"' for name in schemas.HEADER_NAMES)
CLOCK = datetime(2024, 3, 18)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}
_SEGMENT_DEFAULTS = {
    "direction": "EB",
    "from_street": "Oak",
    "to_street": "Elm",
    "street": "55th",
    "street_heading": "W",
    "segment_length": 0.5,
    "start_latitude": 41.79,
    "start_longitude": -87.72,
    "end_latitude": 41.8,
    "end_longitude": -87.71,
}
_id_counter = count()


def clock(text: str) -> datetime:
    """A clock reading; a bare time of day is on 2024-03-17."""
    return datetime.fromisoformat(text if "-" in text else f"2024-03-17 {text}")


def instant(text: str) -> datetime:
    return clock(text).replace(tzinfo=UTC)


def make_line(**overrides: object) -> str:
    """Build a CSV feed line from valid defaults and the given field overrides."""
    defaults = {
        "comments": "",
        "last_update": "2024-03-17 11:50:19.0",
        "speed": 18,
        "segment_id": 1,
    }
    record = _SEGMENT_DEFAULTS | defaults | overrides
    return ",".join(f'"{record[name]}"' for name in schemas.FEED_COLUMNS)


def make_snapshot(*lines: str) -> str:
    return "".join(f"{line}\n" for line in (HEADER, *lines))


def make_message(published_at: str, *lines: str, **overrides: object) -> dict:
    metadata = {
        "message_id": f"m{next(_id_counter):06d}",
        "publish_time": instant(published_at),
    }
    return metadata | {"payload": make_snapshot(*lines)} | overrides


def reading(
    segment_id: int, measured_at: str, speed: int, published_at: str = "", **overrides
) -> dict:
    """Build a typed reading with a unique message ID. The publish time defaults to the measurement time."""
    record = {
        "segment_id": segment_id,
        "last_update": clock(measured_at),
        "speed": speed,
    }
    metadata = {"message_id": f"m{next(_id_counter):06d}", "line_no": 1, "comments": ""}
    return (
        _SEGMENT_DEFAULTS
        | record
        | metadata
        | {"publish_time": instant(published_at or measured_at)}
        | overrides
    )


def make_segment(
    segment_id: int, start: tuple, end: tuple, speed: int | None = 30, **overrides
) -> dict:
    coordinates = dict(zip(schemas.COORDINATES, (*start, *end)))
    return (
        _SEGMENT_DEFAULTS
        | coordinates
        | {"segment_id": segment_id, "speed": speed}
        | overrides
    )


def arrow(rows: Iterable[dict], schema: str) -> pa.Table:
    columns = (column.split() for column in schema.split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns),
    )


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: str = schemas.READINGS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(arrow(rows, schema), schema)


def write_rows(
    output_dir: Path, rows: Iterable[dict], schema: str, landed: str | None = None
) -> str:
    """Write a new Parquet file to `output_dir`, setting its modification time to `landed` if given."""
    output_dir.mkdir(parents=True, exist_ok=True)
    path = output_dir / f"part-{next(_id_counter):06d}.parquet"
    pq.write_table(arrow(rows, schema), path)
    if landed:
        os.utime(path, (instant(landed).timestamp(),) * 2)
    return str(output_dir)


def write_landing_file(path: Path, landed: str, content: str | bytes) -> None:
    """Simulate a poller by writing a file with its modification time set to `landed`."""
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    os.utime(path, (instant(landed).timestamp(),) * 2)


def values(df: DataFrame, *columns: str) -> Sequence:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows
