"""Windowing, watermarking and deduplication for streaming DataFrames."""

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct, timestamp_micros, unix_micros

from roadflow.functions.times import format_duration
from roadflow.operators.dedup import assign_window, rejected_line_key
from roadflow.rules import DEFAULT_RULES
from roadflow.schemas import MEASUREMENT_KEY


def with_watermark(stream: DataFrame, delay: timedelta) -> DataFrame:
    """Set a watermark that lags the maximum `publish_time` by `delay`."""
    return stream.withWatermark("publish_time", format_duration(delay))


def with_expiring_window(
    stream: DataFrame,
    size: timedelta = DEFAULT_RULES.window,
    lateness: timedelta = DEFAULT_RULES.lateness,
) -> DataFrame:
    """Add a `window` that expires once the maximum publish time is `lateness` past its end.

    A stateful operator keyed on it drops rows in expired windows and evicts their state. Apply it
    to messages before parsing so that even an empty message advances the watermark.
    """
    windowed_df = assign_window(with_watermark(stream, lateness), size)
    # A stateful operator allows only one event-time column, so strip the watermark metadata from publish_time.
    return windowed_df.withColumn(
        "publish_time", timestamp_micros(unix_micros("publish_time"))
    )


def _first_occurrence_mask(keys: pa.Array) -> pa.Array:
    key_table = pa.Table.from_struct_array(keys).flatten()
    row_indices = np.arange(len(keys))
    groups = key_table.append_column("_row", [row_indices]).group_by(
        key_table.column_names, use_threads=False
    )
    return pa.array(
        np.isin(row_indices, groups.aggregate([("_row", "min")])["_row_min"])
    )


def drop_repeats(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on a key that may be heavily skewed.

    Streaming `dropDuplicates` sends all rows for a key to one task, so duplicates within each Arrow batch
    are dropped before the shuffle. Only the key columns are sent to Python.
    """
    is_first = arrow_udf(_first_occurrence_mask, "boolean").asNondeterministic()
    return stream.filter(is_first(struct(*key))).dropDuplicates(list(key))


def dedup_stream(
    windowed_df: DataFrame, key: Sequence[str] = MEASUREMENT_KEY
) -> DataFrame:
    """Emit one reading per `window` and key as soon as it arrives. Each rejected line is emitted once."""
    keyed_df = windowed_df.withColumn("_refused_line", rejected_line_key(windowed_df))
    return drop_repeats(keyed_df, ["window", *key, "_refused_line"]).drop(
        "_refused_line"
    )
