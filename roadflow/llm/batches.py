"""Utilities for processing Arrow batches in size-limited chunks inside tasks.

Variable-length lists are represented as a flat array plus *offsets*: list `i` is
`values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from roadflow.session import get_missing_settings

S = TypeVar("S")
T = TypeVar("T")

# Spark's default suits narrow rows. Text processing needs many times the batch size in memory.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Reduce the session's Arrow batch size unless it has been set explicitly."""
    for key, value in get_missing_settings(spark, _BATCH_SETTINGS).items():
        spark.conf.set(key, value)


def broadcast_with_worker_cache(
    spark: SparkSession, factory: Callable[[S], T], source: S
) -> Callable[[], T]:
    """Broadcast `source` (plain data of bounded size) and return a task-side getter for `factory(source)`.

    Python workers retain broadcast values across tasks, so each worker builds the result only once.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["source"])
        return cache["built"]

    return get_or_build


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list; 0 for nulls."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def pieces(lengths: np.ndarray, max_size: int, max_rows: int = 4096) -> Iterator[slice]:
    """Yield slices of up to `max_rows` values and `max_size` total length. Oversized values get their own."""
    offsets = lengths_to_offsets(lengths)
    start = 0
    while start < len(lengths):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def iter_with_memory_release(batches: Iterator[T]) -> Iterator[T]:
    """Yield a task's batches, then release unused Arrow memory, since the worker outlives the task."""
    yield from batches
    pa.default_memory_pool().release_unused()


def make_chunked_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_size: int,
    max_rows: int = 4096,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to size-limited chunks, never splitting a string or list."""
    configure_arrow_batch_size(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_with_memory_release(batches):
            for chunk in pieces(get_lengths(batch), max_size, max_rows):
                yield func(batch[chunk])

    return arrow_udf(apply, return_type)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists and their offsets."""
    return lists.flatten().to_numpy(), lengths_to_offsets(get_lengths(lists))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
