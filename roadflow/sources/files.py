"""Read whole snapshot files and line-based text archives, and restore both from tables.

A snapshot file's landing time is its modification time. Object stores do not preserve it on copy,
so restored files are named `landed@<microseconds>@<escaped name>`, and the readers parse the timestamp
and original name from any path in that format. An escaped name can exceed the file system's name length
limit, so long names are split into nested path components prefixed with `@`.
"""

import os
import posixpath
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract,
    replace,
    substring_index,
    timestamp_micros,
    timestamp_millis,
    try_url_decode,
    unix_micros,
    when,
    xxhash64,
)

from roadflow.folders import Folder
from roadflow.functions.text import BYTE_ORDER_MARK, normalize_line_endings
from roadflow.sources.messages import (
    DEFAULT_READ_OPTIONS,
    StreamReadOptions,
    Reader,
    require_source,
)

_TIMESTAMPED_PATH_PATTERN = r"/landed@(-?\d{1,18})@([^/]*(?:/@[^/]*)*)\z"
_MAX_NAME_PART_LENGTH = 200
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_EMPTY_FILE_BATCH_SIZE = 100_000


def _scan_binary_files(spark: SparkSession, reader: Reader, source: str) -> DataFrame:
    return reader.load(
        require_source(spark, source),
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
    )


def _decode_files(files: DataFrame) -> DataFrame:
    """Return each file's name, landing time, decoded text, `path` and `stored_time`.

    The name and landing time are parsed from the path if it is timestamped. Invalid UTF-8 bytes are
    replaced with U+FFFD so that a file truncated mid-character does not fail the job.
    """
    path = col("path")
    parsed_time = timestamp_micros(
        regexp_extract(path, _TIMESTAMPED_PATH_PATTERN, 1).try_cast("bigint")
    )
    parsed_name = try_url_decode(
        replace(regexp_extract(path, _TIMESTAMPED_PATH_PATTERN, 2), lit("/@"))
    )
    name = coalesce(
        when(path.rlike(_TIMESTAMPED_PATH_PATTERN), parsed_name),
        substring_index(path, "/", -1),
    )
    return files.select(
        name.alias("file_name"),
        coalesce(parsed_time, "modificationTime").alias("modified_time"),
        make_valid_utf8(col("content").cast("string")).alias("file_text"),
        path,
        col("modificationTime").alias("stored_time"),
    )


def read_files(spark: SparkSession, source: str) -> DataFrame:
    """Read `file_name`, `modified_time` and `file_text` for the files in a folder or matching a glob.

    Spark's scans skip zero-length files. Use `read_landing_folder` to include them.
    """
    return _decode_files(_scan_binary_files(spark, spark.read, source)).drop(
        "path", "stored_time"
    )


def read_file_stream(
    spark: SparkSession,
    source: str,
    read_options: StreamReadOptions = DEFAULT_READ_OPTIONS,
) -> DataFrame:
    """Streaming version of `read_files` that reads each new file once."""
    return _decode_files(
        _scan_binary_files(spark, read_options.reader(spark), source)
    ).drop("path", "stored_time")


def read_landing_folder(
    spark: SparkSession, folder: str, temp_folder: Folder
) -> DataFrame:
    """Like `read_files`, but include empty files and each file's `path` and file system `stored_time`.

    A file is opened only if its text is used and its `stored_time` passes the filters. Names starting
    with `_` or `.` are hidden, so a poller can write to a hidden name and rename the file once it is
    complete. The list of empty files is staged in `temp_folder` in batches of bounded size.
    """
    non_empty_files = _scan_binary_files(spark, spark.read, folder)
    staging = temp_folder.fresh()
    empty_file_iter = Folder(spark, folder).empty_files()
    while batch := list(islice(empty_file_iter, _EMPTY_FILE_BATCH_SIZE)):
        entries = pa.table(list(map(list, zip(*batch))), names=["path", "millis"])
        spark.createDataFrame(entries).coalesce(1).write.mode("append").parquet(
            staging.path
        )
    empty_files = spark.read.schema("path string, millis bigint").parquet(staging.path)
    return _decode_files(
        non_empty_files.union(
            empty_files.select("path", timestamp_millis("millis"), lit(0), lit(b""))
        )
    )


def snapshots_to_messages(files: DataFrame) -> DataFrame:
    """Convert each file to one message, with every line terminated by LF."""
    text = col("file_text")
    needs_newline = (text != "") & ~text.endswith("\n") & ~text.endswith("\r")
    return files.select(
        col("file_name").alias("message_id"),
        col("modified_time").alias("publish_time"),
        concat(
            normalize_line_endings(text), when(needs_newline, "\n").otherwise("")
        ).alias("payload"),
    )


def read_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read non-empty lines of text files as `file_name` and `line_text`. Large files are read in splits."""
    lines = spark.read.text(require_source(spark, source), recursiveFileLookup=True)
    return lines.filter(col("value") != "").select(
        col("_metadata.file_name").alias("file_name"), col("value").alias("line_text")
    )


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and a path within it, for use on executors."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )


def _timestamped_path(name: str, landing_micros: int) -> str:
    escaped = quote(name, safe="")
    parts = (
        escaped[start : start + _MAX_NAME_PART_LENGTH]
        for start in range(0, len(escaped), _MAX_NAME_PART_LENGTH)
    )
    return f"landed@{landing_micros}@{'/@'.join(parts)}"


def restore_files(
    files: DataFrame, folder: Folder, subfolder: Column | None = None
) -> None:
    """Write rows of `file_name`, `modified_time` and `file_text` as files, byte for byte.

    By default, files are hash-partitioned into subfolders by name. Each path depends only on its row,
    so task retries are idempotent.
    """
    root_uri = folder.make().qualified()
    if subfolder is None:
        parallelism = files.sparkSession.sparkContext.defaultParallelism
        files = files.repartition(parallelism, "file_name")
        subfolder = pmod(xxhash64("file_name"), 2 * parallelism)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = _open(root_uri)
        for batch in batches:
            rows = batch.to_pylist()
            paths = [
                f"{root_path}/{r['subfolder']}/{_timestamped_path(r['file_name'], r['landed'])}"
                for r in rows
            ]
            for parent in set(map(posixpath.dirname, paths)):
                filesystem.create_dir(parent)
            for row, path in zip(rows, paths):
                with filesystem.open_output_stream(path, compression=None) as stream:
                    stream.write(row["content"])
                if isinstance(filesystem, fs.LocalFileSystem):
                    os.utime(path, ns=(row["landed"] * 1_000,) * 2)
            yield pa.RecordBatch.from_pydict({"files": [batch.num_rows]})

    files.select(
        "file_name",
        subfolder.cast("string").alias("subfolder"),
        unix_micros("modified_time").alias("landed"),
        col("file_text").cast("binary").alias("content"),
    ).mapInArrow(write_partition, "files bigint").write.format("noop").mode(
        "append"
    ).save()


def restore_archive(lines: DataFrame, folder: Folder) -> None:
    """Write the `line_text` of archived rows as text files."""
    text = col("line_text")
    # Prepend a newline: a byte order mark at the very start of a file would be stripped on read.
    bom_safe_text = when(
        text.startswith(BYTE_ORDER_MARK), concat(lit("\n"), text)
    ).otherwise(text)
    lines.select(bom_safe_text).write.text(folder.path)
