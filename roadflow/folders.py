"""Utilities for folders and shared scratch space on any file system Spark is configured for."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

_FINISHED = "_FINISHED"
_HIDDEN_PREFIXES = ("_", ".")
_NAME_TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S_%f"


def generate_unique_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{datetime.now(UTC):{_NAME_TIMESTAMP_FORMAT}}_{uuid.uuid4().hex[:8]}"


def is_older_than(folder: Folder, age: timedelta) -> bool:
    """Return whether the folder was named by `generate_unique_name` more than `age` ago."""
    return folder.name < f"{datetime.now(UTC) - age:{_NAME_TIMESTAMP_FORMAT}}"


class Folder:
    """A path on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, path = self._locate()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether the path exists or, for a glob pattern, has any matches."""
        fs, path = self._locate()
        return fs.exists(path) or bool(fs.globStatus(path))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        fs, path = self._locate()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def data_files(self, recursive: bool = False) -> list[str]:
        """List the relative paths of the files Spark would read, which excludes `_*` and `.*`."""
        fs, path = self._locate()
        files = []
        for entry in fs.listStatus(path) if fs.exists(path) else []:
            name = entry.getPath().getName()
            if name.startswith(_HIDDEN_PREFIXES):
                continue
            if entry.isFile():
                files.append(name)
            elif recursive:
                files += [
                    f"{name}/{subpath}"
                    for subpath in (self / name).data_files(recursive)
                ]
        return sorted(files)

    def empty_files(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the path and modification time (ms) of each non-hidden, zero-byte file.

        Entries are fetched lazily, so this scales to folders of any size.
        """
        fs, path = self._locate()
        entries = fs.listStatusIterator(path)
        while entries.hasNext():
            entry = entries.next()
            is_file = entry.isFile()
            if (is_file and entry.getLen()) or entry.getPath().getName().startswith(
                _HIDDEN_PREFIXES
            ):
                continue
            if is_file:
                yield entry.getPath().toString(), entry.getModificationTime()
            else:
                yield from Folder(self.spark, entry.getPath().toString()).empty_files()

    def _copy_to(self, target: Folder) -> None:
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        jsc = self.spark._jsc
        file_util.copy(
            *self._locate(), *target._locate(), False, jsc.hadoopConfiguration()
        )

    def move_to(self, target: Folder) -> None:
        """Move this file or folder to `target`, which must not exist. Across file systems, copy instead."""
        (source_fs, source_path), (target_fs, target_path) = (
            self._locate(),
            target._locate(),
        )
        if not source_fs.equals(target_fs):
            self._copy_to(target)
        elif not source_fs.rename(source_path, target_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def copy_into(self, folder: Folder) -> None:
        """Copy this file into `folder` via a hidden temporary file, so it is only visible once complete."""
        temp_file = folder / f"_{generate_unique_name()}"
        self._copy_to(temp_file)
        temp_file.move_to(folder / self.name)

    def make(self) -> Folder:
        fs, path = self._locate()
        fs.mkdirs(path)
        return self

    def write_json(self, value: object) -> None:
        """Write a small value as JSON to a new file at this path."""
        fs, path = self._locate()
        with closing(fs.create(path, False)) as stream:
            stream.write(json.dumps(value, indent=2).encode())

    def read_json(self) -> dict:
        fs, path = self._locate()
        with closing(fs.open(path)) as stream:
            return json.loads(stream.readAllBytes())

    def fresh(self, prefix: str = "") -> ManagedFolder:
        """Create a uniquely named subfolder."""
        folder = ManagedFolder(
            self.spark, f"{self.path}/{prefix}{generate_unique_name()}"
        )
        folder.make()
        return folder

    @contextmanager
    def writing(self, prefix: str = "") -> Iterator[ManagedFolder]:
        """Yield a new subfolder, marking it as finished on success and deleting it on error."""
        output_folder = self.fresh(prefix)
        try:
            yield output_folder
        except Exception:
            output_folder.remove()
            raise
        output_folder.mark_finished()

    def finished(self, prefix: str = "") -> list[Folder]:
        """List the subfolders that have a completion marker, oldest first."""
        folders = (self / name for name in self.names() if name.startswith(prefix))
        return [folder for folder in folders if (folder / _FINISHED).exists()]


class ManagedFolder(Folder):
    """A folder created by `Folder.fresh` in this run. Only these folders are ever deleted."""

    def mark_finished(self) -> None:
        """Write the completion marker that `Folder.finished` checks for."""
        fs, marker = (self / _FINISHED)._locate()
        fs.create(marker).close()

    def remove(self) -> None:
        fs, path = self._locate()
        fs.delete(path, True)


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """A new folder under `spark.checkpoint.dir`, which every executor can reach."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadflow-"))
        root = sc.getCheckpointDir()
    return Folder(spark, Folder(spark, root).qualified()).fresh(f"{label}_")


def save(df: DataFrame, folder: Folder) -> DataFrame:
    """Materialize a DataFrame as Parquet under `folder` and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so a later join broadcasts the result only if it is small.
    """
    path = (folder / generate_unique_name()).path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
