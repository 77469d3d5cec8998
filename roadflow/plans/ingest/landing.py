"""Batch jobs that ingest snapshot files from a landing folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from roadflow import schemas
from roadflow.folders import save, create_scratch_folder
from roadflow.operators.dedup import dedup_by_key
from roadflow.operators.fields import Field
from roadflow.operators.layouts import label_records, parse_by_header
from roadflow.operators.screening import clear_accepted_line_text
from roadflow.plans.ingest.staging import feed_fields
from roadflow.sinks.screened import OnInvalid, QuarantiningSink
from roadflow.sinks.catalog import read_table, create_scratch_database
from roadflow.sinks.tables import Table
from roadflow.sources.dataset import Dataset
from roadflow.sources.files import (
    read_files,
    read_landing_folder,
    restore_files,
    snapshots_to_messages,
)

_LINEAGE_FIELDS = (Field("file_name", "string"), Field("line_no", "int"))


def run_snapshot_publisher(
    spark: SparkSession, folder: str, database: str, table: str
) -> str:
    """Publish one message per landed file, including empty files.

    The file name is used as the message id. Names are checked against the table before any file is opened,
    and files older than the oldest new file are never read. Returns the table's path, which the ingest jobs
    use as their source.
    """
    scratch_folder = create_scratch_folder(spark, "publisher")
    landed_files = read_landing_folder(spark, folder, scratch_folder)
    messages = Table(spark, database, table, schemas.MESSAGES_SCHEMA)
    published = messages.read().select(col("message_id").alias("file_name"))
    deduped_files = dedup_by_key(landed_files, ["file_name"], ["modified_time", "path"])
    new_files = save(
        deduped_files.join(published, "file_name", "left_anti").select(
            "path", "stored_time"
        ),
        scratch_folder,
    )
    min_stored_micros = new_files.agg(F.min(unix_micros("stored_time"))).first()[0]
    if min_stored_micros is not None:
        recent_files = landed_files.filter(
            col("stored_time") >= timestamp_micros(lit(min_stored_micros))
        )
        messages.append(
            snapshots_to_messages(recent_files.join(new_files, "path", "left_semi"))
        )
    scratch_folder.remove()
    return messages.folder.path


def read_labelled_csv(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the CSV files matching `pattern`, labelling each line's values with its file's header."""
    return label_records(read_files(spark, pattern))


def run_labelled_scan(
    spark: SparkSession,
    pattern: str,
    database: str,
    table: str,
    on_invalid: OnInvalid = "quarantine",
) -> None:
    """Write CSV lines to a table with each value labelled. Lines with too few fields are quarantined."""
    records = read_labelled_csv(spark, pattern)
    fields = [*_LINEAGE_FIELDS, Field("labelled_record", "string")]
    QuarantiningSink(spark, database, table, fields, on_invalid).write(records)


def run_header_mapped_load(
    spark: SparkSession,
    folder: str,
    database: str,
    table: str,
    on_invalid: OnInvalid = "quarantine",
) -> None:
    """Stage readings from snapshot files, mapping columns by header name regardless of order.

    Files missing a required column (including empty files) and lines that do not match their file's
    header are quarantined.
    """
    scratch_folder = create_scratch_folder(spark, "mapped_load")
    files = read_landing_folder(spark, folder, scratch_folder).drop(
        "path", "stored_time"
    )
    sink = QuarantiningSink(
        spark, database, table, [*_LINEAGE_FIELDS, *feed_fields()], on_invalid
    )
    sink.write(clear_accepted_line_text(parse_by_header(files)))
    scratch_folder.remove()


def _run_on_landed_files(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., object],
    table: str,
    pattern: str = "",
) -> DataFrame:
    """Restore the stored snapshot files to a folder, run a job on it and return the job's output table."""
    landing_folder = create_scratch_folder(spark, "landing")
    restore_files(Dataset(spark, data_dir).snapshot_files(), landing_folder / "files")
    database = create_scratch_database(spark, table)
    job(spark, (landing_folder / pattern).path, database, table)
    landing_folder.remove()
    return read_table(spark, database, table)


def publish_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the landed files and return the resulting messages, one per file."""
    return _run_on_landed_files(spark, data_dir, run_snapshot_publisher, "messages")


def labelled_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the landed files, with each value labelled by its file's header."""
    return _run_on_landed_files(
        spark, data_dir, run_labelled_scan, "labelled_records", pattern="*"
    )


def header_mapped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings from the landed files, with columns mapped by header name."""
    return _run_on_landed_files(
        spark, data_dir, run_header_mapped_load, "mapped_readings"
    )
