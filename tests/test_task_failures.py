"""Tests for retries of tasks that fail after processing their input, simulating executor loss."""

from pyspark import TaskContext
from pyspark.sql.functions import length

from roadflow.folders import create_scratch_folder
from roadflow.operators.fields import Field
from roadflow.sinks.screened import QuarantiningSink
from roadflow.sources.dataset import Dataset
from roadflow.sources.files import read_landing_folder, restore_files
from tests.compare import assert_same_rows


def inject_task_failure(df):
    def yield_then_fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this task is lost on purpose")

    return df.repartition(3).mapInArrow(yield_then_fail_first_attempt, df.schema)


def test_retried_load_writes_each_row_once(spark, awkward_dir, database):
    readings_df = Dataset(spark, awkward_dir).readings().select("segment_id", "street")
    fields = [Field("segment_id", "bigint"), Field("street", "string")]
    sink = QuarantiningSink(spark, database, "streets", fields)
    sink.write(inject_task_failure(readings_df))
    assert_same_rows(sink.table.read(), readings_df.dropna())
    assert_same_rows(
        sink.quarantine.read().select(*readings_df.columns),
        readings_df.filter("street IS NULL"),
    )


def test_retried_restore_reproduces_every_file_exactly(spark, awkward_dir):
    files_df = Dataset(spark, awkward_dir).snapshot_files()
    folder = create_scratch_folder(spark, "restored")
    restore_files(inject_task_failure(files_df), folder, subfolder=length("file_name"))
    restored_df = read_landing_folder(
        spark, folder.path, create_scratch_folder(spark, "listing")
    )
    assert_same_rows(restored_df.select(*files_df.columns), files_df)
