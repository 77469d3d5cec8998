"""Tests for job resource usage: data sent to the driver, shuffled or held in a single task."""

import re

import pytest

from roadflow import schemas, session
from roadflow.queries import named_queries
from roadflow.streaming import metrics, tracking
from roadflow.streaming.replay import replay, slice_rows
from tests.executions import executions
from tests.rows import (
    CLOCK,
    make_df,
    make_line,
    make_message,
    reading,
    make_segment,
    values,
    write_rows,
)


def test_latest_state_is_not_broadcast_and_duplicates_rewrite_no_files(spark, stream):
    job = stream(tracking.start_latest_state, schemas.READINGS_SCHEMA, clock=CLOCK)
    unchanged = reading(5000, "11:00", 5)
    files_before = set(job.send(reading(1, "11:00", 5), unchanged).inputFiles())
    with executions(spark) as actions:
        table = job.send(reading(1, "12:00", 9), unchanged)
    assert actions and not any("BroadcastExchange" in action.plan for action in actions)
    assert values(table, "segment_id", "speed") == [(1, 9), (5000, 5)]
    assert [
        "id_bucket=5" in file for file in files_before & set(table.inputFiles())
    ] == [True]


def test_register_and_flagged_readings_are_not_broadcast(spark, stream):
    register = make_df(
        spark, [make_segment(1, (0.0, 0.0), (1.0, 1.0))], schemas.REGISTER_SCHEMA
    )
    job = stream(
        tracking.start_register_check, schemas.READINGS_SCHEMA, register=register
    )
    unmatched = reading(2, "12:00", 5)
    job.send(unmatched)
    with executions(spark) as actions:
        table = job.send(
            unmatched, reading(1, "12:00", 5), reading(1, "12:00", 5, street="Ash")
        )
    assert actions and not any("BroadcastExchange" in action.plan for action in actions)
    assert values(table, "segment_id", "problem") == [
        (1, "street_differs"),
        (2, "unknown_segment"),
    ]


def test_replay_disables_state_store_row_count_tracking(spark):
    queries = []

    def start_job(*args, **kwargs):
        queries.append(metrics.start_sliding_speed(*args, **kwargs))
        return queries[0]

    rows = [reading(1, "12:00", 10), reading(1, "12:01", 20)] * 2
    table = replay(
        slice_rows(make_df(spark, rows), len(rows), ["publish_time"]),
        start_job,
        "speeds",
    )
    assert values(table, "readings", "mean_speed") == [(2, 15.0)] * 3
    state_operators = [
        op for progress in queries[0].recentProgress for op in progress.stateOperators
    ]
    assert state_operators and all(op.numRowsTotal <= 0 for op in state_operators)


NUM_FILES = 11
# With these settings alone, Spark reads all files in one task and shuffles them into one partition.
SINGLE_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1g",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.shuffle.partitions": "1",
}


@pytest.fixture(scope="module")
def many_files_dir(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("many_files")
    timestamps = [
        f"2024-03-{day} 08:{minute:02d}"
        for day in (13, 14)
        for minute in range(0, 60, 5)
    ]
    for segment_id in range(1, NUM_FILES + 1):
        rows = [reading(segment_id, ts, 20 + segment_id) for ts in timestamps]
        write_rows(base_dir / "segment_readings.parquet", rows, schemas.READINGS_SCHEMA)
    text_row = {"file_name": "a", "file_text": make_line(), "line_text": make_line()}
    write_rows(
        base_dir / "snapshot_files.parquet", [text_row], schemas.SNAPSHOT_FILES_SCHEMA
    )
    write_rows(
        base_dir / "archive_lines.parquet", [text_row], schemas.ARCHIVE_LINES_SCHEMA
    )
    write_rows(
        base_dir / "feed_messages.parquet",
        [make_message("12:00", make_line())],
        schemas.MESSAGES_SCHEMA,
    )
    write_rows(
        base_dir / "road_segments.parquet",
        [make_segment(1, (0.0, 0.0), (1.0, 1.0))],
        schemas.REGISTER_SCHEMA,
    )
    return str(base_dir)


def test_bounded_tasks_keeps_smaller_limit_and_ignores_unknown_sizes(spark):
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "id bigint"
    )
    with session.temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        with session.bounded_tasks(unknown_size_df):
            assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1024"
            assert (
                spark.conf.get(
                    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
                )
                == "8"
            )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"], ids=["broadcast", "merged"])
@pytest.mark.parametrize("name", ["speed_forecast", "jam_risk"])
def test_slots_are_not_sorted_or_shuffled_with_full_profile(
    spark, many_files_dir, name, broadcast_limit
):
    settings = {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    with session.temporary_settings(spark, settings), executions(spark) as actions:
        named_queries()[name](spark, many_files_dir).collect()
    plans = "\n".join(action.plan for action in actions)
    inputs = re.findall(
        r"^\(\d+\) (?:Sort|Exchange)\b.*\nInput \[\d+\]: (.*)", plans, re.MULTILINE
    )
    slot_inputs = [columns for columns in inputs if "slot_start#" in columns]
    assert slot_inputs and "periods#" in plans
    assert [columns for columns in slot_inputs if "periods#" in columns] == []
