"""Tests for stateful streaming queries that are stopped and restarted between batches."""

import pytest

from roadflow import schemas
from roadflow.sources.dataset import Dataset
from roadflow.specs import load_spec_sql
from roadflow.streaming import alerts, metrics, panes, replay, tracking
from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    CLOCK,
    make_df,
    instant,
    make_line,
    make_message,
    reading,
    make_segment,
    values,
)


def metric_values(df):
    return values(df.drop(metrics.EPOCH_HOUR))


def test_class_counts_are_updated_until_window_expires(stream):
    job = stream(metrics.start_class_counts, schemas.READINGS_SCHEMA, clock=CLOCK)
    job.send(reading(1, "11:00", 5, "12:00:10"), reading(1, "11:00", 6, "12:00:20"))
    late_readings = [
        reading(1, "11:00", 30, "12:00:30"),
        reading(2, "11:00", 5, "12:00:40"),
    ]
    job.send(
        *late_readings,
        reading(1, "11:00", 7, "12:00:50"),
        reading(1, "11:00", 5, "12:06")
    )
    expected = [
        (instant("12:00"), "free", 1),
        (instant("12:00"), "heavy", 2),
        (instant("12:06"), "heavy", 1),
    ]
    assert metric_values(job.redo_last_batch()) == expected
    assert metric_values(job.send(reading(3, "11:00", 5, "12:00:59"))) == expected
    assert job.state_rows() == 2


def test_sliding_speeds_count_each_line_once(stream):
    job = stream(metrics.start_sliding_speed, schemas.READINGS_SCHEMA)
    first_reading = reading(1, "11:00", 10, "12:00", street=None)
    job.send(first_reading, first_reading)
    job.send(
        first_reading,
        reading(1, "11:00", 20, "12:05", street=None),
        reading(2, "13:00", 1),
    )
    output_df = job.send(reading(1, "11:00", 90, "12:06", street=None))
    assert values(
        output_df.filter(output_df.street.isNull()),
        "window_start",
        "readings",
        "mean_speed",
    ) == [
        (instant("11:50"), 1, 10.0),
        (instant("11:55"), 2, 15.0),
        (instant("12:00"), 2, 15.0),
        (instant("12:05"), 1, 20.0),
    ]
    assert job.state_rows() == 1 + 3


def test_reject_alarm_tracks_malformed_line_rate(stream):
    job = stream(metrics.start_reject_rate, schemas.MESSAGES_SCHEMA)
    at_threshold = make_message("12:01", *[make_line()] * 19, "junk")
    assert metric_values(job.send(make_message("12:00", payload=None))) == [
        (instant("12:00"), 1, 1, 0, 0, True)
    ]
    assert metric_values(job.send(at_threshold, at_threshold)) == [
        (instant("12:00"), 2, 1, 19, 1, False)
    ]
    output_df = job.send(at_threshold, make_message("12:04:59", "junk"))
    assert metric_values(output_df) == [(instant("12:00"), 3, 1, 19, 2, True)]


def test_latest_state_is_independent_of_arrival_order(stream):
    job = stream(tracking.start_latest_state, schemas.READINGS_SCHEMA, clock=CLOCK)
    job.send(reading(1, "11:00", 5, "12:00"), reading(2, "11:00", 5, "12:00"))
    job.send(reading(1, "10:00", 30, "13:00"), reading(2, "11:00", 15, "11:30"))
    assert values(job.redo_last_batch(), "segment_id", "traffic") == [
        (1, "heavy"),
        (2, "medium"),
    ]


def test_month_old_file_is_ingested_and_only_changed_buckets_are_rewritten(stream):
    job = stream(tracking.start_latest_state, schemas.READINGS_SCHEMA, clock=CLOCK)
    files_before = set(
        job.send(reading(1, "11:00", 5), reading(5000, "11:00", 5)).inputFiles()
    )
    output_df = job.send(
        reading(2, "11:00", 5), reading(5000, "10:00", 9), landed="2024-02-01 00:00"
    )
    assert values(output_df, "segment_id", "speed") == [(1, 5), (2, 5), (5000, 5)]
    assert [
        "id_bucket=5" in file for file in files_before & set(output_df.inputFiles())
    ] == [True]


def test_duplicates_refresh_state_ttl_and_expired_state_is_evicted(spark, stream):
    job = stream(tracking.start_new_readings, schemas.READINGS_SCHEMA, clock=CLOCK)

    def make_row(publish_time, segment_id=1):
        return reading(segment_id, "08:00", 5, publish_time)

    job.send(
        make_row("09:00"),
        make_row("09:00"),
        make_row("09:40"),
        make_row("09:00", segment_id=2),
    )
    job.send(make_row("09:40"), make_row("10:40"))
    job.redo_last_batch()
    output_df = job.send(make_row("11:40:00.001"))
    assert values(output_df, "segment_id", "publish_time") == [
        (1, instant("09:00")),
        (1, instant("11:40:00.001")),
        (2, instant("09:00")),
    ]
    [state_path] = (job.checkpoint / "carried").glob("2_*")
    assert values(spark.read.parquet(str(state_path)), "segment_id") == [1]


def test_register_check_reports_reading_once_despite_late_duplicates(
    spark, stream, as_if_large
):
    segments = [
        make_segment(1, (0.0, 0.0), (1.0, 1.0)),
        make_segment(2, (0.0, 0.0), (1.0, 1.0), street=None),
    ]
    register_df = make_df(spark, segments, schemas.REGISTER_SCHEMA)
    job = stream(
        tracking.start_register_check, schemas.READINGS_SCHEMA, register=register_df
    )
    unmatched_reading = reading(3, "2024-03-01 08:00", 5)
    job.send(
        unmatched_reading,
        unmatched_reading,
        reading(1, "12:00", 5),
        reading(2, "12:00", 5, street=None),
    )
    job.send(
        unmatched_reading,
        reading(1, "12:00", 5, direction=None),
        reading(2, "12:00", 5),
        landed="12:00",
    )
    assert values(job.redo_last_batch(), "segment_id", "problem") == [
        (1, "direction_differs"),
        (2, "street_differs"),
        (3, "unknown_segment"),
    ]


def test_open_alerts_survive_restarts(stream):
    job = stream(alerts.start_congestion_alerts, schemas.READINGS_SCHEMA)
    job.send(reading(1, "08:00", 40), reading(1, "08:05", 1), reading(1, "08:30", 15))
    stale_readings = [
        reading(1, "08:20", 41, "09:00"),
        reading(1, "08:30", 42, "09:01"),
    ]
    output_df = job.send(
        *stale_readings, reading(1, "14:00", 2), reading(2, "14:00", 43)
    )
    assert values(output_df, "speed", "alert") == [(1, "raised")]
    job.send(reading(1, "20:00", 44), reading(1, "20:05", 3), reading(2, "20:05", 45))
    output_df = job.redo_last_batch()
    assert values(output_df, "speed", "alert") == [
        (1, "raised"),
        (3, "raised"),
        (44, "cleared"),
    ]


def test_any_row_advances_event_time_and_triggers_silence_alerts(spark, stream):
    job = stream(alerts.start_silence_alerts, schemas.READINGS_SCHEMA)
    initial_readings = [
        reading(1, "12:00", 5),
        reading(2, "12:00", 5),
        reading(1, "12:10", -1),
    ]
    assert values(job.send(*initial_readings, reading(0, "12:15", 5))) == []
    output_df = job.send(reading(2, "12:15", 5), reading(0, "12:15:00.000001", -2))
    assert values(output_df) == [(1, instant("12:00"), instant("12:15"))]
    output_df = job.send(reading(1, "18:00", 5))
    assert values(output_df, "segment_id", "last_heard") == [
        (1, instant("12:00")),
        (2, instant("12:15")),
    ]
    [state_path] = (job.checkpoint / "carried").glob("2_*")
    assert values(spark.read.parquet(str(state_path)), "segment_id") == [1]


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (alerts.stream_congestion_alerts, "segment_readings"),
        (alerts.stream_silence_alerts, "segment_readings"),
        (tracking.stream_new_readings, "segment_readings"),
        (panes.stream_live_panes, "feed_messages"),
    ],
)
def test_results_are_independent_of_batch_boundaries(
    spark, awkward_dir, monkeypatch, query, table
):
    reading_count = replay.count_readings(Dataset(spark, awkward_dir), table)
    monkeypatch.setattr(
        replay,
        "_READINGS_PER_CORE",
        reading_count / spark.sparkContext.defaultParallelism / 7,
    )
    assert_same_rows(
        query(spark, awkward_dir), run_sql(load_spec_sql(query.__name__), awkward_dir)
    )
