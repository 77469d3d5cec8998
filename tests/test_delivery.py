"""Boundary tests for windows, watermarks and age thresholds, with hand-computed expected values."""

from datetime import date

from roadflow import schemas
from roadflow.operators.dedup import group_segments
from roadflow.plans.quality.delivery import audit_deliveries, dedup_within_panes
from roadflow.plans.quality.freshness import find_future_timestamps, find_stale_messages
from tests.rows import (
    CLOCK,
    clock,
    make_df,
    instant,
    make_line,
    make_message,
    reading,
    values,
)


def deliveries(spark, *arrivals):
    rows = (
        {"message_id": message_id, "arrival_time": instant(ts)}
        for message_id, ts in arrivals
    )
    return make_df(spark, rows, schemas.DELIVERIES_SCHEMA)


def test_panes_become_late_at_window_end_and_expire_five_minutes_later(spark):
    messages = [
        make_message("12:00:30", make_line(speed=1), message_id="a"),
        make_message("12:00:10", make_line(speed=2), message_id="b"),
        make_message("12:00:59.999", message_id="just before the end"),
        make_message("12:01:00", message_id="end"),
        make_message("12:05:59.999", message_id="just before expiry"),
        make_message("12:06:00", message_id="expiry"),
    ]
    delivery_log = deliveries(
        spark,
        ("a", "13:00"),
        ("just before the end", "13:00"),
        ("b", "13:01"),
        ("end", "13:01"),
        ("a", "13:02"),
        ("just before expiry", "13:02"),
        ("a", "13:03"),
        ("b", "13:03"),
        ("expiry", "13:03"),
        ("a", "13:04"),
    )
    panes = dedup_within_panes(
        make_df(spark, messages, schemas.MESSAGES_SCHEMA), delivery_log, CLOCK
    )
    assert values(panes, "pane", "speed") == [(0, 2), (1, 1), (2, 2)]


def test_window_includes_start_excludes_end_and_keeps_duplicates(spark):
    duplicate = reading(1, "11:00:00.1", 5, "12:00:00")
    rows = [
        duplicate,
        duplicate,
        reading(1, "11:00", 9, "12:00:59.999999"),
        reading(1, "11:00", 7, "12:01:00"),
    ]
    first, second = (
        group_segments(make_df(spark, rows))
        .orderBy("window_start")
        .toArrow()
        .to_pylist()
    )
    assert (first["window_end"], second["window_start"]) == (
        instant("12:01"),
        instant("12:01"),
    )
    entries = [tuple(entry.values()) for entry in first["readings"]]
    assert entries == [
        (clock("11:00"), 9),
        (clock("11:00:00.1"), 5),
        (clock("11:00:00.1"), 5),
    ]
    assert (first["reading_count"], second["reading_count"]) == (3, 1)


def test_audit_groups_by_publish_date_with_fallback_to_first_arrival(spark):
    messages = [
        make_message("2024-03-16 23:59:59", message_id=msg_id)
        for msg_id in ("again", "once", "once", "lost")
    ]
    arrivals = [
        ("again", "00:00:09"),
        ("again", "08:00"),
        *[("once", "00:00:29")] * 2,
        ("unknown", "00:00"),
    ]
    audit = audit_deliveries(
        make_df(spark, messages, schemas.MESSAGES_SCHEMA), deliveries(spark, *arrivals)
    )
    assert values(audit) == [
        (date(2024, 3, 16), 3, 1, 0, 1, 20.0, 30.0),
        (date(2024, 3, 17), 0, 0, 1, 0, None, None),
    ]


def test_flags_only_timestamps_over_one_minute_ahead_of_first_publish(spark):
    at_limit = reading(1, "12:01:00", 5, "12:00")
    over_limit = [
        reading(2, "12:01:00.1", 5, publish_time) for publish_time in ("12:00", "12:05")
    ]
    other_rows = [reading(2, "11:00", 5), reading(0, "18:00", 5, "12:00")]
    result = find_future_timestamps(
        make_df(spark, [at_limit, *over_limit, *other_rows])
    )
    assert values(result) == [(2, date(2024, 3, 17), 2, 1, 60.1)]


def test_message_is_stale_only_if_most_readings_are_over_30_minutes_old(spark):
    timestamps_by_message = {
        "half": ["11:00", "11:30"],
        "most": ["11:29:59.9", "11:00", "13:00"],
    }
    rows = [
        reading(1, ts, 5, "12:00", message_id=message_id, line_no=line_no)
        for message_id, timestamps in timestamps_by_message.items()
        for line_no, ts in enumerate(timestamps)
    ]
    result = find_stale_messages(make_df(spark, [*rows, rows[0]]))
    assert values(result, "message_id", "measured", "outdated") == [("most", 3, 2)]
