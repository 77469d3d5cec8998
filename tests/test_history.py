from datetime import date

import pytest

from roadflow import schemas
from roadflow.operators.dedup import dedup_by_key
from roadflow.plans.history import merges
from roadflow.plans.ingest.incremental import DailyLoad
from roadflow.sinks.catalog import read_table
from tests.rows import (
    CLOCK,
    clock,
    make_df,
    instant,
    make_line,
    make_message,
    reading,
    make_segment,
    values,
)


def archive(spark, *lines):
    rows = ({"file_name": "town.txt", "line_text": line} for line in lines)
    return make_df(spark, rows, schemas.ARCHIVE_LINES_SCHEMA)


def test_upsert_register_is_idempotent(spark, database):
    last_updates = {1: clock("10:00"), 2: clock("11:00"), 3: None, 4: None}
    segments = [
        make_segment(n, (0.0, 0.0), (1.0, 1.0), last_update=ts)
        for n, ts in last_updates.items()
    ]
    register = merges.open_register(spark, database, "register")
    register.replace(
        make_df(spark, segments, f"{schemas.REGISTER_SCHEMA}, outcome string")
    )
    readings = make_df(spark, [reading(n, "11:00", 5) for n in (1, 2, 3, 5)])

    merges.upsert_register(readings, database, "register", CLOCK)
    assert values(register.read(), "segment_id", "speed", "outcome") == [
        (1, 5, "updated"),
        (2, 30, "kept"),
        (3, 5, "updated"),
        (4, 30, "kept"),
        (5, 5, "inserted"),
    ]
    merged = values(register.read().drop("outcome"))
    merges.upsert_register(readings, database, "register", CLOCK)
    assert values(register.read().drop("outcome")) == merged
    assert set(values(register.read(), "outcome")) == {"kept"}


def test_merge_archive_is_idempotent(spark, database):
    merges.merge_archive(archive(spark, make_line(speed=5)), database, "history", CLOCK)
    for _ in range(2):
        incoming_df = archive(
            spark, make_line(speed=1), make_line(segment_id=2, speed=6), "junk", "junk"
        )
        merges.merge_archive(incoming_df, database, "history", CLOCK)
    assert values(read_table(spark, database, "history"), "speed") == [5, 6]
    assert values(read_table(spark, database, "history_quarantine")) == [
        ("town.txt", "junk", "too_few_fields")
    ]


def test_reload_day_overwrites_only_target_partition(spark, database):
    existing_rows = [
        reading(1, "2024-03-16 09:00", 1),
        reading(1, "2024-03-17 09:00", 2),
    ]
    speeds = merges.open_daily_speeds(spark, database, "speeds")
    speeds.replace(merges.to_daily_speed_rows(make_df(spark, existing_rows)))

    def list_other_partition_files():
        return [path for path in speeds.read().inputFiles() if "2024-03-16" in path]

    files_before = list_other_partition_files()
    lines = archive(
        spark,
        make_line(speed=3),
        make_line(speed=4, last_update="2024-03-16 10:00:00.0"),
    )
    for _ in range(2):
        merges.reload_day(lines, database, "speeds", date(2024, 3, 17), CLOCK)
        assert values(speeds.read(), "speed") == [1, 3]
    assert files_before and list_other_partition_files() == files_before

    merges.reload_day(archive(spark), database, "speeds", date(2024, 3, 17), CLOCK)
    assert values(speeds.read(), "speed") == [1]


def test_dedup_without_ordering_keeps_one_intact_row_per_key(spark):
    rows = [reading(1, "10:00", speed, street=str(speed)) for speed in (4, 9)]
    [(speed, street)] = values(
        dedup_by_key(make_df(spark, rows), ["segment_id"]), "speed", "street"
    )
    assert street == str(speed)


class TestDailyLoad:
    DAYS = [date(2024, 3, day) for day in (15, 16, 17)]
    LOG = [(DAYS[0], 1, 0, 1, 1), (DAYS[1], 2, 1, 1, 2), (DAYS[2], 0, 1, 0, 2)]

    @pytest.fixture
    def inputs(self, spark):
        first = make_message(
            "2024-03-15 12:00:30", make_line(speed=1), message_id="first"
        )
        late = make_message(
            "2024-03-15 12:00:10",
            make_line(),
            make_line(segment_id=2, speed=2),
            message_id="late",
        )
        empty = make_message("2024-03-16 08:00", message_id="empty", payload=None)
        arrivals = [
            ("first", 15),
            ("first", 16),
            ("late", 16),
            ("empty", 16),
            ("late", 17),
            ("?", 14),
        ]
        deliveries = [
            {"message_id": message_id, "arrival_time": instant(f"2024-03-{day} 23:59")}
            for message_id, day in arrivals
        ]
        return (
            make_df(spark, [first, first, late, empty], schemas.MESSAGES_SCHEMA),
            make_df(spark, deliveries + deliveries, schemas.DELIVERIES_SCHEMA),
        )

    @pytest.mark.parametrize(
        "runs", [[0, 0, 1, 2, 1], [2]], ids=["day by day", "as a backlog"]
    )
    def test_each_message_is_loaded_once(self, spark, database, inputs, runs):
        for day_index in runs:
            load = DailyLoad(spark, database, "readings", CLOCK)
            load.run(*inputs, self.DAYS[day_index])
        assert values(load.log.read()) == self.LOG
        assert values(load.readings.read(), "speed") == [1, 2]

    @pytest.mark.parametrize(
        "runs", [[1, 2], [2]], ids=["run again", "only the next date"]
    )
    def test_late_delivery_for_processed_date_is_loaded(
        self, spark, database, inputs, runs
    ):
        messages, deliveries = inputs
        load = DailyLoad(spark, database, "readings", CLOCK)
        load.run(messages, deliveries.filter("message_id != 'late'"), self.DAYS[1])
        for day_index in runs:
            load.run(messages, deliveries, self.DAYS[day_index])
        assert values(load.log.read()) == self.LOG
        assert values(load.readings.read(), "speed") == [1, 2]

    def test_truncated_delivery_log_preserves_loaded_rows(
        self, spark, database, inputs
    ):
        messages, deliveries = inputs
        load = DailyLoad(spark, database, "readings", CLOCK)
        for message_id in ("first", "late"):
            load.run(
                messages,
                deliveries.filter(deliveries.message_id == message_id),
                self.DAYS[1],
            )
        assert values(load.readings.read(), "speed") == [1, 2]
        assert values(load.log.read(), "table_rows") == [1, 2]

    def test_interrupted_run_can_be_retried(self, spark, database, inputs, monkeypatch):
        def fail_write(*_):
            raise OSError("lost before the log was written")

        interrupted = DailyLoad(spark, database, "readings", CLOCK)
        monkeypatch.setattr(interrupted.log, "replace", fail_write)
        with pytest.raises(OSError):
            interrupted.run(*inputs, self.DAYS[1])

        load = DailyLoad(spark, database, "readings", CLOCK)
        load.run(*inputs, self.DAYS[2])
        assert values(load.log.read()) == self.LOG
        assert values(load.readings.read(), "speed") == [1, 2]
