from datetime import datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import array, col, split

from roadflow import schemas
from roadflow.operators.dedup import dedup_readings
from roadflow.operators.fields import Field, FieldMode, table_schema
from roadflow.plans.ingest.staging import (
    find_incomplete_readings,
    load_field_table,
    recover_rejects,
    find_unset_readings,
)
from roadflow.plans.ingest.traffic import (
    load_readings,
    run_batch_ingest,
    run_comment_export,
    run_text_backfill,
    traffic_batch,
)
from roadflow.rules import Rules
from roadflow.sinks.screened import InvalidRowError
from roadflow.sinks.catalog import read_table
from tests.rows import (
    CLOCK,
    clock,
    make_df,
    instant,
    make_line,
    make_message,
    reading,
    make_snapshot,
    values,
    write_rows,
)


@pytest.fixture
def source(tmp_path):
    message = make_message(
        "12:00",
        make_line(comments="closed"),
        "junk",
        make_line(segment_id=0),
        make_line(speed=-2),
    )
    return write_rows(tmp_path / "topic", [message, message], schemas.MESSAGES_SCHEMA)


def test_dedup_keeps_one_reading_per_window_and_measurement(spark):
    readings = make_df(
        spark,
        [
            reading(1, "19:50:19", 18, "20:00:00"),
            reading(1, "19:50:19", 18, "20:00:10"),
            reading(1, "19:50:19.7", 19, "20:00:20"),
            reading(1, "19:40:00", 5, "20:00:30"),
            reading(2, "19:50:19", 6, "20:00:40"),
            reading(1, "19:50:19", 30, "20:00:59.999"),
            reading(1, "19:50:19", 31, "20:01:00"),
        ],
    )
    deduped = dedup_readings(readings)
    assert values(deduped, "speed") == [5, 6, 18, 19, 31]
    assert values(dedup_readings(deduped.repartition(5))) == values(deduped)
    assert values(dedup_readings(readings, timedelta(hours=1)), "speed") == [
        5,
        6,
        18,
        19,
    ]


def test_fractional_seconds_are_in_dedup_key_but_truncated_in_output(spark):
    timestamps = ["2024-03-10 02:30:19.0", "2024-03-10 02:30:19.7"]
    messages = [
        make_message("12:00", *(make_line(last_update=ts) for ts in timestamps))
    ]
    result = traffic_batch(make_df(spark, messages, schemas.MESSAGES_SCHEMA), CLOCK)
    assert values(result, "last_update") == [clock("2024-03-10 02:30:19")] * 2


def test_clock_defaults_to_current_time(spark):
    now = datetime.now(ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))).replace(
        tzinfo=None
    )
    recent, stale = (
        f"{now - timedelta(days=days):%Y-%m-%d %H:%M:%S}.0" for days in (2, 4)
    )
    lines = make_line(segment_id=1, speed=-1, last_update=recent), make_line(
        speed=-1, last_update=stale
    )
    [row] = traffic_batch(
        make_df(spark, [make_message("12:00", *lines)], schemas.MESSAGES_SCHEMA)
    ).collect()
    assert abs(row.processing_time - now) < timedelta(minutes=5)
    assert row.processing_time.microsecond == 0


def test_rejected_lines_are_quarantined_once(spark, source, database):
    run_batch_ingest(spark, source, database, "traffic", CLOCK)
    assert values(read_table(spark, database, "traffic"), "comments") == ["closed"]
    quarantine = read_table(spark, database, "traffic_quarantine")
    assert values(quarantine, "line_no", "line_text", "reason") == [
        (2, "junk", "too_few_fields"),
        (3, make_line(segment_id=0), "unset_segment_id"),
        (4, make_line(speed=-2), "unset_speed"),
    ]


def test_batch_ingest_appends_unless_load_id_is_repeated(spark, source, database):
    for load_id in (None, "monday", "monday"):
        run_batch_ingest(spark, source, database, "traffic", CLOCK, load_id=load_id)
    assert read_table(spark, database, "traffic").count() == 2
    assert read_table(spark, database, "traffic_quarantine").count() == 6


def test_failed_load_writes_no_rows(spark, source, database):
    with pytest.raises(InvalidRowError):
        run_batch_ingest(spark, source, database, "traffic", CLOCK, on_invalid="fail")
    assert read_table(spark, database, "traffic").isEmpty()
    assert read_table(spark, database, "traffic_quarantine").isEmpty()


def test_missing_source_raises_before_creating_tables(spark, database, tmp_path):
    with pytest.raises(ValueError, match="source is required"):
        run_batch_ingest(spark, "", database, "traffic")
    with pytest.raises(FileNotFoundError):
        run_batch_ingest(spark, str(tmp_path / "nowhere"), database, "traffic")
    assert spark.catalog.listTables(database) == []


def test_backfill_dedup_keeps_smallest_line_across_files(spark, database, tmp_path):
    (tmp_path / "a.txt").write_text(make_snapshot(make_line(speed=30), "junk", "junk"))
    (tmp_path / "b.txt").write_text(
        make_snapshot(make_line(speed=25), make_line(segment_id=2, speed=4))
    )
    run_text_backfill(spark, str(tmp_path), database, "traffic", CLOCK)
    assert values(read_table(spark, database, "traffic"), "speed") == [4, 25]
    quarantine = read_table(spark, database, "traffic_quarantine")
    assert values(quarantine, "file_name", "line_text") == [("a.txt", "junk")]


def test_duplicate_does_not_replace_incomplete_reading(spark, database):
    rows = [
        reading(1, "11:00", 5, "12:00:01", street=None, direction=None),
        reading(1, "11:00", 6, "12:00:02"),
        reading(2, "11:00", 7, comments=None, street="", start_latitude=float("nan")),
    ]
    load_readings(make_df(spark, rows), database, "traffic", CLOCK)
    assert values(read_table(spark, database, "traffic"), "speed") == [7]
    quarantine = read_table(spark, database, "traffic_quarantine")
    assert values(quarantine, "speed", "reason") == [(5, "missing: direction, street")]


def test_validation_checks_raise_in_fail_mode(spark):
    valid_df = make_df(
        spark, [reading(1, "11:00", 5), reading(0, "2024-03-01 11:00", -1)]
    )
    assert find_unset_readings(valid_df, CLOCK, on_invalid="fail").isEmpty()
    assert find_incomplete_readings(valid_df, "fail").isEmpty()
    with pytest.raises(InvalidRowError, match="unset_speed"):
        find_unset_readings(
            make_df(spark, [reading(1, "11:00", -2)]), CLOCK, on_invalid="fail"
        )
    with pytest.raises(InvalidRowError, match="missing: street"):
        find_incomplete_readings(
            make_df(spark, [reading(1, "11:00", 5, street=None)]), "fail"
        )
    with pytest.raises(ValueError, match="on_invalid"):
        find_incomplete_readings(valid_df, "ignore")


def test_comment_export_writes_txt_files_without_overwriting(spark, source, tmp_path):
    output = str(tmp_path / "out")
    run_comment_export(spark, source, output, CLOCK)
    assert (
        "".join(path.read_text() for path in Path(output).glob("*.txt"))
        == "1: closed\n"
    )
    with pytest.raises(AnalysisException, match="already exists"):
        run_comment_export(spark, source, output, CLOCK)
    with pytest.raises(ValueError, match="output path"):
        run_comment_export(spark, source, "", CLOCK)


def test_field_list_defines_schema_and_values(spark, database):
    fields = [
        Field("km per hour", "int", "speed * 8 / 5"),
        Field("street", "string"),
        Field("closes", "timestamp", col("window.end"), FieldMode.NULLABLE),
        Field("ends", "string", array("from_street", "to_street"), FieldMode.REPEATED),
        Field("words", "string", split("comments", " "), "repeated"),
    ]
    assert [field.nullable for field in table_schema(fields)] == [
        False,
        False,
        True,
        False,
        False,
    ]
    rows = [
        reading(1, "11:03", 50, to_street=None, comments=None),
        reading(2, "11:00", 5, street=None),
    ]
    load_field_table(
        make_df(spark, rows),
        fields,
        database,
        "own",
        Rules(window=timedelta(minutes=5)),
    )
    assert values(read_table(spark, database, "own")) == [
        (80, "55th", instant("11:05"), ["Oak"], [])
    ]
    modes = [
        column.description for column in spark.catalog.listColumns(f"{database}.own")
    ]
    assert modes == ["required", "required", "nullable", "repeated", "repeated"]
    assert values(read_table(spark, database, "own_quarantine"), "reason") == [
        "missing: street"
    ]


def test_invalid_field_lists_and_rules_are_rejected(spark):
    with pytest.raises(ValueError, match="unknown mode"):
        Field("a", "int", mode="optional")
    with pytest.raises(ValueError, match="no name twice"):
        table_schema([Field("a", "int"), Field("A", "int")])
    with pytest.raises(ValueError, match="speed bounds"):
        Rules(heavy_max=30)


def test_unrecovered_lines_stay_in_quarantine(spark, database):
    lines = [
        make_line(),
        make_line(comments="a, b"),
        make_line(comments="a, b"),
        "junk",
    ]
    archive = make_df(
        spark, ({"line_text": line} for line in lines), schemas.ARCHIVE_LINES_SCHEMA
    )
    recover_rejects(archive, database, "recovered")
    assert values(read_table(spark, database, "recovered"), "comments", "copies") == [
        ("a, b", 2)
    ]
    quarantine = read_table(spark, database, "recovered_quarantine")
    assert values(quarantine, "line_text", "reason") == [("junk", "bad_quoting")]
