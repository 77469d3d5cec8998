import pytest

from roadflow import schemas
from roadflow.plans.ingest.landing import (
    header_mapped_load,
    labelled_csv_scan,
    publish_snapshots,
    run_header_mapped_load,
    run_labelled_scan,
    run_snapshot_publisher,
)
from roadflow.plans.ingest.traffic import run_batch_ingest
from roadflow.sinks.screened import InvalidRowError
from roadflow.sinks.catalog import read_table
from roadflow.streaming.ingest import snapshot_folder_ingest
from tests.rows import (
    CLOCK,
    instant,
    write_landing_file,
    make_line,
    make_snapshot,
    values,
    write_rows,
)


def test_each_file_is_published_once_with_its_landing_time(spark, database, tmp_path):
    write_landing_file(tmp_path / "a b.csv", "12:00:00.250", "a\r\nb")
    write_landing_file(tmp_path / "day" / "empty.csv", "12:05", "")
    write_landing_file(tmp_path / "_in_flight.csv", "12:06", "half")
    run_snapshot_publisher(spark, str(tmp_path), database, "messages")
    # Simulate a download truncated in the middle of a multi-byte character.
    write_landing_file(tmp_path / "cut.csv", "12:10", "fê".encode()[:-1])
    for _ in range(2):
        run_snapshot_publisher(spark, str(tmp_path), database, "messages")
    assert values(read_table(spark, database, "messages")) == [
        ("a b.csv", instant("12:00:00.250"), "a\nb\n"),
        ("cut.csv", instant("12:10"), "f\ufffd\n"),
        ("empty.csv", instant("12:05"), ""),
    ]


def test_published_messages_can_be_ingested(spark, database, tmp_path):
    write_landing_file(
        tmp_path / "area.csv", "12:00", make_snapshot(make_line(speed=3))
    )
    source = run_snapshot_publisher(spark, str(tmp_path), database, "messages")
    run_batch_ingest(spark, source, database, "traffic", CLOCK)
    assert values(read_table(spark, database, "traffic"), "traffic") == ["heavy"]


def test_scan_applies_glob_pattern_and_quarantines_short_lines(
    spark, database, tmp_path
):
    write_landing_file(tmp_path / "one 1.csv", "12:00", "a,b\n1,2\n3\n")
    write_landing_file(tmp_path / "notes.txt", "12:00", "a\nb\n")
    pattern = f"{tmp_path}/*.csv"
    run_labelled_scan(spark, pattern, database, "records")
    assert values(read_table(spark, database, "records")) == [
        ("one 1.csv", 1, "a:1, b:2, ")
    ]
    assert values(read_table(spark, database, "records_quarantine"), "line_text") == [
        "3"
    ]
    with pytest.raises(InvalidRowError, match="too_few_fields"):
        run_labelled_scan(spark, pattern, database, "records", on_invalid="fail")


def test_files_missing_required_columns_are_quarantined(spark, database, tmp_path):
    write_landing_file(
        tmp_path / "good.csv", "12:00", make_snapshot(make_line(), "short")
    )
    write_landing_file(tmp_path / "error.csv", "12:00", "<html>\n<body>\n")
    write_landing_file(tmp_path / "empty.csv", "12:00", "")
    run_header_mapped_load(spark, str(tmp_path), database, "staged")
    assert values(read_table(spark, database, "staged"), "file_name") == ["good.csv"]
    quarantine = read_table(spark, database, "staged_quarantine")
    assert values(quarantine, "file_name", "line_text") == [
        ("empty.csv", ""),
        ("error.csv", "<html>"),
        ("good.csv", "short"),
    ]


def test_max_length_file_names_round_trip(spark, tmp_path):
    names = sorted(["道" * 83 + "ab.csv", "%@ :*" * 51, "_" + "x" * 254])
    files = [
        {
            "file_name": name,
            "modified_time": instant("12:00"),
            "file_text": make_snapshot(make_line(segment_id=index)),
        }
        for index, name in enumerate(names, start=1)
    ]
    empty_file = files[0] | {"file_name": "😀" * 63, "file_text": ""}
    write_rows(
        tmp_path / "snapshot_files.parquet",
        [*files, empty_file],
        schemas.SNAPSHOT_FILES_SCHEMA,
    )
    assert values(publish_snapshots(spark, str(tmp_path)), "message_id") == [
        *names,
        empty_file["file_name"],
    ]
    for query in (labelled_csv_scan, header_mapped_load):
        assert values(query(spark, str(tmp_path)), "file_name") == names
    assert values(snapshot_folder_ingest(spark, str(tmp_path)), "segment_id") == [
        1,
        2,
        3,
    ]
