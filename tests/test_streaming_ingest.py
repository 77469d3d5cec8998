from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from roadflow import schemas
from roadflow.plans.ingest.traffic import (
    create_dated_table,
    load_readings,
    traffic_batch,
    traffic_fields,
)
from roadflow.rules import Rules
from roadflow.sinks.tables import Table
from roadflow.sources.messages import (
    StreamReadOptions,
    messages_from_records,
    kafka_reader_options,
)
from roadflow.specs import load_spec_sql
from roadflow.streaming import ingest
from roadflow.streaming.panes import finish_live_panes, start_live_panes
from roadflow.streaming.takeover import start_takeover
from tests.compare import run_sql, sorted_rows
from tests.rows import (
    CLOCK,
    make_df,
    instant,
    write_landing_file,
    make_line,
    make_message,
    reading,
    make_snapshot,
    values,
    write_rows,
)


def make_reading_message(publish_time, segment_id, speed=18):
    return make_message(publish_time, make_line(segment_id=segment_id, speed=speed))


@pytest.mark.parametrize(
    ("query", "texts"),
    [
        (
            ingest.stream_ingest,
            "SELECT publish_time, payload AS body FROM feed_messages",
        ),
        (
            ingest.snapshot_folder_ingest,
            "SELECT modified_time AS publish_time, file_text AS body FROM snapshot_files",
        ),
    ],
    ids=["topic", "folder"],
)
def test_ingest_writes_one_complete_reading_per_dedup_key(
    spark, data_dir, query, texts
):
    usable_sql = f"""
        WITH texts AS ({texts}), {load_spec_sql("parsed_texts")},
        usable AS (
            SELECT *, row_number() OVER (
                PARTITION BY {load_spec_sql("publish_minute")}, segment_id, last_update
            ) AS place
            FROM readings WHERE {load_spec_sql("is_usable")}
        )
        SELECT {load_spec_sql("traffic_columns")} FROM usable
    """
    actual = query(spark, data_dir).toArrow()
    candidates = run_sql(usable_sql, data_dir)
    deduplicated = run_sql(f"{usable_sql} WHERE place = 1", data_dir)
    key_columns = ["segment_id", "last_update"]
    assert actual.column_names == candidates.column_names
    assert sorted_rows(actual.select(key_columns)) == sorted_rows(
        deduplicated.select(key_columns)
    )
    assert Counter(map(repr, sorted_rows(actual))) <= Counter(
        map(repr, sorted_rows(candidates))
    )


def test_late_rows_are_accepted_until_window_expires(stream):
    job = stream(ingest.start_stream_ingest, schemas.MESSAGES_SCHEMA, clock=CLOCK)
    job.send(
        make_reading_message("12:00:10", 1),
        make_reading_message("12:00:50", 1),
        make_reading_message("12:01:05", 1),
        make_reading_message("12:05:59", 2),
    )
    empty_message = make_message("12:06:00", payload=None)
    output_df = job.send(
        make_reading_message("12:00:20", 3),
        make_reading_message("12:00:40", 1),
        make_message("12:00:30", "junk"),
        empty_message,
    )
    assert values(output_df, "segment_id") == [1, 1, 2, 3]
    assert values(job.redo_last_batch(), "segment_id") == [1, 1, 2, 3]
    assert values(job.table("out_quarantine"), "line_text") == ["junk"]

    output_df = job.send(
        make_reading_message("12:00:59.999", 4), make_reading_message("12:01:00", 5)
    )
    assert values(output_df, "segment_id") == [1, 1, 2, 3, 5]
    assert job.state_rows() == 3


def test_stream_and_batch_job_write_to_same_table(spark, database, stream):
    job = stream(ingest.start_stream_ingest, schemas.MESSAGES_SCHEMA)
    job.send(make_reading_message("12:00", 1))
    load_readings(make_df(spark, [reading(2, "12:00", 5)]), database, "out", CLOCK)
    assert values(job.table(), "segment_id") == [1, 2]


def test_table_name_defaults_to_job_name_and_source_must_exist(
    spark, database, tmp_path
):
    def start_ingest(source):
        checkpoint = str(tmp_path / "_checkpoint")
        return ingest.start_stream_ingest(
            spark,
            source,
            database,
            None,
            checkpoint,
            trigger="available-now",
            job_name="road-feed-1",
        )

    with pytest.raises(ValueError, match="source is required"):
        start_ingest(None)
    with pytest.raises(FileNotFoundError):
        start_ingest(str(tmp_path / "nowhere"))
    start_ingest(str(tmp_path)).awaitTermination()
    assert spark.catalog.tableExists(f"{database}.road_feed_1")


def test_folder_ingest_loads_each_file_once(stream):
    job = stream(ingest.start_folder_ingest, schemas.MESSAGES_SCHEMA, clock=CLOCK)
    snapshot = make_snapshot(make_line(segment_id=1), make_line(segment_id=2))
    write_landing_file(job.inbox / "empty.csv", "12:00:00", "")
    write_landing_file(job.inbox / "cut_off.csv", "12:00:10", snapshot[:-40])
    assert values(job.run(), "segment_id") == [1]
    write_landing_file(job.inbox / "same_minute.csv", "12:00:20", snapshot)
    write_landing_file(job.inbox / "next_minute.csv", "12:01:20", snapshot)
    assert values(job.run(), "segment_id") == [1, 1, 2, 2]
    assert values(job.table("out_quarantine"), "message_id") == ["cut_off.csv"]


def test_window_and_lateness_are_configurable(stream):
    rules = Rules(window=timedelta(minutes=10), lateness=timedelta(seconds=90))
    schema = f"{schemas.MESSAGES_SCHEMA}, arrival_time timestamp"
    job = stream(ingest.start_acceptance_log, schema, clock=CLOCK, rules=rules)
    job.send(make_reading_message("12:01", 1), make_reading_message("12:11:29.999", 2))
    job.send(
        make_reading_message("12:09", 1),
        make_reading_message("12:00", 3),
        make_reading_message("12:11:30", 4),
    )
    assert values(job.send(make_reading_message("12:09", 5)), "segment_id") == [
        1,
        2,
        3,
        4,
    ]
    assert job.state_rows() == 2


def test_windows_emit_on_time_late_and_final_panes(spark, database, stream):
    job = stream(start_live_panes, schemas.DELIVERED_MESSAGES_SCHEMA, clock=CLOCK)

    def make_pull(arrival_time, *messages):
        return [
            message | {"arrival_time": instant(arrival_time)} for message in messages
        ]

    first_pull = make_pull(
        "13:00",
        make_reading_message("12:00:50", 1, speed=2),
        make_reading_message("12:00:59.999", 2, speed=3),
    )
    second_pull = make_pull(
        "13:01",
        make_reading_message("12:00:10", 1, speed=1),
        make_message("12:01", "junk"),
    )
    assert values(job.send(*first_pull, *second_pull), "speed") == []
    assert values(
        job.send(*make_pull("13:02", make_reading_message("12:00:30", 1, speed=5))),
        "speed",
    ) == [1, 3]
    rest_of_pull = make_pull(
        "13:02",
        make_reading_message("12:00:20", 1, speed=4),
        make_reading_message("12:06", 9, speed=7),
    )
    job.send(
        *rest_of_pull, *make_pull("13:03", make_reading_message("12:00:59", 3, speed=6))
    )
    assert values(job.redo_last_batch(), "speed") == [1, 3, 4]

    for _ in range(2):
        finish_live_panes(spark, database, "out", str(job.checkpoint), CLOCK)
    assert job.table().dtypes == [
        (field.name, field.type) for field in traffic_fields()
    ]
    expected_panes = [(1, None), (3, None), (4, instant("13:02")), (7, None)]
    assert values(job.table("out_panes"), "speed", "late_arrival") == expected_panes
    assert values(job.table("out_quarantine"), "line_text") == ["junk"]


def test_stream_fails_on_unset_values_but_not_on_malformed_lines(stream):
    job = stream(
        ingest.start_stream_ingest,
        schemas.MESSAGES_SCHEMA,
        clock=CLOCK,
        on_invalid="fail",
    )
    job.send(make_message("12:00", make_line(), "junk"))
    with pytest.raises(StreamingQueryException, match="unset_speed"):
        job.send(
            make_reading_message("12:01", 2), make_reading_message("12:01", 3, speed=-2)
        )
    assert values(job.table(), "segment_id") == [1]


def test_dated_table_has_one_partition_per_publish_date(spark, database, stream):
    create_dated_table(spark, database, "out")
    job = stream(ingest.start_stream_ingest, schemas.MESSAGES_SCHEMA, clock=CLOCK)
    job.send(
        make_reading_message("2024-03-16 23:59", 1), make_reading_message("00:00", 2)
    )
    job.send(make_message("00:01", make_line(segment_id=3), "junk"))
    partitions = Table(spark, database, "out").partitions()
    assert partitions == ["publish_date=2024-03-16", "publish_date=2024-03-17"]
    assert values(job.table().filter("publish_date = '2024-03-17'"), "segment_id") == [
        2,
        3,
    ]
    assert values(job.table("out_quarantine"), "line_text") == ["junk"]


def test_hot_key_is_partially_deduplicated_before_shuffle(stream):
    job = stream(ingest.start_stream_ingest, schemas.MESSAGES_SCHEMA, clock=CLOCK)
    lines = [make_line(segment_id=1 if i % 3 == 0 else i + 1) for i in range(9000)]
    assert (
        job.send(
            make_message("12:00", *lines), make_reading_message("13:00", 1)
        ).count()
        == 6002
    )
    # Spark counts rows dropped by the watermark at the stateful operator, which runs after the shuffle.
    job.send(make_message("12:00", *lines))
    assert 6000 < job.progress.stateOperators[0].numRowsDroppedByWatermark < 6010


def test_takeover_processes_backlog_without_gaps_or_duplicates(spark, database, stream):
    spark.sql(
        f"CREATE TABLE {database}.out ({', '.join(f'{f.name} {f.type}' for f in traffic_fields())})"
    )
    loaded_messages = [
        make_reading_message("11:59", 1),
        make_reading_message("12:00:19.999", 2, speed=1),
    ]
    traffic_batch(
        make_df(spark, loaded_messages, schemas.MESSAGES_SCHEMA), CLOCK
    ).write.insertInto(f"{database}.out")
    read_options = StreamReadOptions(
        batch_limit=1, source_options={"pathGlobFilter": "part-*"}
    )
    job = stream(
        start_takeover,
        schemas.MESSAGES_SCHEMA,
        handover=instant("12:00:20"),
        clock=CLOCK,
        intake=read_options,
    )
    (job.inbox / "notes.txt").write_text("not a message")
    write_rows(
        job.inbox, loaded_messages, schemas.MESSAGES_SCHEMA, landed="2020-01-01 00:00"
    )
    write_rows(
        job.inbox,
        [make_reading_message("12:00:20", 2), make_reading_message("12:00:20", 3)],
        schemas.MESSAGES_SCHEMA,
        "2022-01-01 00:00",
    )
    job.send(make_reading_message("12:01", 2, speed=4))
    assert job.progress.batchId == 2
    assert values(job.redo_last_batch(), "segment_id", "speed") == [
        (1, 18),
        (2, 1),
        (2, 4),
        (3, 18),
    ]


def test_takeover_rejects_table_with_mismatched_schema(spark, database, stream):
    spark.sql(f"CREATE TABLE {database}.out (segment_id bigint)")
    with pytest.raises(ValueError, match="columns do not match"):
        stream(start_takeover, schemas.MESSAGES_SCHEMA, handover=instant("12:00")).run()
    assert [table.name for table in spark.catalog.listTables(database)] == ["out"]


def test_converts_kafka_records_to_messages(spark):
    assert kafka_reader_options("kafka://a:9092,b:9092/roads") == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "roads",
    }
    records_df = spark.createDataFrame(
        [
            ("roads", 0, offset, instant("12:00"), text.encode())
            for offset, text in ((10, "é"), (9, ""))
        ],
        "topic string, partition int, offset bigint, timestamp timestamp, value binary",
    )
    messages = values(messages_from_records(records_df))
    assert [row[1:] for row in messages] == [
        (instant("12:00"), ""),
        (instant("12:00"), "é"),
    ]
