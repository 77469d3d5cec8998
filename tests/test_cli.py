from datetime import date

import pytest

from roadflow import schemas
from roadflow.cli import build_parser, main
from roadflow.sinks.catalog import read_table
from tests.rows import (
    CLOCK,
    instant,
    make_line,
    make_message,
    reading,
    values,
    write_rows,
)


@pytest.fixture
def topic(tmp_path):
    messages = [
        make_message("12:00", make_line(), message_id="a"),
        make_message("12:03", make_line(), message_id="b"),
    ]
    return write_rows(tmp_path / "topic", messages, schemas.MESSAGES_SCHEMA)


def test_options_are_passed_to_job(spark, database, topic, tmp_path):
    main(
        f"stream-ingest --source {topic} --database {database} --checkpoint {tmp_path}/checkpoint "
        "--job-name north-side --clock 2024-03-18 --window 5m --heavy-max 18 --trigger available-now "
        "--batch-limit 1 --source-options pathGlobFilter=*.parquet".split()
    )
    table = read_table(spark, database, "north_side")
    assert values(table, "traffic", "processing_time") == [("heavy", CLOCK)]


def test_creates_loads_and_expires_date_partitioned_table(
    spark, database, topic, capsys
):
    for command in (
        "create-dated-table",
        f"batch-ingest --source {topic}",
        "keep-up --retention 3d",
    ):
        main(f"{command} --database {database} --table live".split())
    assert capsys.readouterr().out == "2024-03-17 expired\n"
    assert read_table(spark, database, "live").isEmpty()


def test_run_date_is_parsed_as_date(spark, database, topic, tmp_path):
    deliveries = [{"message_id": "a", "arrival_time": instant("12:01")}]
    deliveries_path = write_rows(
        tmp_path / "log", deliveries, schemas.DELIVERIES_SCHEMA
    )
    main(
        f"incremental-ingest --source {topic} --deliveries {deliveries_path} --database {database} "
        "--table readings --run-date 2024-03-17".split()
    )
    assert values(read_table(spark, database, "readings_runs")) == [
        (1, 0, 1, 1, date(2024, 3, 17))
    ]


def test_job_reads_output_table_of_upstream_job(spark, database, topic):
    main(
        f"stage-readings --source {topic} --database {database} --table staged".split()
    )
    main(
        f"upsert-register --readings table://{database}.staged --database {database} --table roads".split()
    )
    assert values(read_table(spark, database, "roads"), "segment_id", "speed") == [
        (1, 18)
    ]


def test_saved_models_forecast_unobserved_slot(spark, database, data_root, tmp_path):
    history_path = data_root / "sf0.001" / "segment_readings.parquet"
    models_dir = tmp_path / "models"
    main(
        f"train-outlook --readings {history_path} --before 2024-03-17 --models {models_dir}".split()
    )
    latest = [reading(1, "11:50", 4), reading(2, "11:50", 11), reading(3, "11:59", 40)]
    readings_path = write_rows(
        tmp_path / "latest", [*latest, reading(4, "11:40", 9)], schemas.READINGS_SCHEMA
    )
    main(
        f"write-outlook --readings {readings_path} --slot-start 2024-03-17T12:00 --models {models_dir} "
        f"--database {database} --table outlook".split()
    )
    jammed, slow, fast = (
        read_table(spark, database, "outlook").orderBy("segment_id").collect()
    )
    assert jammed.predicted_speed < slow.predicted_speed < fast.predicted_speed
    assert jammed.risk is None and slow.risk > fast.risk


def test_named_query_writes_result(spark, data_root, tmp_path):
    output = str(tmp_path / "result")
    main(
        f"query --name header_drift --data-dir {data_root}/sf0.001 --output {output}".split()
    )
    assert True in values(spark.read.parquet(output), "positional")


def test_missing_source_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["batch-ingest", "--table", "traffic"])
    assert "--source" in capsys.readouterr().err
