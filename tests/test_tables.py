from datetime import date, timedelta

import pytest
from pyspark.sql.functions import assert_true, col, lit

from roadflow.folders import Folder, create_scratch_folder, generate_unique_name
from roadflow.sinks.catalog import create_database, read_table
from roadflow.sinks.tables import ROWS_FOLDER, Table, append_table, replace_table
from roadflow.sinks.upkeep import superseded_folders
from tests.rows import values

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
DAILY_SCHEMA = "day date, n int"


def make_failing_df(spark):
    return spark.range(8).filter(assert_true(col("id") < 7, "lost").isNull())


def days(spark, *rows):
    return spark.createDataFrame(rows, DAILY_SCHEMA).coalesce(1)


def test_append_does_not_deduplicate_rows(spark, database):
    for _ in range(2):
        append_table(spark.range(2), f"spark_catalog.{database}", "numbers")
    assert values(spark.sql(f"SELECT * FROM {database}.numbers")) == [0, 0, 1, 1]


@pytest.mark.parametrize(
    "layout",
    ["", "PARTITIONED BY (day)", "PARTITIONED BY (day, n)", "LOCATION '{}/a b'"],
)
def test_appends_to_table_created_with_sql(spark, database, tmp_path, layout):
    spark.sql(
        f"CREATE TABLE {database}.own (note string, {DAILY_SCHEMA}) {layout.format(tmp_path)}"
    )
    spark.sql(
        f"INSERT INTO {database}.own (note, day, n) VALUES ('old', DATE '{MONDAY}', 1)"
    )
    original_dtypes = read_table(spark, database, "own").dtypes
    append_table(
        days(spark, (MONDAY, 1), (None, 2)).withColumn("note", lit("new")),
        database,
        "own",
    )
    result_df = read_table(spark, database, "own")
    assert result_df.dtypes == original_dtypes
    assert values(result_df, "note", "day") == [
        ("new", None),
        ("new", MONDAY),
        ("old", MONDAY),
    ]


def test_rejects_invalid_schema_partitioning_load_id_and_format(spark, database):
    table = append_table(spark.range(2), database, "numbers")
    with pytest.raises(ValueError, match="columns do not match"):
        table.append(spark.range(2).select(col("id").cast("string")))
    with pytest.raises(ValueError, match="columns do not match"):
        Table(spark, database, "numbers", "id bigint, more int")
    with pytest.raises(ValueError, match="not partitioned by id"):
        Table(spark, database, "numbers", "id bigint", by=["id"])
    with pytest.raises(ValueError, match="load id"):
        table.append(spark.range(2), "../elsewhere")
    spark.sql(f"CREATE TABLE {database}.text (id bigint) USING csv")
    with pytest.raises(ValueError, match="not a Parquet table"):
        append_table(spark.range(2), database, "text")


@pytest.mark.parametrize("write", [append_table, replace_table])
def test_dropped_table_is_recreated_empty(spark, database, write):
    for _ in range(2):
        table = write(spark.range(1), database, "numbers")
    spark.sql(f"DROP TABLE {table.name}")
    assert values(Table(spark, database, "numbers", "id bigint").read()) == []


def test_failed_write_leaves_table_unchanged(spark, database):
    appended_table = append_table(spark.range(1), database, "growing")
    replaced_table = replace_table(spark.range(1), database, "replaced")
    for write in (appended_table.append, replaced_table.replace):
        with pytest.raises(Exception, match="lost"):
            write(make_failing_df(spark))
    assert values(appended_table.read()) == values(replaced_table.read()) == [0]


def test_retry_completes_load_interrupted_while_moving_files(
    spark, database, monkeypatch
):
    def move_one_file_then_fail(file, target):
        monkeypatch.undo()
        file.move_to(target)
        raise OSError("lost")

    monkeypatch.setattr(Folder, "move_to", move_one_file_then_fail)
    with pytest.raises(OSError):
        Table(spark, database, "numbers", "id bigint").append(
            spark.range(4, numPartitions=4), "a"
        )
    table = Table(spark, database, "numbers")
    table.append(spark.range(4, numPartitions=1), "a")
    assert values(table.read()) == [0, 1, 2, 3]


def test_recovers_unregistered_tables_without_uncommitted_writes(spark, tmp_path):
    def open_tables():
        database = create_database(spark, f"db_{generate_unique_name()}", str(tmp_path))
        partition_columns = {"grown": [], "replaced": [], "daily": ["day"]}
        return [
            Table(spark, database, name, DAILY_SCHEMA, columns)
            for name, columns in partition_columns.items()
        ]

    appended_table, replaced_table, daily_table = open_tables()
    for write in (appended_table.append, replaced_table.replace, daily_table.append):
        write(days(spark, (MONDAY, 1), (TUESDAY, 2)))
    for write in (appended_table.append, replaced_table.replace, daily_table.replace):
        write(days(spark, (TUESDAY, 3)))
    days(spark, (MONDAY, 9)).write.parquet(
        ((appended_table.folder / "_loads").fresh() / ROWS_FOLDER).path
    )
    assert [values(table.read(), "n") for table in open_tables()] == [
        [1, 2, 3],
        [3],
        [1, 3],
    ]


@pytest.mark.parametrize(
    ("keep", "own_versions"), [(timedelta(hours=1), 5), (timedelta(0), 1)]
)
def test_replace_can_read_from_same_table_and_retains_versions_by_age(
    spark, database, keep, own_versions
):
    versions_folder = (
        replace_table(spark.range(1), database, "counter").folder / "_versions"
    )
    [initial_version] = versions_folder.finished()
    table = Table(spark, database, "counter", keep=keep)
    for _ in range(5):
        table.replace(table.read().select((col("id") + 1).alias("id")))
    assert values(table.read()) == [5]
    assert initial_version.exists()
    assert len(versions_folder.finished()) == 1 + own_versions


def test_replace_overwrites_or_clears_individual_partitions(spark, database):
    table = Table(spark, database, "daily", DAILY_SCHEMA, by=["day"])
    table.replace(days(spark, (MONDAY, 1), (TUESDAY, 2)))
    table.replace(days(spark, (TUESDAY, 3)))
    assert values(table.read()) == [(MONDAY, 1), (TUESDAY, 3)]
    table.replace(days(spark), [MONDAY])
    assert values(table.read()) == [(TUESDAY, 3)]


def test_merge_rewrites_only_affected_partitions(spark, database):
    table = Table(spark, database, "daily", DAILY_SCHEMA, by=["day"])
    table.merge(
        days(spark, (MONDAY, 1), (TUESDAY, 2)),
        lambda existing_df, new_df: existing_df.union(new_df),
    )
    files_before = set(table.read().inputFiles())
    table.merge(
        days(spark, (TUESDAY, 3)), lambda existing_df, new_df: existing_df.union(new_df)
    )
    assert values(table.read(), "n") == [1, 2, 3]
    assert [
        str(MONDAY) in file for file in files_before & set(table.read().inputFiles())
    ] == [True]


def test_only_unreferenced_folders_are_listed_as_superseded(spark, tmp_path):
    database = create_database(spark, "with_a_space", str(tmp_path / "a b"))
    daily_table = Table(spark, database, "daily", DAILY_SCHEMA, by=["day"])
    daily_table.append(days(spark, (MONDAY, 0), (TUESDAY, 1)))
    daily_table.replace(days(spark, (MONDAY, 2)))
    for version in range(3):
        replace_table(spark.range(version, version + 1), database, "versions")

    def read_superseded(table_name):
        folders = superseded_folders(
            spark, database, table_name, older_than=timedelta(0)
        )
        return [values(spark.read.parquet(folder)) for folder in folders]

    assert read_superseded("daily") == [[0]]
    assert read_superseded("versions") == [[0], [1]]
    assert superseded_folders(spark, database, "versions") == []


def test_replace_is_visible_to_other_sessions(spark, database):
    table = Table(spark, database, "counter", "id bigint")
    reader_session = spark.newSession()
    for version in range(2):
        table.replace(spark.range(version, version + 1))
        assert values(read_table(reader_session, database, "counter")) == [version]


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert create_scratch_folder(spark, "test").path.startswith(
        Folder(spark, root).qualified() + "/"
    )
