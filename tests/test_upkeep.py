from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from roadflow.plans.history.retention import table_upkeep
from roadflow.sinks.catalog import read_table
from roadflow.sinks.tables import Table
from roadflow.sinks.upkeep import get_partition_file_stats, keep_up
from roadflow.specs import load_spec_sql
from tests.compare import assert_same_rows, run_sql
from tests.executions import executions
from tests.rows import values

DAYS = [date(2024, 3, day) for day in (1, 2, 3)]


@pytest.fixture
def table(spark, database):
    return Table(spark, database, "loaded", "id bigint, day date", by=["day"])


def load(table, day, start, stop, load_id=None):
    table.append(
        table.spark.range(start, stop, numPartitions=2).withColumn("day", lit(day)),
        load_id,
    )


def test_maintenance_report_matches_expected_partition_stats(spark, data_dir):
    expected_sql = f"""
        SELECT {load_spec_sql("publish_date")} AS publish_date,
               CASE WHEN publish_date < '2024-03-08' THEN 'expired'
                    WHEN publish_date < '2024-03-17' THEN 'compacted' ELSE 'open' END AS outcome,
               count(*) AS rows_before, count(DISTINCT floor(epoch(publish_time) / 3600)) AS files_before,
               if(outcome = 'expired', 0, rows_before) AS rows_after,
               CASE outcome WHEN 'open' THEN files_before WHEN 'compacted' THEN 1 ELSE 0 END AS files_after,
               if(outcome = 'expired', 0, count(DISTINCT segment_id)) AS segments,
               if(outcome = 'expired', 0, sum(speed))::BIGINT AS speed_sum
        FROM segment_readings GROUP BY 1
    """
    assert_same_rows(table_upkeep(spark, data_dir), run_sql(expected_sql, data_dir))


def test_file_partition_and_commit_marker_counts_stay_bounded_across_batches(
    spark, database, table
):
    for batch_id in range(18):
        load(
            table,
            DAYS[batch_id // 6],
            2 * batch_id,
            2 * batch_id + 2,
            f"stream@{batch_id}",
        )
    assert len((table.folder / "_loads").names()) == 1 and len(table.partitions()) == 3

    def run_maintenance(clock):
        return list(
            keep_up(
                spark, database, "loaded", clock, timedelta(days=2), file_rows=10
            ).values()
        )

    assert run_maintenance(datetime(2024, 3, 4, 0, 4, 59)) == [
        "expired",
        "compacted",
        "open",
    ]
    assert values(get_partition_file_stats(table), "day", "files") == [
        (DAYS[1], 2),
        (DAYS[2], 12),
    ]
    assert run_maintenance(datetime(2024, 3, 4, 0, 5)) == ["compacted", "compacted"]
    compacted_files = sorted(table.read().inputFiles())
    run_maintenance(datetime(2024, 3, 4, 0, 5))
    assert (
        sorted(table.read().inputFiles()) == compacted_files
        and len(compacted_files) == 4
    )
    assert values(table.read(), "id") == list(range(12, 36))


@pytest.mark.parametrize("crash", [None, "before the switch", "after the switch"])
def test_compaction_preserves_concurrent_appends_even_after_crash(
    spark, database, table, monkeypatch, crash
):
    def append_and_switch(target_table, folders):
        monkeypatch.undo()
        spark.sql(f"INSERT INTO {table.name} VALUES (4, DATE '{DAYS[0]}')")
        assert values(read_table(spark, database, "loaded"), "id") == [0, 1, 2, 3, 4]
        if crash != "before the switch":
            target_table._point(folders)
        if crash:
            raise OSError("lost")

    load(table, DAYS[0], 0, 4)
    monkeypatch.setattr(Table, "_point", append_and_switch)
    if crash:
        with pytest.raises(OSError):
            keep_up(spark, database, "loaded")
        assert values(read_table(spark, database, "loaded").filter("id < 4"), "id") == [
            0,
            1,
            2,
            3,
        ]
    keep_up(spark, database, "loaded")
    load(table, DAYS[0], 5, 6)
    assert values(table.read(), "id") == [0, 1, 2, 3, 4, 5]


def test_compacts_unevenly_sized_files_without_shuffle(spark, database, table):
    for start, stop in ((0, 23), (23, 25), (25, 27), (27, 29)):
        load(table, DAYS[0], start, stop)
    with executions(spark) as actions:
        keep_up(spark, database, "loaded", file_rows=10)
    [rewrite_plan] = [action.plan for action in actions if "WriteFiles" in action.plan]
    assert "Exchange" not in rewrite_plan
    [(file_count, max_rows_per_file)] = values(
        get_partition_file_stats(table), "files", "fullest"
    )
    assert file_count <= 6 and max_rows_per_file <= 10
    assert values(table.read(), "id") == list(range(29))
