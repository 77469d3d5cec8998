"""Check that each approximate aggregate is within its error bound of the exact result."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from roadflow.plans.reports import estimates
from roadflow.specs import load_spec_sql
from tests.compare import run_sql, sorted_rows
from tests.rows import make_df, reading, values

MEASURED_READINGS_SQL = "FROM segment_readings WHERE segment_id <> 0 AND speed >= 0"


def assert_percentile(estimate, samples, quantile, rank_error):
    assert estimate in samples
    assert sum(value < estimate for value in samples) <= (quantile + rank_error) * len(
        samples
    )
    assert sum(value <= estimate for value in samples) >= (quantile - rank_error) * len(
        samples
    )


def test_speed_percentiles(spark, data_dir):
    exact = run_sql(
        f"SELECT street, direction, list(speed) {MEASURED_READINGS_SQL} GROUP BY 1, 2",
        data_dir,
    )
    approx = estimates.approx_speed_percentiles(spark, data_dir).toArrow()
    assert approx.column_names == [
        "street",
        "direction",
        "readings",
        "p15",
        "p50",
        "p85",
    ]
    for row, (*key, speeds) in zip(
        sorted_rows(approx), sorted_rows(exact), strict=True
    ):
        assert row[:3] == (*key, len(speeds))
        for estimate, quantile in zip(row[3:], (0.15, 0.5, 0.85)):
            assert_percentile(estimate, speeds, quantile, 0.01)


def test_reading_age_percentiles(spark, data_dir):
    age_expr = "floor((epoch_us(publish_time) - epoch_us(last_update)) / 1e6)::BIGINT"
    sql = f"SELECT date_trunc('hour', publish_time), list({age_expr}) {MEASURED_READINGS_SQL} GROUP BY 1"
    approx = estimates.approx_reading_age(spark, data_dir).toArrow()
    assert approx.column_names[2:] == ["p50_age", "p90_age", "p99_age", "max_age"]
    for row, (hour, ages) in zip(
        sorted_rows(approx), sorted_rows(run_sql(sql, data_dir)), strict=True
    ):
        assert (*row[:2], row[5]) == (hour, len(ages), max(ages))
        for estimate, quantile in zip(row[2:5], (0.5, 0.9, 0.99)):
            assert_percentile(estimate, ages, quantile, 0.005)


def test_distinct_counts(spark, data_dir):
    sql = f"""
        WITH usable AS (
            SELECT *, {load_spec_sql("publish_date")} AS day FROM segment_readings
            WHERE {load_spec_sql("is_usable")}
        )
        SELECT today, count(*) FILTER (day = today),
               count(DISTINCT segment_id) FILTER (day = today),
               count(DISTINCT (segment_id, last_update)) FILTER (day = today),
               count(DISTINCT segment_id), count(DISTINCT (segment_id, last_update))
        FROM (SELECT DISTINCT day AS today FROM usable) JOIN usable ON day BETWEEN today - 6 AND today
        GROUP BY today
    """
    approx_rows = values(estimates.approx_distinct_counts(spark, data_dir))
    for row, exact in zip(
        approx_rows, sorted_rows(run_sql(sql, data_dir)), strict=True
    ):
        assert row[:2] == exact[:2]
        assert row[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_stored_sketches_support_arbitrary_date_ranges(spark, database):
    for day, segment_ids in ((1, range(1, 5)), (2, range(3, 8)), (9, range(20, 30))):
        rows = [
            reading(n, "2024-03-01 08:00", 5, f"2024-03-0{day} 09:00")
            for n in segment_ids
        ]
        sketches = estimates.store_daily_sketches(
            make_df(spark, rows), database, "sketches"
        )
    counts = estimates.estimate_distinct_between(
        sketches, date(2024, 3, 1), date(2024, 3, 8)
    )
    assert values(counts) == [(7, 7)]


def assert_frequent(approx_rows, exact_rows):
    counts_by_key = {
        (day, segment_id): (count, total)
        for day, segment_id, count, total in approx_rows
    }
    assert len(counts_by_key) == len(approx_rows)
    for day, segment_id, count, total in exact_rows:
        if (day, segment_id) in counts_by_key:
            assert count >= 0.005 * total
            assert counts_by_key.pop((day, segment_id)) == (
                pytest.approx(count, abs=0.005 * total),
                total,
            )
        else:
            assert count < 0.01 * total
    assert not counts_by_key


def test_frequent_segments(spark, data_dir):
    sql = f"""
        SELECT day, segment_id, count(*), (sum(count(*)) OVER (PARTITION BY day))::BIGINT
        FROM (SELECT *, {load_spec_sql("publish_date")} AS day FROM segment_readings) GROUP BY 1, 2
    """
    approx_rows = values(estimates.chatty_segments(spark, data_dir))
    assert_frequent(approx_rows, sorted_rows(run_sql(sql, data_dir)))


def test_frequent_segments_are_found_when_cardinality_exceeds_counters(spark):
    bucket = col("id") % 1000
    segment_id = when(bucket < 10, -1).when(bucket < 14, -2).otherwise(col("id"))
    readings = spark.range(300_000, numPartitions=7).select(
        segment_id.alias("segment_id"), timestamp_seconds(lit(0)).alias("publish_time")
    )
    exact_rows = [
        (date(1970, 1, 1), -1, 3000, 300_000),
        (date(1970, 1, 1), -2, 1200, 300_000),
    ]
    assert_frequent(values(estimates.find_frequent_segments(readings)), exact_rows)
