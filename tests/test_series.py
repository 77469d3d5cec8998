"""Compare the operators that split skewed keys with plain Python results over unsplit keys."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from roadflow.operators.skew import (
    PartialAggregate,
    join_lookup_table,
    with_group_totals,
)
from tests.rows import make_df, values

GAP = timedelta(minutes=20)


@pytest.fixture(scope="module")
def series():
    """Generate speed series: segment 1 is constant across many blocks, 2 changes often, 3 is sparse."""
    rng = random.Random(5)
    points_by_segment = {}
    for segment_id, change_prob, intervals in (
        (1, 0.01, [5, 20]),
        (2, 0.4, [1, 10, 20, 21]),
        (3, 0.3, [20, 500]),
    ):
        timestamp, speed, points_by_segment[segment_id] = datetime(1969, 12, 30), 0, []
        for _ in range(300):
            timestamp += timedelta(minutes=rng.choice(intervals))
            speed = rng.randrange(3) if rng.random() < change_prob else speed
            points_by_segment[segment_id].append((timestamp, speed))
    return points_by_segment


@pytest.fixture
def rows(spark, series, as_if_large):
    records = (
        {"segment_id": segment_id, "last_update": timestamp, "speed": speed}
        for segment_id, points in series.items()
        for timestamp, speed in points
    )
    return make_df(
        spark, records, "segment_id bigint, last_update timestamp_ntz, speed int"
    )


def test_partial_aggregates_combine_into_group_totals(rows, series):
    aggregates = {"total": PartialAggregate(F.sum("speed"), F.sum)}
    result_df = with_group_totals(rows, ["segment_id"], ["last_update"], aggregates)
    assert values(result_df, "segment_id", "total") == [
        (segment_id, sum(speed for _, speed in points))
        for segment_id, points in series.items()
        for _ in points
    ]


def test_large_lookup_join_preserves_each_row_once(spark, rows, series):
    lookup_df = spark.createDataFrame(
        [(1, "Oak"), (9, "Elm")], "segment_id bigint, street string"
    )
    assert values(
        join_lookup_table(rows, lookup_df, ["segment_id"], ["last_update"]),
        "segment_id",
        "street",
    ) == [
        (segment_id, "Oak" if segment_id == 1 else None)
        for segment_id in series
        for _ in series[segment_id]
    ]
