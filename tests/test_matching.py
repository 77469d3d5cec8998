import math

from roadflow import schemas
from roadflow.plans.network.matching import rescue_unset_ids
from roadflow.sinks.catalog import read_table
from tests.rows import make_df, reading, make_segment, values

DEGREES_PER_MILE = 180 / math.pi / 3958.8


def test_readings_are_staged_with_nearest_segment_id_or_quarantined(
    spark, database, as_if_large
):
    segments = [
        make_segment(5, (0.0, 0.0), (1.0, 0.0)),
        make_segment(4, (-0.0, 0.0), (1.0, 0.0)),
        make_segment(0, (0.0, 0.0), (1.0, 0.0)),
        make_segment(3, (0.04 * DEGREES_PER_MILE, 0.0), (1.0, 0.0)),
        make_segment(6, (90.0, 10.0), (10.0, 179.9999)),
    ]
    coords_by_speed = {
        1: ((0.0, 0.0), (1.0, 0.0)),
        2: ((0.0899 * DEGREES_PER_MILE, 0.0), (1.0, 0.0)),
        3: ((0.0901 * DEGREES_PER_MILE, 0.0), (1.0, 0.0)),
        4: ((1.0, 0.0), (0.0, 0.0)),
        5: ((90.0, -120.0), (10.0, -179.9999)),
        6: ((math.nan, 0.0), (1.0, None)),
    }
    rows = [
        reading(0, "12:00", 0) | make_segment(0, *coords, speed=speed)
        for speed, coords in coords_by_speed.items()
    ]
    inputs = make_df(spark, [*rows, *rows, reading(9, "12:00", 9)]), make_df(
        spark, segments, schemas.REGISTER_SCHEMA
    )
    for _ in range(2):
        result = rescue_unset_ids(*inputs, database, "staged")
    assert values(result, "speed", "candidates") == [
        (1, 3),
        (2, 1),
        (3, 0),
        (4, 0),
        (5, 1),
        (6, 0),
    ]
    assert values(read_table(spark, database, "staged"), "speed", "segment_id") == [
        (1, 4),
        (2, 3),
        (5, 6),
    ]
    assert values(read_table(spark, database, "staged_quarantine"), "speed") == [
        3,
        4,
        6,
    ]
