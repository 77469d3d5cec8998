"""Compare graph algorithms with brute-force results on networks split into many spatial partitions."""

import math
import random

import pytest

from roadflow import schemas
from roadflow.operators import patches, routes
from roadflow.operators.components import find_connected_components
from roadflow.plans.network.connectivity import find_connected_networks
from roadflow.plans.network.driving import miles_to_jam, find_reachable_pairs
from roadflow.session import temporary_settings
from tests.rows import make_df, make_segment, values

pytestmark = pytest.mark.usefixtures("as_if_large")


def point(row, endpoint):
    coordinates = row[f"{endpoint}_latitude"], row[f"{endpoint}_longitude"]
    is_valid = all(value is not None and not math.isnan(value) for value in coordinates)
    return coordinates if is_valid else (row["segment_id"], endpoint)


@pytest.fixture(scope="module")
def town():
    """Build a partial grid with shuffled IDs, loops, parallel edges, invalid coordinates and a high-degree node."""
    rng = random.Random(3)
    edges = [((0.0, 0.0), (float(rng.randrange(40, 60)), 0.0)) for _ in range(60)]
    for _ in range(220):
        y = float(rng.randrange(-4, 5))
        x = float(rng.randrange(-5, 6))
        dy, dx = rng.choice([(0, 1), (1, 0), (0, -1), (-1, 0), (0, 0)])
        edges.append(((-y, x), (-y + dy, x + dx)))
    edges += [
        ((math.nan, 1.0), (1.0, 1.0)),
        ((9.0, 9.0), (math.nan, 1.0)),
        ((None, None),) * 2,
    ]
    ids = rng.sample(range(2**60, 2**60 + 1000), len(edges))
    return [
        make_segment(
            segment_id,
            *edge,
            speed=rng.choice([None, -1, 0, *[40, 50, 60] * 9]),
            segment_length=rng.choice([0.125, 0.25, 0.5, 1.5]),
        )
        for segment_id, edge in zip(ids, edges)
    ]


def make_segment_chain(length, **fields):
    """Build a west-to-east chain of connected segments with shuffled IDs."""
    ids = random.Random(1).sample(range(length), length)
    return [
        make_segment(ids[n], (0.0, n / 1000), (0.0, (n + 1) / 1000), **fields)
        for n in range(length)
    ]


def reference_shortest_paths(rows, cost_fn):
    """Compute all-pairs shortest path costs by edge relaxation, including the source and target segments."""
    successors = {
        a["segment_id"]: [b for b in rows if point(b, "start") == point(a, "end")]
        for a in rows
    }
    min_costs = {(row["segment_id"],) * 2: cost_fn(row) for row in rows}
    queue = list(min_costs)
    for src, dst in queue:
        for row in successors[dst]:
            pair = (src, row["segment_id"])
            total = min_costs[src, dst] + cost_fn(row)
            if total < min_costs.get(pair, math.inf):
                min_costs[pair] = total
                queue.append(pair)
    return min_costs


def reference_components(rows):
    components = []
    for row in rows:
        points, ids = {point(row, "start"), point(row, "end")}, {row["segment_id"]}
        for connected in [
            component for component in components if component[0] & points
        ]:
            components.remove(connected)
            points, ids = points | connected[0], ids | connected[1]
        components.append((points, ids))
    return sorted(
        (segment_id, min(ids), len(ids)) for _, ids in components for segment_id in ids
    )


def test_connected_components_are_computed_per_layer(spark, town, monkeypatch):
    monkeypatch.setattr(patches, "PATCH_ROWS", 10)
    layers = {0: town, 1: town[::2]}
    rows = [
        row | {"layer": layer} for layer, segments in layers.items() for row in segments
    ]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    ):
        result = find_connected_components(
            make_df(spark, rows, f"{schemas.REGISTER_SCHEMA}, layer bigint")
        )
    assert values(result) == [
        (layer, *row)
        for layer, segments in layers.items()
        for row in reference_components(segments)
    ]


def test_long_chain_forms_single_network(spark):
    networks = find_connected_networks(
        make_df(spark, make_segment_chain(20_000), schemas.REGISTER_SCHEMA)
    )
    assert values(networks.drop("segment_id").distinct()) == [(0, 20_000)]


def test_miles_to_nearest_jam_matches_reference(spark, town):
    lengths = {row["segment_id"]: row["segment_length"] for row in town}
    jammed_ids = {row["segment_id"] for row in town if row["speed"] == 0}
    expected = dict.fromkeys(lengths)
    for (src, dst), miles in reference_shortest_paths(
        town, lambda row: row["segment_length"]
    ).items():
        if dst in jammed_ids and (
            expected[src] is None or miles - lengths[dst] < expected[src]
        ):
            expected[src] = miles - lengths[dst]
    assert (
        dict(values(miles_to_jam(make_df(spark, town, schemas.REGISTER_SCHEMA))))
        == expected
    )


def test_jam_distance_propagates_along_long_chain_one_partition_at_a_time(
    spark, monkeypatch
):
    recomputed_counts = []
    original = routes._settled_again
    monkeypatch.setattr(
        routes,
        "_settled_again",
        lambda *a: recomputed_counts.append(len(a[2])) or original(*a),
    )
    rows = make_segment_chain(20_000)
    rows[-1]["speed"] = 3
    distances = dict(
        values(miles_to_jam(make_df(spark, rows, schemas.REGISTER_SCHEMA)))
    )
    assert [distances[row["segment_id"]] for row in reversed(rows)] == [
        n / 2 for n in range(20_000)
    ]
    assert recomputed_counts == [*[1] * 7, 7]


def test_fastest_routes_within_time_limit_match_reference(spark, town):
    drivable = [row for row in town if (row["speed"] or 0) > 0]
    travel_times = reference_shortest_paths(
        drivable, lambda row: 3600 * row["segment_length"] / row["speed"]
    )
    expected = {
        pair: seconds
        for pair, seconds in travel_times.items()
        if pair[0] != pair[1] and seconds < 300.5
    }
    actual = values(find_reachable_pairs(make_df(spark, town, schemas.REGISTER_SCHEMA)))
    assert {(src, dst): seconds for src, dst, seconds in actual} == pytest.approx(
        expected
    )
    assert len(actual) == len(expected)


def test_routes_have_no_hop_limit(spark):
    rows = make_segment_chain(100, speed=225, segment_length=0.25)
    actual = values(
        find_reachable_pairs(make_df(spark, rows, schemas.REGISTER_SCHEMA)),
        "travel_seconds",
    )
    assert actual == [4.0 * hops for hops in range(2, 76) for _ in range(101 - hops)]
