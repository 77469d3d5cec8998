"""Shortest paths over directed road segments, with no limit on the number of hops.

The input has `segment_id`, the four coordinates and a positive `cost`. A segment connects to those
that start where it ends. Paths are computed between junctions, which avoids materializing all pairs
of segments at a junction unless those pairs are the output.
"""

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    nullif,
    struct,
    when,
)

from roadflow.folders import Folder, save, create_scratch_folder
from roadflow.functions.geo import junction
from roadflow.operators.patches import index_junctions, map_spatial_partitions
from roadflow.operators.skew import join_lookup_table
from roadflow.schemas import COORDINATES

_UNREACHED = float("inf")


def _relax_partition(patch: pd.DataFrame) -> pd.DataFrame:
    """Propagate the `remaining` costs of `changed` rows upstream using Dijkstra's algorithm."""
    if not patch["changed"].any():
        return patch
    starts, ends = index_junctions(patch).tolist()
    cost = patch["cost"].tolist()
    remaining = patch["remaining"].tolist()
    incoming_edges = defaultdict(list)
    for row, end in enumerate(ends):
        incoming_edges[end].append(row)
    incoming_edges.pop(-1, None)

    frontier = sorted(
        (remaining[row], starts[row]) for row in patch.index[patch["changed"]]
    )
    while frontier:
        downstream_cost, node = heapq.heappop(frontier)
        for row in incoming_edges.pop(node, ()):
            if cost[row] + downstream_cost < remaining[row]:
                remaining[row] = cost[row] + downstream_cost
                heapq.heappush(frontier, (remaining[row], starts[row]))
    return patch.assign(remaining=remaining)


def _label_and_relax_partition(patch: pd.DataFrame) -> pd.DataFrame:
    return _relax_partition(patch).assign(patch=patch["segment_id"].min())


def _find_boundary_segments(state: DataFrame, folder: Folder) -> DataFrame:
    """Return the segments that share a junction with another spatial partition."""
    endpoints = state.withColumn(
        "junction", explode(array(junction("start"), junction("end")))
    )
    shared_junctions = (
        endpoints.groupBy("junction")
        .agg((F.min("patch") != F.max("patch")).alias("is_shared"))
        .where("is_shared")
    )
    boundary = join_lookup_table(
        endpoints, save(shared_junctions, folder), ["junction"], ["segment_id"]
    ).where("is_shared")
    return boundary.select(*state.columns).distinct()


def _find_cost_improvements(boundary: DataFrame) -> DataFrame:
    """Return the segments with a cheaper route through another partition, with its cost as `offer`."""
    min_costs = (
        boundary.where(col("remaining") < _UNREACHED)
        .groupBy(junction("start").alias("junction"))
        .agg(F.min("remaining").alias("ahead"))
    )
    ends = boundary.select(
        "segment_id", "patch", "cost", "remaining", junction("end").alias("junction")
    )
    candidate_cost = col("cost") + col("ahead")
    return (
        join_lookup_table(ends, min_costs, ["junction"], ["segment_id"])
        .where(candidate_cost < col("remaining"))
        .select("segment_id", "patch", candidate_cost.alias("offer"))
    )


def _settled_again(state: DataFrame, offers: DataFrame, patches: set[int]) -> DataFrame:
    """Recompute the given partitions from their first-pass state, using the best costs so far in `offers`."""
    improved_cost = col("offer")
    return (
        state.where(col("patch").isin(patches))
        .join(offers.drop("patch"), "segment_id", "left")
        .withColumns(
            {
                "remaining": coalesce(improved_cost, "remaining"),
                "changed": improved_cost.isNotNull(),
            }
        )
        .drop("offer")
        .groupBy("patch")
        .applyInPandas(_relax_partition, state.schema)
    )


def compute_cost_to_nearest_target(segments: DataFrame) -> DataFrame:
    """Compute `remaining`, the minimum cost from each segment to a segment flagged `is_target`.

    It includes the segment's own cost, is 0 for a target and is null if no target is reachable. The graph
    is split into spatial partitions (`patch`), each solved once. Then one iteration per boundary crossing
    on the shortest paths checks only boundary segments and recomputes only partitions whose costs improved.
    """
    folder = create_scratch_folder(segments.sparkSession, "routes")
    is_target = coalesce("is_target", lit(False))
    state = segments.select(
        "segment_id",
        *COORDINATES,
        "cost",
        when(is_target, 0.0).otherwise(_UNREACHED).alias("remaining"),
        is_target.alias("changed"),
        col("segment_id").alias("patch"),
    )
    state = save(
        map_spatial_partitions(state, _label_and_relax_partition, state.schema), folder
    )
    boundary = _find_boundary_segments(state, folder)
    best_costs = None
    updated_partitions = set()
    previous_folder = None
    while True:
        step_folder = folder.fresh()
        boundary = save(boundary, step_folder)
        improvements = save(_find_cost_improvements(boundary), step_folder)
        changed_partitions = set(improvements.agg(collect_set("patch")).first()[0])
        if not changed_partitions:
            break
        updated_partitions |= changed_partitions
        improvements = (
            improvements if best_costs is None else best_costs.union(improvements)
        )
        best_costs = save(
            improvements.groupBy("segment_id", "patch").agg(
                F.min("offer").alias("offer")
            ),
            step_folder,
        )
        if previous_folder:
            previous_folder.remove()
        recomputed = _settled_again(state, best_costs, changed_partitions).join(
            boundary, "segment_id", "left_semi"
        )
        boundary = boundary.where(~col("patch").isin(changed_partitions)).unionByName(
            recomputed
        )
        previous_folder = step_folder
    if updated_partitions:
        state = state.where(~col("patch").isin(updated_partitions)).union(
            _settled_again(state, best_costs, updated_partitions)
        )
    return state.select(
        "segment_id", nullif("remaining", lit(_UNREACHED)).alias("remaining")
    )


def _find_shortest_junction_paths(
    edges: DataFrame, cost_limit: float, folder: Folder
) -> DataFrame:
    """Return the minimum `cost` from `origin` to `target` for pairs of intermediate junctions on a route.

    A path is pruned if its cost plus the cheapest incoming segment (`lead_in`) and the cheapest outgoing
    segment (`lead_out`) exceeds `cost_limit`. Each iteration extends the paths at the current maximum hop
    count with every known path, doubling that maximum, until no shortest path has that many hops.
    """
    # Floating-point sums depend on the order of addition, so prune with a small tolerance.
    within_limit = col("lead_in") + col("cost") + col("lead_out") <= cost_limit * (
        1 + 1e-9
    )
    min_incoming = edges.groupBy(col("target").alias("point")).agg(
        F.min("cost").alias("lead_in")
    )
    min_outgoing = edges.groupBy(col("origin").alias("point")).agg(
        F.min("cost").alias("lead_out")
    )
    nodes = save(min_incoming.join(min_outgoing, "point"), folder)
    origin = col("point").alias("origin")
    target = col("point").alias("target")
    endpoint_columns = ["origin", "lead_in", "target", "lead_out"]

    candidates = (
        edges.join(nodes.select(origin, "lead_in"), "origin")
        .join(nodes.select(target, "lead_out"), "target")
        .select(*endpoint_columns, "cost", lit(1).cast("bigint").alias("hops"))
    )
    max_hops, previous_folder = 1, None
    while True:
        shortest_paths = (
            candidates.where(within_limit & (col("origin") != col("target")))
            .groupBy(*endpoint_columns)
            .agg(F.min(struct("cost", "hops")).alias("best"))
            .select(*endpoint_columns, "best.*")
        )
        step_folder = folder.fresh()
        paths = save(shortest_paths, step_folder)
        if previous_folder:
            previous_folder.remove()
        prefixes = paths.where(col("hops") == max_hops).drop("lead_out")
        if prefixes.isEmpty():
            zero_hop_paths = nodes.select(
                origin, "lead_in", target, "lead_out", lit(0.0).alias("cost")
            )
            return paths.drop("hops").union(zero_hop_paths.where(within_limit))
        prefixes = prefixes.toDF("origin", "lead_in", "via", "head_cost", "head_hops")
        suffixes = paths.drop("lead_in").withColumnRenamed("origin", "via")
        cost = col("head_cost") + col("cost")
        hops = col("head_hops") + col("hops")
        candidates = paths.union(
            prefixes.join(suffixes, "via").select(*endpoint_columns, cost, hops)
        )
        max_hops = 2 * max_hops
        previous_folder = step_folder


def find_routes_below_cost(segments: DataFrame, cost_limit: float) -> DataFrame:
    """Return the minimum `cost` from `from_segment_id` to `to_segment_id` where it is below `cost_limit`.

    The cost includes both end segments. Routes from a segment to itself are excluded.
    """
    edges = segments.where(col("cost") < cost_limit).select(
        "segment_id",
        junction("start").alias("origin"),
        junction("end").alias("target"),
        "cost",
    )
    junction_paths = _find_shortest_junction_paths(
        edges, cost_limit, create_scratch_folder(segments.sparkSession, "routes")
    )
    first_edges = edges.select("segment_id", "target", "cost").toDF(
        "from_segment_id", "origin", "first"
    )
    last_edges = edges.select("segment_id", "origin", "cost").toDF(
        "to_segment_id", "target", "last"
    )
    prefix_cost = col("first") + col("cost")
    return (
        first_edges.join(junction_paths, "origin")
        .where(prefix_cost + col("lead_out") < cost_limit)
        .join(last_edges, "target")
        .select(
            "from_segment_id",
            "to_segment_id",
            (prefix_cost + col("last")).alias("cost"),
        )
        .where(
            (col("cost") < cost_limit)
            & (col("from_segment_id") != col("to_segment_id"))
        )
    )
