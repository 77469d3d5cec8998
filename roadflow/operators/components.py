"""Connected components of road segments, of any size and diameter.

Each spatial partition (patch) is first reduced to its local components. Those that share a junction
across patches are then merged by randomised contraction (Bögeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020), which takes a logarithmic number of iterations. Adjacent
segments are never joined pairwise, so the cost of a high-degree junction is linear in its rows.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from roadflow.folders import Folder, save, create_scratch_folder
from roadflow.functions.geo import junction
from roadflow.operators.patches import index_junctions, map_spatial_partitions
from roadflow.operators.skew import PartialAggregate, with_group_totals
from roadflow.schemas import COORDINATES


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's connected component."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _find_local_components(patch: pd.DataFrame) -> pd.DataFrame:
    """Add `part`, the minimum segment id in each row's component within the patch, and `part_size`."""
    patch = patch.sort_values("segment_id", ignore_index=True)
    junctions = index_junctions(patch, ["layer"])
    _, row_idx = np.nonzero(junctions >= 0)
    # Rows are nodes 0 to n - 1 and junctions are numbered after them, so every root is a row.
    n_rows = len(patch)
    roots = _find_component_roots(
        3 * n_rows, row_idx, junctions[junctions >= 0] + n_rows
    )[:n_rows]
    segment_ids = patch["segment_id"].to_numpy()
    return patch.assign(part=segment_ids[roots], part_size=np.bincount(roots)[roots])


def _build_cross_partition_edges(components: DataFrame) -> DataFrame:
    """Connect the local components at each junction (one per patch) to the one with the minimum id."""
    endpoints = explode(array(junction("start"), junction("end"))).alias("junction")
    min_node = F.min("node").over(Window.partitionBy("layer", "junction"))
    return (
        components.select("layer", col("part").alias("node"), endpoints)
        .where(col("junction").isNotNull())
        .distinct()
        .select("layer", "node", min_node.alias("other"))
        .where(col("node") != col("other"))
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its `name` from `labels`, if it has one."""
    mapping = labels.select(
        "layer", col("node").alias(column), col("name").alias("_new")
    )
    joined = df.join(mapping, ["layer", column], "left")
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")


def _contract_graph(
    edges: DataFrame, folder: Folder, iteration: int = 0
) -> DataFrame | None:
    """Label all nodes of each component with the same `name`. Return None if there are no edges."""
    edges = save(edges, folder)
    if edges.isEmpty():
        return None
    # Label each node with the id that has the lowest hash among itself and its neighbours.
    candidates = (
        struct(
            xxhash64(lit(iteration), endpoint).alias("lot"), col(endpoint).alias("name")
        )
        for endpoint in ("node", "other")
    )
    min_candidate = least(*candidates)
    labels = save(
        edges.select(
            "layer",
            min_candidate.alias("draw"),
            explode(array("node", "other")).alias("node"),
        )
        .groupBy("layer", "node")
        .agg(F.min("draw")["name"].alias("name")),
        folder,
    )
    contracted = _relabel_nodes(_relabel_nodes(edges, "node", labels), "other", labels)
    next_labels = _contract_graph(
        contracted.where(col("node") != col("other")).distinct(), folder, iteration + 1
    )
    return (
        labels if next_labels is None else _relabel_nodes(labels, "name", next_labels)
    )


def find_connected_components(segments: DataFrame) -> DataFrame:
    """Find the connected components in each `layer`, treating segments that share an endpoint as adjacent.

    The input has a bigint `layer`, a `segment_id` that is unique per layer, and the four coordinates.
    The result has `layer`, `segment_id`, `group_id` (the component's minimum id) and `group_size`.
    """
    folder = create_scratch_folder(segments.sparkSession, "components")
    segments = segments.select("layer", "segment_id", *COORDINATES)
    schema = StructType([*segments.schema]).add("part", "long").add("part_size", "long")
    components = save(
        map_spatial_partitions(segments, _find_local_components, schema, ["layer"]),
        folder,
    )

    group_id = col("part")
    group_size = col("part_size")
    contraction_folder = folder.fresh()
    labels = _contract_graph(
        _build_cross_partition_edges(components), contraction_folder
    )
    if labels is not None:
        roots = components.where(col("segment_id") == col("part")).select(
            "layer", "part", "part_size"
        )
        labelled_roots = save(
            roots.join(labels.withColumnRenamed("node", "part"), ["layer", "part"]),
            folder,
        )
        totals = {
            "least": PartialAggregate(F.min("part"), F.min),
            "size": PartialAggregate(F.sum("part_size"), F.sum),
        }
        merged = with_group_totals(labelled_roots, ["layer", "name"], ["part"], totals)
        components = components.join(
            merged.select("layer", "part", *totals), ["layer", "part"], "left"
        )
        group_id = coalesce("least", group_id)
        group_size = coalesce("size", group_size)
    contraction_folder.remove()
    return components.select(
        "layer",
        "segment_id",
        group_id.alias("group_id"),
        group_size.alias("group_size"),
    )
