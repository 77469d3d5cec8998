"""Exact top-k maximum inner product search.

Queries and items are hash-partitioned into size-bounded blocks, and each pair of blocks is one *tile*.
A tile scans its items by descending norm and stops early when no remaining item can enter a query's top k.
It accumulates partial inner products along the items' singular vectors, by descending singular value, and
prunes a pair once the Cauchy-Schwarz bound on the residual rules it out (Li et al., "FEXIPRO", SIGMOD 2017).
The remaining pairs are scored on the original components, so rotation never changes a score.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    desc,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from roadflow.llm.batches import get_lengths

BLOCK_VALUES = 1 << 21
_QUERY_STEP = 128
_FIRST_ITEM_STEP = 32
_ITEM_STEP = 2048
_PAIR_STEP = 4096
# Bounds are checked after these fractions of the dimensions, until few enough pairs remain to score exactly.
_STAGES, _FEW = (0.5, 0.75, 0.875, 1.0), 1 / 32
# Bounds are relaxed by this fraction of the product of the norms, well above floating-point rounding error.
_TOLERANCE = 1e-9
_INT64_MAX = np.iinfo(np.int64).max


class _Vectors(NamedTuple):
    ids: np.ndarray
    original: np.ndarray
    norms: np.ndarray
    stages: list[np.ndarray]
    residuals: list[np.ndarray]


class _Hits(NamedTuple):
    queries: np.ndarray
    items: np.ndarray
    scores: np.ndarray


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), dimensions), values.dtype)
    matrix[np.arange(dimensions) < get_lengths(vectors)[:, None]] = values
    return matrix


def _rotate_vectors(
    ids: np.ndarray, original: np.ndarray, basis: np.ndarray
) -> _Vectors:
    """Rotate vectors into `basis`, sort by descending norm, and split into stages with residual norms."""
    rotated = original @ basis
    norms = np.linalg.norm(rotated, axis=1)
    order = np.lexsort((ids, -norms))
    rotated = rotated[order]
    stage_ends = sorted({math.ceil(fraction * len(basis)) for fraction in _STAGES})
    residuals = [np.linalg.norm(rotated[:, end:], axis=1) for end in stage_ends]
    return _Vectors(
        ids[order],
        original[order],
        norms[order],
        np.hsplit(rotated, stage_ends[:-1]),
        residuals,
    )


def _find_candidate_pairs(
    queries: _Vectors,
    active: np.ndarray,
    thresholds: np.ndarray,
    items: _Vectors,
    batch: slice,
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs of active queries and batch items whose upper bound meets the query's score threshold."""
    cutoffs = (
        thresholds[active]
        - _TOLERANCE * queries.norms[active] * items.norms[batch.start]
    )[:, None]
    partial = 0.0
    for stage in range(len(items.stages)):
        partial += queries.stages[stage][active] @ items.stages[stage][batch].T
        is_candidate = (
            partial
            + np.outer(queries.residuals[stage][active], items.residuals[stage][batch])
            >= cutoffs
        )
        if np.count_nonzero(is_candidate) <= _FEW * is_candidate.size:
            break
    rows, columns = np.nonzero(is_candidate)
    query, item = active[rows], columns + batch.start
    ids_differ = queries.ids[query] != items.ids[item]
    return query[ids_differ], item[ids_differ]


def _exact_scores(
    queries: _Vectors, query: np.ndarray, items: _Vectors, item: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(query), items.original.dtype)
    for start in range(0, len(query), _PAIR_STEP):
        pairs = slice(start, start + _PAIR_STEP)
        scores[pairs] = np.einsum(
            "ij,ij->i", queries.original[query[pairs]], items.original[item[pairs]]
        )
    if scores.dtype.kind == "i":
        for pair in np.flatnonzero(
            queries.norms[query] * items.norms[item] >= _INT64_MAX / 2
        ):
            score = queries.original[query[pair]].astype(object) @ items.original[
                item[pair]
            ].astype(object)
            scores[pair] = max(-_INT64_MAX, min(score, _INT64_MAX))
    return scores


def _scan_top_k(
    queries: _Vectors, active: np.ndarray, items: _Vectors, k: int
) -> _Hits:
    """Find the top `k` items per active query, using its current k-th best score as the pruning threshold."""
    top_hits = _Hits(active[:0], active[:0], np.empty(0, items.original.dtype))
    thresholds = np.full(len(queries.ids), -np.inf)
    start, batch_size = 0, _FIRST_ITEM_STEP
    while start < len(items.ids):
        active = active[
            queries.norms[active] * items.norms[start] * (1 + _TOLERANCE)
            >= thresholds[active]
        ]
        if not len(active):
            break
        query, item = _find_candidate_pairs(
            queries, active, thresholds, items, slice(start, start + batch_size)
        )
        new_hits = (query, item, _exact_scores(queries, query, items, item))
        query, item, score = (
            np.concatenate(parts) for parts in zip(top_hits, new_hits)
        )
        order = np.lexsort((items.ids[item], -score, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        top_indices = order[rank < k]
        kth_indices = order[rank == k - 1]
        top_hits = _Hits(query[top_indices], item[top_indices], score[top_indices])
        thresholds[query[kth_indices]] = score[kth_indices]
        start = start + batch_size
        batch_size = min(2 * batch_size, _ITEM_STEP)
    return top_hits


def _search_tile(
    query_rows: pa.Table, item_rows: pa.Table, k: int, kind: str
) -> pa.Table:
    if not len(query_rows) or not len(item_rows):
        score = pa.int64() if kind == "long" else pa.float64()
        return pa.schema(
            {"query_id": pa.int64(), "item_id": pa.int64(), "score": score}
        ).empty_table()
    vector_arrays = [
        rows["vector"].combine_chunks() for rows in (query_rows, item_rows)
    ]
    dimensions = max(1, *(get_lengths(vectors).max() for vectors in vector_arrays))
    query_matrix, item_matrix = (
        _matrix(vectors, dimensions) for vectors in vector_arrays
    )
    float_items = item_matrix.astype(np.float64)
    basis = np.linalg.svd(float_items.T @ float_items, hermitian=True).U
    queries = _rotate_vectors(query_rows["id"].to_numpy(), query_matrix, basis)
    items = _rotate_vectors(item_rows["id"].to_numpy(), item_matrix, basis)
    batches = np.array_split(
        np.arange(len(query_rows)), math.ceil(len(query_rows) / _QUERY_STEP)
    )
    query, item, score = map(
        np.concatenate,
        zip(*(_scan_top_k(queries, batch, items, k) for batch in batches)),
    )
    return pa.table(
        {"query_id": queries.ids[query], "item_id": items.ids[item], "score": score}
    )


def is_finite(value: Column) -> Column:
    """Check that a number is not null, NaN or infinite. Spark orders NaN above infinity."""
    return coalesce(F.abs(value.cast("double")) < math.inf, lit(False))


def _prepare_vectors(df: DataFrame, kind: str, max_copies: int) -> DataFrame:
    """Drop invalid rows, cast types and cap duplicates at `max_copies`, the most a result can contain."""
    valid = df.filter(col("id").isNotNull() & forall("vector", is_finite))
    typed = valid.select(col("id").cast("long"), col("vector").cast(f"array<{kind}>"))
    copies = array_repeat("vector", least("count", lit(max_copies)).cast("int"))
    return (
        typed.groupBy("id", "vector")
        .count()
        .select("id", explode(copies).alias("vector"))
    )


def _block_count(df: DataFrame, block_values: int) -> int:
    total_values = df.agg(F.sum(greatest(size("vector"), lit(1)))).first()[0]
    return math.ceil((total_values or 1) / block_values)


def _replicate_to_tiles(
    df: DataFrame, block_col: str, n_blocks: int, other_col: str, n_other_blocks: int
) -> DataFrame:
    """Hash each row into one block of its own input and replicate it across all blocks of the other input."""
    assigned = df.withColumn(
        block_col, pmod(xxhash64("id", "vector"), n_blocks).cast("int")
    )
    return assigned.withColumn(
        other_col, explode(sequence(lit(0), lit(n_other_blocks - 1)))
    )


def top_inner_products(
    queries: DataFrame, items: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return the top `k` items per query as `query_id`, `rank` (1-based), `item_id` and `score`.

    Both inputs need an integer `id` and a `vector`; other columns are ignored. Items with the query's id
    are excluded, and ties go to the smaller id. Rows with a null id or vector, or a null or non-finite
    component, are dropped. Shorter vectors are zero-padded. Duplicate items are separate candidates,
    while queries that share an id get a single result list.

    If both inputs have integer components, scores are integers clamped to ±(2**63 - 1). Each block
    holds about `block_values` components.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = (
        df.schema["vector"].dataType.elementType for df in (queries, items)
    )
    kind = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    query_blocks = _block_count(queries, block_values)
    cores = items.sparkSession.sparkContext.defaultParallelism
    item_blocks = max(
        _block_count(items, block_values), math.ceil(3 * cores / query_blocks)
    )

    tile_keys = ["query_block", "item_block"]
    left = _replicate_to_tiles(
        _prepare_vectors(queries, kind, 1),
        "query_block",
        query_blocks,
        "item_block",
        item_blocks,
    )
    right = _replicate_to_tiles(
        _prepare_vectors(items, kind, k),
        "item_block",
        item_blocks,
        "query_block",
        query_blocks,
    )
    hits = (
        left.groupBy(tile_keys)
        .cogroup(right.groupBy(tile_keys))
        .applyInArrow(
            lambda query_rows, item_rows: _search_tile(query_rows, item_rows, k, kind),
            f"query_id long, item_id long, score {kind}",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "item_id")
    )
    return hits.select("query_id", rank.alias("rank"), "item_id", "score").filter(
        col("rank") <= k
    )
