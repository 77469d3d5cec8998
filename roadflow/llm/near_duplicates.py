"""Near-duplicate document grouping using SuperMinHash, LSH banding, exact verification and union-find.

Documents with identical shingle sets collapse into one *node*. Nodes whose signatures match in a band share
a *bucket*. Every pair in a bucket is either compared on its full sets or already connected, without
materialising the pairs: sets are compared in size-bounded *tiles*, each returning only a spanning forest.

1. Each node is assigned to a *family*, keyed by the minimum node id across its buckets. A family forms one
   tile or, if too large, is hash-partitioned into tiles with two salts so that the partitionings overlap.
   This resolves most buckets and sends each set to at most two tiles, regardless of its duplicate count.
2. In buckets that still contain multiple groups, the *outliers* (nodes outside the largest group) are
   compared with all other members. The cost of a skewed bucket therefore grows with its outlier count
   rather than quadratically with its size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from roadflow.folders import Folder, save, create_scratch_folder
from roadflow.llm.batches import to_list_array, flatten_lists, make_chunked_udf
from roadflow.llm.columns import unique_column_name, row_key, to_valid_utf8
from roadflow.llm.signatures import (
    band_keys,
    compute_intersection_sizes,
    shingle_sets,
    super_minhash,
)
from roadflow.llm.union_find import find_roots, find_local_roots
from roadflow.session import create_empty_df, temporary_settings

_PIECE_BYTES, _PIECE_ROWS = 1 << 19, 512
# Fixed overhead, in shingles, added to each set's weight. This also bounds the number of sets per tile.
_SET_OVERHEAD = 2000
_SETTINGS = {
    # Every step is materialised as a table, so its shuffle files can be cleaned up.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed buckets and groups in joins, even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents with at least `percent` Jaccard similarity on `width`-word shingles.

    With 32 `bands` of 4 `rows`, the false negative rate at 80 percent similarity is below one in twenty
    million. A lower threshold needs more bands. `tile_shingles` controls the amount of work per task.
    """

    width: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 4
    tile_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            min(self.width, self.percent, self.bands, self.rows, self.tile_shingles) < 1
            or self.percent > 100
        ):
            raise ValueError("all settings must be positive, and percent at most 100")


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's `key`, `doc_id`, `n_shingles`, `buckets` and `set_key` (null without shingles)."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_sets(texts, similarity.width)
        keys = band_keys(
            super_minhash(hashes, offsets, similarity.bands * similarity.rows),
            similarity.bands,
        )
        digests = [
            xxhash.xxh3_128_digest(s) if len(s) else None
            for s in np.split(hashes, offsets[1:-1])
        ]
        buckets = to_list_array(
            keys.ravel(), similarity.bands * np.arange(len(offsets))
        )
        columns = [np.diff(offsets), pa.array(digests, pa.binary()), buckets]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "set_key", "buckets"])

    schema = "n_shingles long, set_key binary, buckets array<long>"
    sketch = make_chunked_udf(
        docs.sparkSession, sketch_batch, schema, _PIECE_BYTES, _PIECE_ROWS
    )(to_valid_utf8())
    rows = docs.select(row_key().alias("key"), "doc_id", sketch.alias("sketch"))
    return rows.select("key", "doc_id", "sketch.*")


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Assign a `node` id to each distinct shingle set and select its `first` document by id, nulls last."""
    first_doc = F.min(
        struct(isnull("doc_id").alias("lacks_id"), "doc_id", "key")
    ).alias("first")
    weight = (F.max("n_shingles") + _SET_OVERHEAD).alias("weight")
    return (
        sketches.filter(col("set_key").isNotNull())
        .groupBy("set_key")
        .agg(first_doc, weight, first("buckets").alias("buckets"))
        .withColumn("node", monotonically_increasing_id())
    )


def _find_candidate_buckets(nodes: DataFrame, folder: Folder) -> DataFrame:
    """Return the members of buckets with multiple nodes, with each bucket's minimum node id as `least`."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("least"), count("*").alias("size")
    )
    return members.join(
        save(buckets.filter(col("size") > 1).drop("size"), folder), "bucket"
    )


def _with_total_weight(nodes: DataFrame, group_col: str, folder: Folder) -> DataFrame:
    """Add `<group_col>_weight`. Totals are materialised first so Spark can split skewed groups in the join."""
    totals = nodes.groupBy(group_col).agg(F.sum("weight").alias(f"{group_col}_weight"))
    return nodes.join(save(totals, folder), group_col)


def _block(total_weight: Column, similarity: SimilarityConfig, salt: int = 0) -> Column:
    return pmod(
        xxhash64("node", lit(salt)), ceil(total_weight / similarity.tile_shingles)
    )


def _compute_verified_edges(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compare full shingle sets within each `tile` and link each node to its component's minimum node id."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        hashes, offsets = flatten_lists(tile["shingles"].combine_chunks())
        intersections = compute_intersection_sizes(hashes, offsets)
        sizes = np.diff(offsets)
        is_match = 100 * intersections >= similarity.percent * (
            sizes[:, None] + sizes - intersections
        )
        parents = nodes[find_local_roots(len(nodes), *np.nonzero(is_match))]
        return pa.table(
            {"node": nodes[parents != nodes], "parent": parents[parents != nodes]}
        )

    tiles = sets.select("tile", "node", "shingles").groupBy("tile")
    return tiles.applyInArrow(verify_tile, "node long, parent long")


def _assign_family_tiles(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    tiles = (
        xxhash64("family", _block(col("family_weight"), similarity, salt))
        for salt in (0, 1)
    )
    return sets.withColumn("tile", explode(array_distinct(array(*tiles))))


def _find_unresolved_members(
    members: DataFrame,
    sets: DataFrame,
    roots: DataFrame,
    similarity: SimilarityConfig,
    folder: Folder,
) -> DataFrame:
    """Return the members of buckets that span multiple groups and were not covered by a single tile.

    Each row has an outlier flag, `is_stray`, and a `cell`: a size-bounded partition of its family. Large
    groups get their own cells.
    """
    grouped = sets.join(roots, "node", "left").select(
        "node",
        "weight",
        "family",
        "family_weight",
        coalesce("parent", "node").alias("group"),
    )
    is_large = col("group_weight") > similarity.tile_shingles
    subfamilies = _with_total_weight(grouped, "group", folder).withColumn(
        "kind", xxhash64("family", when(is_large, col("group")))
    )
    cell = xxhash64("kind", _block(col("kind_weight"), similarity))
    member_cells = members.join(
        save(
            _with_total_weight(subfamilies, "kind", folder).withColumn("cell", cell),
            folder,
        ),
        "node",
    )
    is_single_tile = (F.min("family") == F.max("family")) & (
        F.max("family_weight") <= similarity.tile_shingles
    )
    buckets = member_cells.groupBy("bucket").agg(
        max_by("group", "group_weight").alias("largest"),
        ((F.min("group") != F.max("group")) & ~is_single_tile).alias("is_open"),
    )
    return member_cells.join(save(buckets.filter("is_open"), folder), "bucket").select(
        "bucket", "node", "cell", (col("group") != col("largest")).alias("is_stray")
    )


def _build_outlier_tiles(unresolved: DataFrame, folder: Folder) -> DataFrame:
    """Return `tile` and `node` rows that pair each cell containing outliers with every cell in that bucket."""
    cells = save(
        unresolved.groupBy("bucket", "cell").agg(F.max("is_stray").alias("has_stray")),
        folder,
    )
    cell_pair = array_distinct(array(least("cell", "other"), greatest("cell", "other")))
    tiles = (
        cells.filter("has_stray")
        .join(cells.select("bucket", col("cell").alias("other")), "bucket")
        .select(cell_pair.alias("cells"))
        .distinct()
        .select(xxhash64("cells").alias("tile"), explode("cells").alias("cell"))
    )
    return tiles.join(unresolved.select("cell", "node").distinct(), "cell").select(
        "tile", "node"
    )


def _find_component_roots(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, folder: Folder
) -> DataFrame:
    """Map near-duplicate nodes to the minimum node id of their connected component, as `parent`."""
    members = save(_find_candidate_buckets(nodes, folder), folder)
    if members.isEmpty():
        return create_empty_df(docs.sparkSession, "node long, parent long")
    families = members.groupBy("node").agg(F.min("least").alias("family"))
    candidates = save(
        families.join(nodes.select("node", "first.key", "weight"), "node"), folder
    )

    def shingle_batch(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_sets(texts, similarity.width)
        return to_list_array(hashes.view(np.int64), offsets)

    # Shingle sets are larger than their texts, so recompute them for candidates instead of storing them all.
    shingles = make_chunked_udf(
        docs.sparkSession, shingle_batch, "array<long>", _PIECE_BYTES
    )(to_valid_utf8())
    texts = docs.select(row_key().alias("key"), "text").dropDuplicates(["key"])
    candidate_texts = _with_total_weight(candidates, "family", folder).join(
        texts, "key"
    )
    sets = save(
        candidate_texts.withColumn("shingles", shingles).drop("key", "text"), folder
    )

    roots = find_roots(
        _compute_verified_edges(_assign_family_tiles(sets, similarity), similarity),
        folder,
    )
    unresolved = save(
        _find_unresolved_members(members, sets, roots, similarity, folder), folder
    )
    if unresolved.isEmpty():
        return roots
    edges = _compute_verified_edges(
        _build_outlier_tiles(unresolved, folder).join(sets, "node"), similarity
    )
    return find_roots(roots.unionByName(edges), folder)


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's `key`, `doc_id` and `n_shingles`, with its group's representative as `first`."""
    spark = docs.sparkSession
    scratch = create_scratch_folder(spark, "near_duplicates")
    with temporary_settings(spark, _SETTINGS):
        sketches = save(_compute_sketches(docs, similarity), scratch)
        nodes = save(_build_nodes(sketches), scratch)
        with_roots = nodes.join(
            _find_component_roots(docs, nodes, similarity, scratch), "node", "left"
        )
        grouped = save(
            with_roots.select(
                "set_key", "first", coalesce("parent", "node").alias("group")
            ),
            scratch,
        )
        representatives = save(
            grouped.groupBy("group").agg(F.min("first").alias("first")), scratch
        )
        rows = sketches.join(
            grouped.drop("first").join(representatives, "group"), "set_key", "left"
        )
        first_doc = coalesce(
            col("first").dropFields("lacks_id"), struct("doc_id", "key")
        ).alias("first")
        result = save(
            rows.select("key", "doc_id", "n_shingles", first_doc),
            create_scratch_folder(spark, "groups"),
        )
    scratch.remove()
    return result


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with only `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the minimum id in the connected component, and `kept` is true if it equals the
    document's id. Texts that are null or have no words never match. Rows that share an id are treated as
    separate documents. `component_id` is null if all ids in the group are null.
    """
    min_id = col("first.doc_id")
    return _assign_duplicate_groups(docs, similarity).select(
        "doc_id",
        "n_shingles",
        min_id.alias("component_id"),
        min_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping exactly one unmodified row with the minimum id from each group.

    Documents without words are deduplicated only when both id and text match.
    """
    key_col = unique_column_name(docs, "key")
    representatives = _assign_duplicate_groups(docs, similarity).filter(
        col("key") == col("first.key")
    )
    distinct = docs.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return distinct.join(
        representatives.select(col("key").alias(key_col)).distinct(),
        key_col,
        "left_semi",
    ).drop(key_col)
