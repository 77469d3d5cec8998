"""Mix data sources to target weights using Poisson resampling.

A source's *sampling rate* is the expected number of copies of each document needed for the source to reach
its target share. Each document's copy count is drawn from a Poisson distribution with that mean. Draws are
independent, so a source never needs to be ranked or moved to one partition, regardless of its size.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    map_from_arrays,
    octet_length,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from roadflow.folders import save, create_scratch_folder
from roadflow.llm.columns import unique_column_name, indices, let, hash_to_uniform
from roadflow.operators.skew import join_lookup_table


def _source_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source"))


def _build_poisson_cdf(rate: float | None) -> dict:
    """Build a truncated Poisson CDF table for counts starting at `least`.

    Counts outside the table have probabilities below the resolution of a 53-bit uniform sample. Terms are
    computed in log space because exp(-rate) underflows to 0 for rates above about 745.
    """
    if not rate:
        return {"least": 0, "cumulative": [1.0]}
    half_width = 9 * math.sqrt(rate) + 20
    min_count = max(0, math.floor(rate - half_width))
    log_weights = np.cumsum(
        [0.0, *np.log(rate / np.arange(min_count + 1, rate + half_width))]
    )
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return {"least": min_count, "cumulative": cumulative / cumulative[-1]}


def _build_poisson_cdfs(rates: pa.Array) -> pa.Array:
    cdf_type = pa.struct({"least": pa.int32(), "cumulative": pa.list_(pa.float64())})
    return pa.array([_build_poisson_cdf(rate) for rate in rates.to_pylist()], cdf_type)


def _get_source_weight(weights: Mapping[str | None, float]) -> Column:
    non_null = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    lookup = map_from_arrays(lit(list(non_null)), lit(list(non_null.values()))).cast(
        "map<string, double>"
    )
    source_weight = coalesce(try_element_at(lookup, col("source")), lit(0.0))
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        source_weight
    )


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each `source` with its `size`, target `share` of the mix and the required sampling `rate`.

    Size is measured in bytes of text, at least one per document, and the mix is `epochs` times the corpus
    size. Shares are `weights` normalised over the sources present; unlisted sources get 0. Without weights,
    shares are proportional to size raised to `exponent`, which upsamples small sources. Null is treated as
    a separate source.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("weights and epochs must be finite and not negative")
    doc_bytes = greatest(octet_length(col("text").cast("string")), lit(1))
    sizes = docs.groupBy(col("source").cast("string").alias("source")).agg(
        F.sum(doc_bytes).alias("size")
    )
    weight = F.pow("size", exponent) if weights is None else _get_source_weight(weights)
    sources = save(
        sizes.withColumn("weight", weight),
        create_scratch_folder(docs.sparkSession, "sources"),
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * float(epochs * (total_size or 0)) / col("size")
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Emit Poisson(`rate`) copies of each document, using its source's rate, in a global random order.

    Adds a zero-based `copy_no` and a `shuffle_key` that sorts rows across all partitions. Both derive from
    a hash of the seed, id and text, so the result is deterministic across partitionings and task retries.
    Rows with the same id and text therefore get the same random draw. Sources without a rate are dropped.
    """
    spark = docs.sparkSession
    join_key, cdf, digest, copy_no = (
        unique_column_name(docs, name) for name in ("key", "table", "digest", "copy")
    )
    cdf_udf = arrow_udf(_build_poisson_cdfs, "least int, cumulative array<double>")
    cdfs = rates.select(
        _source_key().alias(join_key), cdf_udf(col("rate").cast("double")).alias(cdf)
    )
    doc_hash = xxhash64(
        lit(seed), col("doc_id").cast("string"), col("text").cast("string")
    )
    keyed = docs.withColumns({join_key: _source_key(), digest: doc_hash})
    joined = join_lookup_table(
        keyed, save(cdfs, create_scratch_folder(spark, "rates")), [join_key], [digest]
    )

    def invert_cdf(uniform: Column) -> Column:
        return col(cdf)["least"] + size(
            F.filter(col(cdf)["cumulative"], lambda p: p <= uniform)
        )

    n_copies = let(hash_to_uniform(col(digest)), invert_cdf)
    # Shuffle keys are uniform, so equal-width range partitions give a global sort without a sampling pass.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        joined.withColumn(copy_no, explode(let(n_copies, indices)))
        .withColumns(
            {
                "copy_no": col(copy_no),
                "shuffle_key": hash_to_uniform(xxhash64(digest, copy_no)),
            }
        )
        .drop(join_key, cdf, digest, copy_no)
        .repartitionById(n_partitions, (col("shuffle_key") * n_partitions).cast("int"))
        .sortWithinPartitions("shuffle_key")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents at the per-`source` rates from `compute_sampling_rates`, shuffling the text once.

    Rows with a null id, text or source are sampled like any other. Empty input produces empty output.
    """
    return replicate(
        docs, compute_sampling_rates(docs, weights, exponent, epochs), seed
    )
