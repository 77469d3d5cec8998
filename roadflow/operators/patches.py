"""Split a road network into spatial partitions (patches) that a task can process in memory.

A graph traversal that advances one segment per Spark job needs as many jobs as the longest route has
segments. Running each patch to convergence first leaves only cross-patch work for those jobs
(Tian et al., "From 'Think Like a Vertex' to 'Think Like a Graph'", VLDB 2013). Partition boundaries
affect the number of jobs but never the result.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor
from pyspark.sql.types import StructType

PATCH_ROWS = 500_000
_BAND_DEGREES = 0.5


def map_spatial_partitions(
    segments: DataFrame,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType,
    layer: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to patches of nearby segments, each limited to roughly `PATCH_ROWS` rows.

    Segments are sorted by latitude band, then west to east, and split by row count, so dense areas
    and even single high-degree junctions do not cause skew. `layer` lists the columns that
    distinguish independent networks.
    """

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= PATCH_ROWS:
                yield func(pd.concat(buffer, ignore_index=True))
                buffer = []
        if buffer:
            yield func(pd.concat(buffer, ignore_index=True))

    latitude_band = floor(col("start_latitude") / _BAND_DEGREES)
    sort_keys = [
        *layer,
        latitude_band,
        "start_longitude",
        "start_latitude",
        "segment_id",
    ]
    sorted_segments = segments.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_segments.mapInPandas(process_partition, schema)


def index_junctions(patch: pd.DataFrame, layer: Sequence[str] = ()) -> np.ndarray:
    """Return a patch's zero-based junction ids: row 0 for starts, row 1 for ends, -1 if unknown."""
    key_columns = [*layer, "latitude", "longitude"]
    endpoints = pd.concat(
        patch[[*layer, f"{prefix}_latitude", f"{prefix}_longitude"]].set_axis(
            key_columns, axis="columns"
        )
        for prefix in ("start", "end")
    )
    junction_ids = endpoints.groupby(key_columns, sort=False).ngroup().fillna(-1)
    return junction_ids.to_numpy(np.int64).reshape(2, -1)
