"""SparkSession creation, configuration and execution helpers."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

T = TypeVar("T")

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column takes longer than building the parser's columns.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Sorts and aggregations buffer all rows of a task, and readings expand about 20x when decompressed.
_TARGET_PARTITION_BYTES = 16 << 20
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
# Ratio of shuffle size to Parquet size for the same rows.
_SHUFFLE_EXPANSION_FACTOR = 5
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_UNKNOWN_SIZE = 2**63 - 1

_SQL_DEFAULTS = {
    **dict.fromkeys(_PARTITION_SIZE_KEYS, str(_TARGET_PARTITION_BYTES)),
    "spark.sql.session.timeZone": "UTC",
    # Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Feed text compresses about 20x, so even a small file benefits from several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Cap file listing parallelism; a micro-batch of 10,000 files would otherwise launch 10,000 tasks.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

# Compressing a cache that is read twice costs more than it saves.
_TEMP_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


def build_session(
    app_name: str = "roadflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. `settings` and the cluster's SQL settings override the defaults."""
    conf = SparkConf().setAppName(app_name).setAll(list(_STARTUP_CONF.items()))
    if master:
        conf.setMaster(master)
    conf.setAll(list((settings or {}).items()))
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    for key, value in get_missing_settings(spark, _SQL_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def get_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of `settings` that are not explicitly set in the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within the context and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a scan, it is based on file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Sum the size estimates of the plan's leaf nodes, ignoring unknown sizes."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


@contextmanager
def bounded_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Limit partition sizes so that larger `inputs` produce more tasks rather than larger ones.

    Applies to scan and shuffle partitions, however the session was created. Existing settings are kept
    if they give smaller tasks. Only actions run inside the context are affected, not DataFrames
    evaluated after it exits.
    """
    spark = inputs[0].sparkSession
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    settings = {
        key: str(min(_TARGET_PARTITION_BYTES, parse_bytes(spark.conf.get(key))))
        for key in _PARTITION_SIZE_KEYS
    }
    configured = int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    required = (
        _SHUFFLE_EXPANSION_FACTOR
        * sum(map(_estimate_source_bytes, inputs))
        // _TARGET_PARTITION_BYTES
    )
    with temporary_settings(
        spark, settings | {_INITIAL_PARTITIONS_KEY: str(max(configured, required))}
    ):
        yield


def can_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from a plan."""
    columns = (
        lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    )
    return spark.range(0).select(*columns).limit(0)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse within the context. Lineage is kept, so lost partitions are recomputed."""
    with temporary_settings(rows.sparkSession, _TEMP_CACHE_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
