"""Skew-tolerant alternatives to window functions and joins, for data with hot keys.

Each operator reads its input twice, so input that is expensive to compute should be saved or cached.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, pmod, xxhash64

from roadflow.session import can_broadcast


class PartialAggregate(NamedTuple):
    """A partial aggregate expression and the function that merges its partial results."""

    part: Column
    combine: Callable[[str], Column]


def _add_salt(df: DataFrame, spread_by: Sequence[str]) -> tuple[DataFrame, str]:
    """Add a uniquely named salt column. It is hash-based, so partitioning is deterministic on task retry."""
    num_buckets = 4 * df.sparkSession.sparkContext.defaultParallelism
    salt_column = "_salt"
    while salt_column in map(str.lower, df.columns):
        salt_column += "_"
    return (
        df.withColumn(salt_column, pmod(xxhash64(*spread_by), num_buckets)),
        salt_column,
    )


def with_group_totals(
    df: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    totals: Mapping[str, PartialAggregate],
) -> DataFrame:
    """Add per-key aggregates to each row. Rows with a null key get null aggregates.

    Groups are salted by `spread_by`, so only a key's partial aggregates are shuffled to a single task.
    """
    salted, salt_column = _add_salt(df, spread_by)
    key_window = Window.partitionBy(*key)
    group_totals = (
        salted.groupBy(*key, salt_column)
        .agg(*(total.part.alias(name) for name, total in totals.items()))
        .withColumns(
            {
                name: total.combine(name).over(key_window)
                for name, total in totals.items()
            }
        )
    )
    return salted.join(group_totals, [*key, salt_column], "left").drop(salt_column)


def join_lookup_table(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    broadcast: bool = True,
) -> DataFrame:
    """Left-join a lookup table of any size that has one row per join key.

    A table within Spark's broadcast threshold is broadcast. Otherwise `df` is salted by `spread_by`,
    and each lookup row is replicated only to the salt buckets its key uses. With `broadcast=False`,
    no data passes through the driver regardless of size, which suits a table that is joined repeatedly.
    """

    def apply_join_hint(side: DataFrame) -> DataFrame:
        return side if broadcast else side.hint("merge")

    if broadcast and can_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(key), "left")
    salted, salt_column = _add_salt(df, spread_by)
    salted_lookup = (
        salted.select(*key, salt_column)
        .distinct()
        .join(apply_join_hint(lookup), list(key))
    )
    return salted.join(
        apply_join_hint(salted_lookup), [*key, salt_column], "left"
    ).drop(salt_column)


_RUNNING_AGGREGATES = {
    "min": (F.min, least),
    "max": (F.max, greatest),
    "sum": (F.sum, lambda left, right: coalesce(left + right, left, right)),
}


def with_running_total(
    df: DataFrame,
    output_column: str,
    how: Literal["min", "max", "sum"],
    value: Column,
    key: Sequence[str],
    position: Column,
    block_size: int,
) -> DataFrame:
    """Add `output_column`, the per-key running aggregate of `value` over rows with a strictly lower `position`.

    The result is null if there are no such rows. The integer `position` is bucketed into blocks. Rows are
    sorted only within their block, and a window over per-block subtotals covers the preceding blocks.
    """
    aggregate, combine = _RUNNING_AGGREGATES[how]
    position_column = col("_position")
    bucketed = df.withColumn("_position", position).withColumn(
        "_block", position_column - pmod(position_column, block_size)
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_blocks = (
        Window.partitionBy(*key).orderBy("_block").rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        Window.partitionBy(*key, "_block")
        .orderBy(position_column)
        .rangeBetween(*preceding_frame)
    )
    preceding_totals = (
        bucketed.groupBy(*key, "_block")
        .agg(aggregate(value).alias("_carried"))
        .withColumn("_carried", aggregate("_carried").over(preceding_blocks))
    )
    return (
        bucketed.withColumn(output_column, aggregate(value).over(preceding_rows))
        .join(preceding_totals, [*key, "_block"])
        .withColumn(output_column, combine(col("_carried"), col(output_column)))
        .drop("_position", "_block", "_carried")
    )
