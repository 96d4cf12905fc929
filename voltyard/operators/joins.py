"""Union and join helpers that choose an execution strategy from row counts.

Spark cannot predict how small an aggregate will be, so it shuffles the large side of a join before it finds out.
Counting the small side first costs one narrow job and avoids that shuffle, along with any skew in it.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct

from voltyard.session import checkpoint

MAX_BROADCAST_ROWS = 500_000


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the DataFrame is small enough to broadcast, assuming its rows are narrow."""
    return rows.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``rows`` is small. Larger inputs use a shuffle join, where Spark splits skewed keys.

    Triggers a count unless ``row_count`` is given.
    """
    is_small = (
        is_broadcastable(rows) if row_count is None else row_count <= MAX_BROADCAST_ROWS
    )
    return broadcast(rows) if is_small else rows


def summary_to_join(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys``, for joining back to data that may be skewed on those keys.

    Spark's skew join optimization applies only if both sides are shuffled for the join. Grouping by a struct of the
    keys stops Spark from reusing the aggregation's partitioning and skipping that shuffle.
    """
    return (
        rows.groupBy(struct(*keys).alias("_keys"))
        .agg(*aggregates)
        .select("_keys.*", "*")
        .drop("_keys")
    )


def find_large_groups(rows: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Return the keys of the groups with more than ``size`` rows."""
    return rows.groupBy(*keys).count().filter(col("count") > size).select(*keys)


def route_by_group_size(
    rows: DataFrame,
    large_group_keys: DataFrame,
    single_task_fn: Callable[[DataFrame], DataFrame],
    distributed_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``distributed_fn`` to the groups in ``large_group_keys``, ``single_task_fn`` to the rest, and union them.

    Both functions must compute the same result. ``single_task_fn`` is faster but processes each group in one task.
    """
    if large_group_keys.isEmpty():
        return single_task_fn(rows)
    large_group_keys = broadcast_if_small(checkpoint(large_group_keys))
    return union_by_name(
        single_task_fn(
            rows.join(large_group_keys, large_group_keys.columns, "left_anti").select(
                *rows.columns
            )
        ),
        distributed_fn(
            rows.join(large_group_keys, large_group_keys.columns, "left_semi")
        ),
    )
