"""Skew-tolerant ranking within groups, using a single distributed sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from voltyard.operators.joins import broadcast_if_small
from voltyard.session import materialize


def with_rank(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Add each row's zero-based ``rank`` by ``order_by`` within its ``keys`` group, and the ``group_size``.

    Also adds ``row_no``, which is unique and mostly consecutive in sort order. Null keys form their own group and
    sort first. Rows are range-partitioned regardless of group boundaries, so a large group is spread over many tasks
    and only one count per group and partition is needed to offset the ranks. ``order_by`` should be unique within a
    group. Range partitioning samples the input, so ``df`` is read twice and should ideally be materialized.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    # Materialize the IDs so that a task retry cannot renumber rows after they have been counted.
    id_cols = {"_task": spark_partition_id(), "row_no": monotonically_increasing_id()}
    sorted_df = materialize(sorted_df.withColumns(id_cols)).withColumn(
        "_run", struct(*keys, "_task")
    )

    group_window = Window.partitionBy(*(col("_run")[key] for key in keys))
    runs = sorted_df.groupBy("_run").agg(
        F.min("row_no").alias("first"), count("*").alias("rows")
    )
    preceding_rows = F.sum("rows").over(group_window.orderBy("first")) - col("rows")
    runs = runs.select(
        "_run",
        (preceding_rows - col("first")).alias("_shift"),
        F.sum("rows").over(group_window).alias("_size"),
    )
    ranked_df = sorted_df.join(broadcast_if_small(materialize(runs)), "_run")
    ranked_df = ranked_df.withColumns(
        {"rank": col("row_no") + col("_shift"), "group_size": col("_size")}
    )
    return ranked_df.drop("_run", "_task", "_shift", "_size")
