"""Two-pass distributed prefix sum that avoids moving all rows into a single partition."""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from voltyard.llm.arrays import lengths_to_offsets
from voltyard.llm.tasks import Batches
from voltyard.session import materialize

LOCAL_OFFSET_SCHEMA = "partition_no long, position long"


def with_local_offsets(batches: Batches, size: str) -> Batches:
    """Append the partition id and the sum of ``size`` over the partition's preceding rows (first pass, run in a task)."""
    partition_id = TaskContext.get().partitionId()
    running_total = 0
    for batch in batches:
        offsets = running_total + lengths_to_offsets(batch[size].to_numpy())
        running_total = offsets[-1]
        tagged_batch = batch.append_column(
            "partition_no", pa.array(np.full(len(batch), partition_id))
        )
        yield tagged_batch.append_column("position", pa.array(offsets[:-1]))


def with_global_offsets(df: DataFrame, size: str) -> DataFrame:
    """Add the totals of all preceding partitions to each ``position`` (second pass).

    The input is materialized first, so a retried task cannot produce offsets that are inconsistent with the totals.
    One value per partition is collected and broadcast.
    """
    df = materialize(df)
    totals = (
        df.groupBy("partition_no")
        .agg(F.sum(size).alias("total"))
        .toArrow()
        .sort_by("partition_no")
    )
    offsets = pa.table(
        {
            "partition_no": totals["partition_no"],
            "before": lengths_to_offsets(totals["total"].to_numpy())[:-1],
        }
    )
    offsets_df = broadcast(df.sparkSession.createDataFrame(offsets))
    shifted_df = df.join(offsets_df, "partition_no").withColumn(
        "position", col("position") + col("before")
    )
    return shifted_df.drop("partition_no", "before")
