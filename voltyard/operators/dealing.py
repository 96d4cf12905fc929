"""Size-based repartitioning, done once up front so that downstream steps can reuse the partitioning.

An aggregation that keeps nearly every row, such as deduplicating samples, gains nothing from map-side partial
aggregation: it holds a whole input split in memory and spills. Repartitioning first shuffles the rows as they are.
Every aggregation or window whose keys include the partition keys then runs in the same task, on a partition whose
size does not grow with the input.

Spark streams shuffle output when there are few partitions, but otherwise sorts each input split in memory first. A
split of the usual size decompresses to gigabytes of readings and would spill, so in that case these helpers also
reduce the session's split size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voltyard.keys import RACK_KEY
from voltyard.session import limit_split_size, get_shuffle_partitions, uses_sort_shuffle

# Target compressed Parquet bytes per partition: about a million readings, or a few hundred MB to aggregate and sort.
TASK_BYTES = 8 * 2**20
# Maximum input split size for a sort-based shuffle. Larger than TASK_BYTES because its rows are buffered only once.
SPLIT_BYTES = 16 * 2**20


def num_partitions_for_bytes(size_bytes: int) -> int:
    return max(-(-size_bytes // TASK_BYTES), 1)


def estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate the partition count from the source file sizes. Spark has already listed the files, so no job runs."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    tables = (
        node
        for node in map(leaves.apply, range(leaves.size()))
        if node.nodeName() == "LogicalRelation"
    )
    file_relations = (
        rel
        for rel in (table.relation() for table in tables)
        if rel.getClass().getName().endswith("FsRelation")
    )
    return num_partitions_for_bytes(sum(rel.sizeInBytes() for rel in file_relations))


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Hash-partition by ``keys``. ``num_partitions`` defaults to :func:`estimate_num_partitions`."""
    return rows.repartition(*_configure_partitioning(rows, num_partitions), *keys)


def repartition_by_key_range(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`repartition_by_keys`, but range-partitioned. Sampling the range bounds costs an extra scan."""
    return rows.repartitionByRange(*_configure_partitioning(rows, None), *keys)


def repartition_by_day(telemetry: DataFrame) -> DataFrame:
    """Repartition telemetry for deduplication and writing: small days share a partition, large ones split by rack."""
    return repartition_by_key_range(
        telemetry,
        [name for name in ("op_date", *RACK_KEY) if name in telemetry.columns],
    )


def _configure_partitioning(rows: DataFrame, num_partitions: int | None) -> list[int]:
    """Limit the session's split size if the shuffle is sort-based, and return the partition count as an argument list.

    The list is empty if the session's defaults are sufficient, which lets Spark coalesce small partitions.
    """
    spark = rows.sparkSession
    num_partitions = num_partitions or estimate_num_partitions(rows)
    if uses_sort_shuffle(spark, num_partitions):
        limit_split_size(spark, SPLIT_BYTES)
    return (
        [num_partitions]
        if num_partitions
        > min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
        else []
    )
