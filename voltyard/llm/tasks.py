"""Helpers for running this package's Arrow kernels on executors that may not have the package installed."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

from voltyard.session import create_scratch_dir
from voltyard.sources.folders import Folder

Batches = Iterator[pa.RecordBatch]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_package_lock = Lock()


def map_batches(
    rows: DataFrame, kernel: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``kernel`` to the record batches of each partition."""
    _ship_package(rows.sparkSession)
    return rows.mapInArrow(lambda batches: kernel(batches), schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each group as a single Arrow table. The caller must ensure that group sizes are bounded."""
    _ship_package(rows.sparkSession)
    return rows.groupBy(*keys).applyInArrow(lambda group: kernel(group), schema)


def map_values(
    values: Column, kernel: Callable[[pa.Array], pa.Array], result_type: DataType | str
) -> Column:
    """Return a column that applies ``kernel`` to batches of ``values`` as an Arrow UDF."""
    _ship_package(SparkSession.active())

    @arrow_udf(result_type)
    def kernel_udf(batch: pa.Array) -> pa.Array:
        return kernel(batch)

    # Mark the UDF nondeterministic, otherwise a filter on the result would evaluate the kernel twice.
    return kernel_udf.asNondeterministic()(values)


def _ship_package(spark: SparkSession) -> None:
    """Zip the package source and distribute it to the executors, once per SparkContext."""
    with _package_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        package_dir = Path(__file__).parents[1]
        archive = io.BytesIO()
        with zipfile.ZipFile(
            archive, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as zip_file:
            for path in package_dir.rglob("*.py"):
                zip_file.write(path, path.relative_to(package_dir.parent))
        scratch_dir = Folder(spark, create_scratch_dir(spark))
        spark.sparkContext.addPyFile(
            scratch_dir.write("voltyard-tasks.zip", archive.getvalue())
        )
        _contexts_with_package.add(spark.sparkContext)
