"""SparkSession defaults, the shared working directory, and concurrent execution of independent Spark jobs."""

import re
import tempfile
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from voltyard.sources.folders import Folder

Result = TypeVar("Result")

# Timeout for observed metrics. They arrive as a listener event, which an overloaded application may drop.
OBSERVATION_SECONDS = 60.0

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state is never evicted, so keep it on disk and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Read nanosecond timestamps in site files as longs instead of failing.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("voltyard").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The working folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = (
            Folder(spark, f"file:{tempfile.gettempdir()}")
            .temporary_child("voltyard")
            .path
        )
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory under the shared directory. It is deleted when the application exits."""
    return Folder(spark, get_shared_dir(spark)).temporary_child("scratch").path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write compressed Parquet, which suits large DataFrames and allows column pruning."""
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def run_with_observed_metrics(
    rows: DataFrame, action: Callable[[DataFrame], Result], *aggregates: Column
) -> tuple[Result, list]:
    """Run ``action`` on ``rows`` and collect ``aggregates`` as observed metrics, avoiding an extra job and scan."""
    observation = Observation()
    result = action(
        rows.observe(
            observation,
            *(agg.alias(str(index)) for index, agg in enumerate(aggregates)),
        )
    )
    metrics_future = observation._jo.future()
    deadline = time.monotonic() + OBSERVATION_SECONDS
    while not metrics_future.isCompleted():
        if time.monotonic() > deadline:
            return result, list(rows.agg(*aggregates).first())
        time.sleep(0.002)
    # When Spark detects an empty relation, it optimizes away the observe node and reports no metrics.
    if not observation._jo.getRow().length():
        return result, list(rows.limit(0).agg(*aggregates).first())
    return result, list(observation.get.values())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which the user is expected to have tuned to the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def uses_sort_shuffle(spark: SparkSession, parts: int) -> bool:
    """Return whether a shuffle into ``parts`` partitions buffers and sorts each task's rows rather than streaming."""
    return parts > int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))


def limit_split_size(spark: SparkSession, stored_bytes: int) -> None:
    """Cap the file scan split size at ``stored_bytes``, keeping the configured size if it is already smaller.

    Spark plans splits lazily, when a DataFrame is evaluated, so the limit stays set for the rest of the session.
    """
    config_key = "spark.sql.files.maxPartitionBytes"
    size, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(config_key).lower()
    ).groups()
    if int(size) * 1024 ** "bkmgtp".index(unit or "b") > stored_bytes:
        spark.conf.set(config_key, stored_bytes)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently. Wait for all of them to finish before raising the first failure, if any."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
