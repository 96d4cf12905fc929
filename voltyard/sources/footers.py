"""Schema validation and file pruning based on Parquet footers, without reading any rows.

Spark reads a missing column as nulls and cannot push down filters on ``timestamp_ntz`` columns. The footer solves
both problems: it lists the file's columns and their min/max statistics for each row group.
"""

import re
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from heapq import nlargest
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    contains,
    exists,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    try_element_at,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from voltyard.functions.clock import EPOCH, MICROSECOND
from voltyard.session import checkpoint
from voltyard.sources import parquet_metadata
from voltyard.sources.folders import Folder, few_input_files
from voltyard.sources.parquet_metadata import FOOTER, OUT_OF_REACH
from voltyard.sources.schema import InvalidInputError, Schema, to_ddl, no_rows

cloudpickle.register_pickle_by_value(parquet_metadata)

# Up to FEW_FILES footers are fetched by a thread pool on the driver, which is faster than launching a Spark job.
FEW_FILES, FETCHING_THREADS = 32, 4
# Maximum number of ID ranges in a scan filter, since each range is evaluated for every row.
MAX_RANGES = 32
# Columns that identify a specific version of a file.
FILE_STATE = {"path": "string", "length": "bigint", "modified": "bigint"}
# Schema of a cached footer, stored to avoid reopening the file.
KNOWN_FOOTER = {**FILE_STATE, "footer": from_arrow_type(FOOTER).simpleString()}

# Maps each declared type to the stored types that Spark can read as that type.
_READABLE = {
    "int": ["int"],
    "bigint": ["int", "bigint"],
    "double": ["int", "float", "double"],
    "string": ["string", "binary"],
    "timestamp_ntz": ["date", "timestamp", "timestamp_ntz"],
    "array<string>": ["nested"],
}


class ValidatedParquetFiles:
    """The Parquet files under ``paths``, each validated against ``schema``.

    ``what`` names the input in the error raised if a file is missing a column, has an incompatible column type, or is
    truncated. Files with a cached footer in ``known`` are validated without being opened. If ``paths`` are individual
    files in a partitioned folder, pass that folder as ``top``, the base path for partition discovery.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        schema: Schema,
        what: str,
        known: DataFrame | None = None,
        top: str | None = None,
    ):
        self._spark = spark
        self._paths = paths
        self._schema = schema
        self._options = {"basePath": top} if top else {}
        # List the files for the scan first, so that a file landing during validation is not read unvalidated.
        self._rows = (
            spark.read.schema(to_ddl(schema)).options(**self._options).parquet(*paths)
        )
        self.footers = (
            read_footers(spark, paths)
            if known is None
            else read_footers_cached(spark, paths, known)
        )
        require_valid_files(
            self.footers,
            coalesce(missing_columns_error(schema), type_mismatch_error(schema)),
            what,
        )

    def read(
        self,
        footer_filter: Column | None = None,
        ruled_out: DataFrame | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read the files that match ``footer_filter`` and whose ``path`` is in ``among`` but not in ``ruled_out``.

        Pruned files are not reopened. With no arguments, all files are read.
        """
        if footer_filter is None and ruled_out is None and among is None:
            return self._rows
        footers_df = self.footers
        footer_filter = lit(True) if footer_filter is None else footer_filter
        for flag_col, paths_df, predicate in (
            ("ruled_out", ruled_out, isnull),
            ("among", among, isnotnull),
        ):
            if paths_df is not None:
                footers_df = footers_df.join(
                    paths_df.select("path", lit(True).alias(flag_col)).distinct(),
                    "path",
                    "left",
                )
                footer_filter &= predicate(flag_col)
        # Safe to collect: Spark already keeps the name of every input file on the driver.
        files = footers_df.select("path", footer_filter).collect()
        selected_paths = [path for path, is_selected in files if is_selected]
        if len(selected_paths) == len(files):
            return self._rows
        if not selected_paths:
            return no_rows(self._spark, self._schema)
        # Partition discovery needs the base path when reading individual files.
        options = self._options or (
            {"basePath": self._paths[0]} if len(self._paths) == 1 else {}
        )
        return (
            self._spark.read.schema(to_ddl(self._schema))
            .options(**options)
            .parquet(*map(literal_path, selected_paths))
        )


def list_files(
    spark: SparkSession, path: str | list[str], names: str = "*"
) -> DataFrame:
    """List the :data:`FILE_STATE` and scan ``uri`` of each file under ``path`` without opening it."""
    files_df = spark.read.format("binaryFile").load(path, pathGlobFilter=names)
    return files_df.selectExpr(
        "path",
        "length",
        "unix_micros(modificationTime) AS modified",
        "_metadata.file_path AS uri",
    )


def file_uri() -> Column:
    """Return the ``uri`` of a scanned row's source file."""
    return col("_metadata.file_path").alias("uri")


def read_footers(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the ``path`` and ``footer`` of every file that Spark would read under ``paths``."""
    files_df = spark.read.format("binaryFile").load(list(paths)).select("path")
    file_paths = few_input_files(files_df, FEW_FILES)
    return with_footers(files_df) if file_paths is None else _fetched(spark, file_paths)


def read_footers_cached(
    spark: SparkSession, paths: Sequence[str], known: DataFrame
) -> DataFrame:
    """Return :func:`list_files` with each ``footer``, opening only files that are new or changed since ``known``."""
    files_df = checkpoint(
        list_files(spark, list(paths)).join(
            known.select(*KNOWN_FOOTER), list(FILE_STATE), "left"
        )
    )
    uncached_df = files_df.where("footer IS NULL").drop("footer")
    if not (first_paths := [row.path for row in uncached_df.take(FEW_FILES + 1)]):
        return files_df
    fetched_df = (
        uncached_df.join(_fetched(spark, first_paths), "path")
        if len(first_paths) <= FEW_FILES
        else with_footers(uncached_df)
    )
    return checkpoint(files_df.where("footer IS NOT NULL").unionByName(fetched_df))


def with_footers(files_df: DataFrame) -> DataFrame:
    """Add the ``footer`` of each ``path``, read on the executors. Files without bytes are left out.

    Where PyArrow lacks the scheme or the credentials of a storage, the footers are fetched through Spark's own
    connection to it instead, a few at a time.
    """
    return with_footers_and_reachability(files_df).drop("in_reach")


def with_footers_and_reachability(files_df: DataFrame) -> DataFrame:
    """Like :func:`with_footers`, and add whether a file is ``in_reach`` of PyArrow on the executors."""
    spark = files_df.sparkSession
    schema = StructType(
        [*files_df.schema, StructField("footer", from_arrow_type(FOOTER))]
    )
    # Repartition because a listing is partitioned by file size, which is unrelated to the cost of reading a footer.
    num_partitions = spark.sparkContext.defaultParallelism
    repartitioned_df = files_df.coalesce(num_partitions).repartition(
        num_partitions, "path"
    )
    footers_df = checkpoint(
        repartitioned_df.mapInArrow(parquet_metadata.with_footers, schema)
    )
    is_unreachable = col("footer.fault").eqNullSafe(OUT_OF_REACH)
    footers_df = footers_df.withColumn("in_reach", ~is_unreachable)
    if paths := [
        row.path for row in footers_df.where(is_unreachable).select("path").collect()
    ]:
        retried_df = (
            footers_df.where(is_unreachable)
            .drop("footer")
            .join(_fetched(spark, paths), "path")
        )
        footers_df = checkpoint(
            footers_df.where(~is_unreachable).unionByName(retried_df)
        )
    return footers_df.where("footer IS NOT NULL")


def missing_columns_error(names: Iterable[str]) -> Column:
    """Return an error message if a file is not valid Parquet or is missing any of the columns, otherwise null."""

    def is_missing(name: Column) -> Column:
        is_partition_col = contains(lower("path"), concat(lit("/"), name, lit("=")))
        return try_element_at("footer.types", name).isNull() & ~is_partition_col

    missing = array_join(
        F.filter(lit([name.lower() for name in names]), is_missing), ", "
    )
    return coalesce(
        "footer.fault", concat(lit("lacks the columns "), nullif(missing, lit("")))
    )


def type_mismatch_error(schema: Schema) -> Column:
    """Return an error message if Spark cannot read a non-empty file's column as its declared type, otherwise null."""
    cases = (
        f"WHEN footer.types['{name}'] NOT IN ({', '.join(map(repr, _READABLE[dtype]))})"
        f" THEN 'has {name} as ' || footer.types['{name}'] || ' instead of {dtype}'"
        for name, dtype in schema.items()
    )
    return expr(f"CASE WHEN footer.rows = 0 THEN NULL {' '.join(cases)} END")


def require_valid_files(files_df: DataFrame, fault: Column, what: str) -> None:
    if (
        invalid_file := files_df.select("path", fault.alias("fault"))
        .where("fault IS NOT NULL")
        .first()
    ):
        raise InvalidInputError(f"{what} {invalid_file.fault} in {invalid_file.path}")


def covers(column: str, starts: Iterable[datetime], length: timedelta) -> Column:
    """Return whether a file's min/max statistics for ``column`` overlap any interval ``[start, start + length)``."""
    starts_micros = lit([(start - EPOCH) // MICROSECOND for start in starts]).cast(
        "array<long>"
    )

    def overlaps(span: Column) -> Column:
        has_overlap = exists(
            starts_micros,
            lambda start: (span["high"] >= start)
            & (span["low"] < start + length // MICROSECOND),
        )
        return (span["column"] == column) & has_overlap

    return exists("footer.spans", overlaps)


def may_have_nulls(*columns: str) -> Column:
    """Return whether a file may contain nulls in any of the columns, according to its footer."""
    return arrays_overlap("footer.with_nulls", lit(list(columns)))


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], limit: int = MAX_RANGES
) -> list[tuple[int, int]]:
    """Merge inclusive ranges into at most ``limit`` sorted ranges that cover as few extra values as possible."""
    if not (sorted_ranges := sorted(ranges)):
        return []
    lows = [low for low, _ in sorted_ranges]
    highs = list(accumulate((high for _, high in sorted_ranges), max))
    gaps = ((high, low) for high, low in zip(highs, lows[1:]) if low > high + 1)
    widest_gaps = sorted(nlargest(limit - 1, gaps, key=lambda gap: gap[1] - gap[0]))
    bounds = [lows[0], *(bound for gap in widest_gaps for bound in gap), highs[-1]]
    return list(zip(bounds[::2], bounds[1::2]))


def range_pushdown_filter(column: str, ranges: Iterable[tuple[int, int]]) -> Column:
    """Build a filter for Parquet row group and page skipping. It keeps nulls and at least the values in ``ranges``."""
    predicates = (
        f"`{column}` BETWEEN {low:d}L AND {high:d}L"
        for low, high in coalesce_ranges(ranges)
    )
    return expr(" OR ".join([f"`{column}` IS NULL", *predicates]))


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _fetched(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    def fetch_footer(path: str) -> dict | None:
        # A Parquet file ends with a 4-byte footer length followed by the magic bytes "PAR1".
        file = Folder(spark, path)
        trailer = file.tail(8)
        footer_length = (
            int.from_bytes(trailer[:4], "little") if trailer.endswith(b"PAR1") else 0
        )
        return parquet_metadata.read_footer(
            pa.BufferReader(file.tail(footer_length + 8))
        )

    with ThreadPoolExecutor(FETCHING_THREADS) as pool:
        footers = pa.array(pool.map(fetch_footer, paths), FOOTER)
    return spark.createDataFrame(
        pa.table({"path": pa.array(paths, pa.string()), "footer": footers}).drop_null()
    )
