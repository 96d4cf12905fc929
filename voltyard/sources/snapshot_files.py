"""Per-site price and forecast snapshots: one small Parquet file per pull, named after the minute it was pulled."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat,
    count,
    lit,
    max_by,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    when,
)

from voltyard.session import checkpoint
from voltyard.sources.feeds import WEATHER_MEASURES
from voltyard.sources.schema import InvalidInputError, no_rows


@dataclass(frozen=True)
class SnapshotKind:
    """A snapshot type: its path prefix within a site's folder, and its columns other than ``timestamp``."""

    prefix: str
    measures: tuple[str, ...]


MARKET = SnapshotKind("raw/market/market_prices_", ("price_eur_mwh",))
WEATHER = SnapshotKind("raw/weather/weather_forecast_", WEATHER_MEASURES)


def read_snapshots(spark: SparkSession, sites: str, kind: SnapshotKind) -> DataFrame:
    """Return one row per file: ``site_id``, ``pulled_at`` and sorted, distinct ``hours``. Fails on any invalid file.

    ``sites`` is a site folder or a glob matching several. Folder names end in the site ID, as in ``site_7``, and file
    names end in the pull time, ``yyyyMMdd_HHmm``. Each file is decoded separately in a task, because sites write
    whole numbers and timestamps with inconsistent types, which would fail a single Parquet scan.
    """
    folder, _, file_prefix = kind.prefix.rpartition("/")
    try:
        # Load folders, which are listed in parallel by tasks; files matched by a path glob are looked up one by one.
        files_df = spark.read.format("binaryFile").load(
            f"{sites}/{folder}", pathGlobFilter=f"{file_prefix}*.parquet"
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        files_df = no_rows(spark, {"path": "string", "content": "binary"})
    required_columns = ["timestamp", *kind.measures]
    hour_type = pa.struct(
        {"ts": pa.timestamp("us"), **dict.fromkeys(kind.measures, pa.float64())}
    )

    def decode_file(content: bytes) -> tuple[list[str], pa.Array | None]:
        table = pq.ParquetFile(pa.BufferReader(content)).read(use_threads=False)
        columns = {
            name.lower(): table[name].combine_chunks() for name in table.column_names
        }
        if missing := [name for name in required_columns if name not in columns]:
            return missing, None
        arrays = [
            columns[name].cast(field.type, safe=False)
            for name, field in zip(required_columns, hour_type)
        ]
        return [], pa.StructArray.from_arrays(arrays, type=hour_type)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            missing, hours = zip(*map(decode_file, batch["content"].to_pylist()))
            decoded = {
                "missing": pa.array(missing, pa.list_(pa.string())),
                "hours": pa.array(hours, pa.list_(hour_type)),
            }
            yield pa.record_batch({"path": batch["path"], **decoded})

    fields = ", ".join(f"{name}: double" for name in kind.measures)
    schema = f"path string, missing array<string>, hours array<struct<ts: timestamp_ntz, {fields}>>"
    site_id = regexp_extract("path", rf"((?:(?<=[/_=])-)?\d+)/{kind.prefix}[^/]*\z", 1)
    pulled_at = regexp_replace(
        "path", r".*_(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)\.parquet\z", "$1-$2-$3 $4:$5"
    )
    snapshots_df = checkpoint(
        files_df.select("path", "content")
        # Spark assumes an open cost of several MB per file, which would create one task for every few tiny files.
        .coalesce(spark.sparkContext.defaultParallelism)
        .mapInArrow(decode_batches, schema)
        .withColumns(
            {
                "site_id": site_id.try_cast("long"),
                "pulled_at": pulled_at.try_cast("timestamp_ntz"),
            }
        )
    )
    _require_valid_snapshots(snapshots_df)
    return snapshots_df.select(
        "site_id", "pulled_at", sort_array(array_distinct("hours")).alias("hours")
    )


def _require_valid_snapshots(snapshots_df: DataFrame) -> None:
    pulls_df = snapshots_df.groupBy("site_id", "pulled_at").agg(
        count("*").alias("files"),
        max_by("path", "missing").alias("path"),
        F.max("missing").alias("missing"),
    )
    error_message = (
        when(
            size("missing") > 0,
            concat(lit("lacks the columns "), array_join("missing", ", ")),
        )
        .when(
            col("site_id").isNull() | col("pulled_at").isNull(),
            "does not name a site and a minute",
        )
        .when(col("files") > 1, "is not the only file of its site and minute")
    )
    if (
        invalid_file := pulls_df.select("path", error_message.alias("fault"))
        .filter("fault IS NOT NULL")
        .first()
    ):
        raise InvalidInputError(f"{invalid_file.path} {invalid_file.fault}")
