"""Helpers that open individual Parquet files in a task to read their footers or, for small files, their rows.

This module is pickled by value and sent to the executors, so it must not import anything from this library.
"""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem

# A span is the min/max range of a date or timestamp column in one row group, in microseconds since the Unix epoch.
SPAN = pa.struct({"column": pa.string(), "low": pa.int64(), "high": pa.int64()})
FOOTER = pa.struct(
    {
        "rows": pa.int64(),
        "types": pa.map_(pa.string(), pa.string()),
        "with_nulls": pa.list_(pa.string()),
        "spans": pa.list_(SPAN),
        "fault": pa.string(),
    }
)
OUT_OF_REACH = "cannot be opened by PyArrow"

# Maps Parquet physical types to Spark SQL type names.
_PHYSICAL = {
    "INT32": "int",
    "INT64": "bigint",
    "INT96": "timestamp",
    "FLOAT": "float",
    "DOUBLE": "double",
}
_PHYSICAL |= {
    "BOOLEAN": "boolean",
    "BYTE_ARRAY": "string",
    "FIXED_LEN_BYTE_ARRAY": "binary",
}
_NANOSECONDS = {"milliseconds": 10**6, "microseconds": 10**3, "nanoseconds": 1}
# Maps Hadoop URI schemes to their PyArrow equivalents, where they differ.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_EARLIEST, _LATEST = -(2**63), 2**63 - 1
# Rows from small files are buffered until there are at least this many.
_BATCH_ROWS = 20_000


def read_footer(file: pa.NativeFile) -> dict | None:
    """Read the :data:`FOOTER` from the end of a file. Return None for a zero-byte file, which Spark skips.

    Column names are lowercased. A column without statistics is assumed to contain nulls and span all timestamps.
    """
    if not file.size():
        return None
    try:
        metadata = pq.read_metadata(file)
    except pa.ArrowInvalid:
        return {"fault": "has no Parquet footer"}
    row_groups = [
        group
        for group in map(metadata.row_group, range(metadata.num_row_groups))
        if group.num_rows
    ]
    types, columns_with_nulls, spans = {}, set(), []
    for index, column in enumerate(metadata.schema):
        name = column.path.partition(".")[0].lower()
        logical_type = json.loads(column.logical_type.to_json())
        types[name] = _get_column_type(column, logical_type)
        for group in row_groups:
            stats = group.column(index).statistics
            null_count = stats.null_count if stats else None
            if null_count != 0:
                columns_with_nulls.add(name)
            if (
                types[name] in ("timestamp", "timestamp_ntz", "nanoseconds", "date")
                and null_count != group.num_rows
            ):
                spans.append((name, *_get_min_max(stats, logical_type.get("timeUnit"))))
    return {
        "rows": metadata.num_rows,
        "types": types,
        "with_nulls": sorted(columns_with_nulls),
        "spans": spans,
    }


def with_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the ``footer`` of each ``path``."""
    fs_cache = {}

    def fetch_footer(path: str) -> dict | None:
        try:
            with _open(path, fs_cache) as file:
                return read_footer(file)
        except (OSError, pa.ArrowException):
            return {"fault": OUT_OF_REACH}

    for batch in batches:
        yield batch.append_column(
            "footer", pa.array(map(fetch_footer, batch["path"].to_pylist()), FOOTER)
        )


def read_file_rows(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Read the ``schema`` columns (case-insensitive) of each ``path``, adding ``row_index`` and per-file columns."""
    fs_cache = {}

    def read_file(path: str) -> pa.Table:
        with _open(path, fs_cache) as file:
            parquet_file = pq.ParquetFile(
                pa.BufferReader(file.read()), coerce_int96_timestamp_unit="us"
            )
        stored_names = {name.lower(): name for name in parquet_file.schema_arrow.names}
        table = parquet_file.read(
            [stored_names[name] for name in schema.names], use_threads=False
        ).rename_columns(schema.names)
        return table if table.schema == schema else table.cast(schema, safe=False)

    def combine_tables(
        tables: list[pa.Table], files: pa.RecordBatch
    ) -> list[pa.RecordBatch]:
        row_counts = [table.num_rows for table in tables]
        rows = pa.concat_tables(tables).append_column(
            "row_index", [np.concatenate([np.arange(n) for n in row_counts])]
        )
        file_metadata = files.drop_columns("path").take(
            np.repeat(np.arange(len(row_counts)), row_counts)
        )
        combined = pa.table(
            rows.columns + file_metadata.columns,
            rows.column_names + file_metadata.column_names,
        )
        return combined.combine_chunks().to_batches()

    for batch in batches:
        tables, buffered_rows = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), 1):
            tables.append(read_file(path))
            buffered_rows += tables[-1].num_rows
            if buffered_rows >= _BATCH_ROWS or end == batch.num_rows:
                yield from combine_tables(
                    tables, batch.slice(end - len(tables), len(tables))
                )
                tables, buffered_rows = [], 0


def _open(path: str, fs_cache: dict) -> pa.NativeFile:
    """Open a file. ``fs_cache`` holds the file system for each scheme and host, or None if connecting failed."""
    scheme, host, file_path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups("")
    if (scheme, host) not in fs_cache:
        fs_cache[scheme, host] = None
        fs_cache[scheme, host] = FileSystem.from_uri(
            f"{_SCHEMES.get(scheme, scheme)}://{host}/"
        )
    if not fs_cache[scheme, host]:
        raise OSError(f"{path} {OUT_OF_REACH}")
    fs, root = fs_cache[scheme, host]
    return fs.open_input_file(root.rstrip("/") + file_path)


def _get_column_type(column: pq.ColumnSchema, logical_type: dict) -> str:
    if column.path != column.name or column.max_repetition_level:
        return "nested"
    if logical_type["Type"] == "Timestamp":
        timestamp_type = (
            "timestamp" if logical_type["isAdjustedToUTC"] else "timestamp_ntz"
        )
        return (
            "nanoseconds"
            if logical_type["timeUnit"] == "nanoseconds"
            else timestamp_type
        )
    if logical_type["Type"] == "Decimal":
        return f"decimal({column.precision}, {column.scale})"
    return "date" if logical_type["Type"] == "Date" else _PHYSICAL[column.physical_type]


def _get_min_max(known: pq.Statistics | None, unit: str | None) -> tuple[int, int]:
    if not (unit and known and known.has_min_max):
        return _EARLIEST, _LATEST
    low, high = (
        raw * _NANOSECONDS[unit] // 1000 for raw in (known.min_raw, known.max_raw)
    )
    return max(low, _EARLIEST), min(high, _LATEST)
