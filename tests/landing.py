"""Test helpers for building small landing directories and working with DataFrames."""

import itertools
import json
import os
import shutil
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

BASE_DATE = date(2026, 6, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def timestamp_at(**offset) -> datetime:
    """Return the timestamp at the given offset from midnight on BASE_DATE."""
    return datetime(BASE_DATE.year, BASE_DATE.month, BASE_DATE.day) + timedelta(
        **offset
    )


def tick(number: int) -> datetime:
    return timestamp_at(minutes=10 * number)


def make_forecast_body(temperatures, start=timestamp_at(), **overrides) -> str:
    """Build a synthetic forecast response body. ``overrides`` replace fields in its hourly section."""
    num_hours = len(temperatures)
    hourly = {
        "time": [
            f"{start + timedelta(hours=hour):%Y-%m-%dT%H:%M}"
            for hour in range(num_hours)
        ],
        "temperature_2m": temperatures,
        "cloudcover": [25] * num_hours,
        "direct_radiation": [600.0] * num_hours,
        "diffuse_radiation": [200.0] * num_hours,
    }
    return json.dumps({"utc_offset_seconds": 7200, "hourly": hourly | overrides})


def values(df, *columns, by=None):
    """Collect ``columns`` as a list of scalars (one column) or tuples, sorted by ``by`` (default: ``columns``)."""
    rows = df.orderBy(*(by or columns)).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def list_data_files(path) -> set[Path]:
    return set(Path(path).rglob("part-*"))


def corrupt_data_pages(
    *files: Path, column: str | None = None, row_group: int = 0
) -> None:
    """Corrupt one row group in each Parquet file, for all columns or only ``column``. Footers remain readable."""
    for file in files:
        content = bytearray(file.read_bytes())
        group_meta = pq.read_metadata(file).row_group(row_group)
        for chunk in map(group_meta.column, range(group_meta.num_columns)):
            if column in (None, chunk.path_in_schema):
                start = chunk.dictionary_page_offset or chunk.data_page_offset
                size = chunk.total_compressed_size
                content[start : start + size] = b"\xff" * size
        file.write_bytes(content)


def corrupt_files_preserving_stat(*files: Path) -> None:
    """Corrupt entire files, including footers, while preserving the size and modification time seen in a listing."""
    for file in files:
        file_stat = file.stat()
        file.write_bytes(b"\xff" * file_stat.st_size)
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def copy_landing_part(source_dir, target_dir, part_index):
    """Copy one part file per feed from one landing directory to another."""
    for feed_dir in Path(source_dir).iterdir():
        Path(target_dir, feed_dir.name).mkdir(exist_ok=True)
        shutil.copy(
            sorted(feed_dir.iterdir())[part_index], Path(target_dir, feed_dir.name)
        )


def delete_last_commit(warehouse):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(warehouse.root).glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


class LandingBuilder:
    """Builds a landing directory. Each ``add`` writes a new file, using defaults for omitted ids and timestamps."""

    def __init__(self, landing_dir: Path):
        landing_dir.mkdir(exist_ok=True)
        self.path = str(landing_dir)
        self._numbers = itertools.count(1)

    def add(self, feed, rows) -> Path:
        schema = pa.schema(
            [(name, _ARROW_TYPES[dtype]) for name, dtype in feed.schema.items()]
        )
        return self.add_table(
            feed,
            pa.Table.from_pylist([self._defaults(row) | row for row in rows], schema),
        )

    def add_table(self, feed, table: pa.Table) -> Path:
        feed_dir = Path(feed.path(self.path))
        feed_dir.mkdir(exist_ok=True)
        file = feed_dir / f"part-{next(self._numbers):08}.parquet"
        pq.write_table(table, file)
        return file

    def _defaults(self, row: dict) -> dict:
        id_cols = (
            "reading_id",
            "payload_id",
            "request_id",
            "inspection_id",
            "record_id",
        )
        return {
            **dict.fromkeys(id_cols, next(self._numbers)),
            "site_id": 1,
            "rack_id": "rack_01",
            "battery_module_id": "battery_module_01",
            "received_at": (row.get("ts") or timestamp_at()) + timedelta(seconds=30),
            "pulled_at": timestamp_at(minutes=15),
            "requested_at": timestamp_at(),
            "http_status": 200,
        }
