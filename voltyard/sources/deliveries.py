"""Date-partitioned streaming tables whose closed days can be compacted while the stream keeps appending.

Each micro-batch writes a ``batch=N`` directory in every day partition it touches. A compaction adds a
``compaction=N-<id>`` directory that supersedes the day's batches up to and including ``N``. Both become visible only
once their commit marker is written under the table root, and neither modifies a committed directory. Readers
therefore always see a consistent day: its latest compaction plus any later batches.
"""

import uuid
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name, lit

from voltyard.keys import SITE_TS_KEY
from voltyard.operators.dealing import repartition_by_day
from voltyard.sources.folders import Folder
from voltyard.sources.schema import Schema
from voltyard.sources.tables import Table
from voltyard.sources.versions import count_sequential_files


class CompactionStats(NamedTuple):
    """Active file and row counts for a day partition, before and after compaction."""

    op_date: date
    files_before: int
    rows_before: int
    files_after: int
    rows_after: int


class _DayPartition(NamedTuple):
    """A day partition's directories: the latest compaction (if any), later batches, and superseded directories."""

    compaction: list[str]
    batches: list[str]
    superseded: list[str]


@dataclass(frozen=True)
class DeliveryTable:
    """A table partitioned by ``op_date`` that supports one streaming writer and one compaction at a time."""

    spark: SparkSession
    path: str
    schema: Schema

    def days(self) -> list[date]:
        return self._batches.days()

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read a snapshot of the given days (default: all). Later batches and compactions do not affect it."""
        selected_days = [day for day in self.days() if days is None or day in days]
        return self._rows_of(self._by_day(selected_days, self._last_batch()).values())

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently. A batch replayed after a restart is skipped if already committed."""
        if not self._marks("batches").child(str(batch_id)).exists():
            self._batches.replace_days(df.withColumn("batch", lit(batch_id)))
            self._marks("batches").mark(str(batch_id))

    def compact(
        self, first_open_day: date, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> list[CompactionStats]:
        """Rewrite each closed day that has new batches with ``merge_fn`` applied, scaling its file count to its size.

        ``merge_fn`` must keep at least one row per day, and give the same result incrementally as on all rows at once.
        Its input is partitioned by day, site and rack, so grouping within those keys needs no extra shuffle.
        """
        last_batch = self._last_batch()
        closed_days = self._by_day(
            [day for day in self.days() if day < first_open_day], last_batch
        )
        pending_days = {
            day: partition
            for day, partition in closed_days.items()
            if partition.batches
        }
        if not pending_days:
            return []
        compaction_id = f"{last_batch}-{uuid.uuid4().hex}"
        df = self._rows_of(pending_days.values())
        merged_df = merge_fn(repartition_by_day(df)).withColumn(
            "compaction", lit(compaction_id)
        )
        written = self._compactions.replace_days(merged_df, dealt=True)
        before = _count_files_and_rows(df)
        after = _count_files_and_rows(self._compactions.read_folders(written.folders))
        self._marks("compactions").mark(compaction_id)
        return [CompactionStats(day, *before[day], *after[day]) for day in pending_days]

    def superseded(self) -> list[str]:
        """List the directories superseded by compaction. The table's owner is responsible for deleting them."""
        partitions = self._by_day(self.days(), self._last_batch()).values()
        return [
            f"{self.path}/{folder}"
            for partition in partitions
            for folder in partition.superseded
        ]

    @property
    def _batches(self) -> Table:
        return Table(
            self.spark,
            self.path,
            {**self.schema, "batch": "bigint"},
            ("op_date", "batch"),
            SITE_TS_KEY,
        )

    @property
    def _compactions(self) -> Table:
        schema = {**self.schema, "compaction": "string"}
        return Table(
            self.spark, self.path, schema, ("op_date", "compaction"), SITE_TS_KEY
        )

    def _marks(self, kind: str) -> Folder:
        return Folder(self.spark, f"{self.path}/_{kind}")

    def _last_batch(self) -> int:
        return count_sequential_files(self._marks("batches")) - 1

    def _by_day(
        self, days: Iterable[date], last_batch: int
    ) -> dict[date, _DayPartition]:
        committed = {
            f"compaction={name}" for name in self._marks("compactions").names()
        }

        def resolve_partition(day: date) -> _DayPartition:
            names = Folder(self.spark, f"{self.path}/op_date={day}").names()
            batch_ids = {
                name: int(name.partition("=")[2].partition("-")[0])
                for name in names
                if "=" in name
            }
            latest = sorted(committed & batch_ids.keys(), key=batch_ids.get)[-1:]
            last_compacted = batch_ids[latest[0]] if latest else -1
            batches = [
                name
                for name in batch_ids
                if name.startswith("batch=")
                and last_compacted < batch_ids[name] <= last_batch
            ]
            superseded = [
                name
                for name in batch_ids
                if batch_ids[name] <= last_compacted and name not in latest
            ]
            return _DayPartition(
                *(
                    [f"op_date={day}/{name}" for name in dirs]
                    for dirs in (latest, batches, superseded)
                )
            )

        return {day: resolve_partition(day) for day in days}

    def _rows_of(self, partitions: Collection[_DayPartition]) -> DataFrame:
        compacted = self._compactions.read_folders(
            [folder for partition in partitions for folder in partition.compaction]
        )
        appended = self._batches.read_folders(
            [folder for partition in partitions for folder in partition.batches]
        )
        return compacted.select(*self.schema).union(appended.select(*self.schema))


def _count_files_and_rows(df: DataFrame) -> dict[date, tuple[int, int]]:
    """Count files and rows per day. No data columns are needed, so only Parquet footers are read."""
    file_counts = (
        df.select("op_date", input_file_name().alias("file"))
        .groupBy("op_date", "file")
        .count()
    )
    daily_counts = (
        file_counts.groupBy("op_date").agg(count("*"), F.sum("count")).collect()
    )
    return {day: (num_files, num_rows) for day, num_files, num_rows in daily_counts}
