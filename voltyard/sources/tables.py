"""Date-partitioned Parquet tables and their write operations, each safe to retry after an interruption."""

import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    lit,
    struct,
)

from voltyard.operators.dealing import estimate_num_partitions
from voltyard.operators.joins import broadcast_if_small, union_by_name
from voltyard.session import checkpoint, materialize, run_with_observed_metrics
from voltyard.sources.folders import Folder
from voltyard.sources.schema import Schema, to_ddl, no_rows

# Once a partition has files from this many writes, the next upsert compacts it.
MAX_APPENDS = 36

_COMPLETE = "_COMPLETE"
_PUBLISHED = "_PUBLISHED"
# Spark puts the same UUID in the name of every file from a single write.
_WRITE_ID = re.compile(r"part-\d+-([0-9a-f-]{36})")


def collect_distinct_dates(rows: DataFrame, column: str = "op_date") -> list[date]:
    """Return a column's distinct non-null dates, sorted. Dates have low cardinality, so collecting them is safe."""
    return sorted(
        row[0] for row in rows.select(column).distinct().collect() if row[0] is not None
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions. Blocks lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class WriteResult(NamedTuple):
    """The partition paths (``folders``) and row count (``rows``) observed during a write."""

    folders: set[str]
    rows: int

    @property
    def days(self) -> list[date]:
        return _parse_partition_dates(self.folders)


@dataclass(frozen=True)
class Table:
    """A partitioned Parquet table that supports one writer at a time.

    The first ``partition_by`` column must be a date, and each partition is stored in its own folder. Files are
    sorted by ``sort_by`` so that readers can use Parquet statistics to skip data when filtering by site.
    ``compression`` defaults to the session's codec.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: tuple[str, ...]
    sort_by: tuple[str, ...] = ("site_id",)
    compression: str | None = None

    def exists(self) -> bool:
        return Folder(self.spark, self.path).exists()

    def days(self) -> list[date]:
        """Return the table's partition dates in ascending order."""
        names = Folder(self.spark, self.path).names()
        return _parse_partition_dates(
            name for name in names if name.startswith(f"{self.partition_by[0]}=")
        )

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only ``days`` without listing other partitions. A missing table reads as empty.

        Partitions with an unfinished publish are read from the complete staged copy, so partial data is never exposed.
        """
        df = self._in_place(days)
        for stage in self._unfinished_stages():
            staged_df = self._copy_in(stage)._in_place(days)
            df = staged_df.unionByName(
                df.join(
                    staged_df.select(*self.partition_by).distinct(),
                    [*self.partition_by],
                    "anti",
                )
            )
        return df

    def read_folders(self, partition_paths: Collection[str]) -> DataFrame:
        """Read existing partitions, given their paths relative to the table root."""
        if not partition_paths:
            return no_rows(self.spark, self.schema)
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.path
        )
        return reader.parquet(
            *(f"{self.path}/{path}" for path in sorted(partition_paths))
        ).select(*self.schema)

    def replace_days(
        self, rows: DataFrame, days: Collection[date] = (), dealt: bool = False
    ) -> WriteResult:
        """Overwrite the partitions present in ``rows`` and truncate any ``days`` it lacks. Others are untouched.

        ``rows`` must not be derived from this table; use :meth:`rewrite_days` or :meth:`merge` for that.
        Set ``dealt`` if ``rows`` is already repartitioned by date, to write it without another shuffle.
        """
        self._recover()
        result = self._write(rows, dealt=dealt)
        self.clear_days(set(days) - set(result.days))
        return result

    def clear_days(self, days: Iterable[date]) -> None:
        """Truncate the given date partitions."""
        self._clear(map(self._day_folder, days))

    def append(self, rows: DataFrame) -> WriteResult:
        """Append rows as new files. An interrupted run may leave a partial append behind."""
        self._recover()
        return self._write(rows, "append")

    def writes_in(self, day: date) -> int:
        """Count the distinct writes that produced the files of a date partition."""
        return self._writes_in(self._day_folder(day))

    def rewrite_days(
        self,
        days: Collection[date],
        transform: Callable[[DataFrame], DataFrame],
        dealt: bool = False,
    ) -> WriteResult:
        """Rewrite ``days`` by applying ``transform`` to their rows. A day with no output rows is left unchanged."""
        self._recover()
        return self._write_through_stage(transform(self.read(days)), dealt)

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        keys: Sequence[str] = (),
    ) -> list[date]:
        """Upsert by applying ``merge_fn`` to the union of ``updates`` and the affected partitions. Return their dates.

        Columns missing from either side are filled with null. ``merge_fn`` must be idempotent for updates that were
        already merged. If it processes each key independently, pass ``keys``: a partition that contains none of the
        updated keys is then appended to instead of rewritten.
        """
        self._recover()
        if not self.exists():
            return self._write(merge_fn(union_by_name(self.read(), updates))).days
        group_keys_df = self._distinct(updates.select(*self.partition_by, *keys))
        return self._upsert(
            updates,
            group_keys_df,
            lambda existing, new: merge_fn(union_by_name(existing, new)),
        )

    def merge_rows(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
    ) -> None:
        """Like :meth:`merge`, for a ``merge_fn`` that only changes existing rows that match an update on ``keys``.

        Large date partitions are rewritten in batches, and their unmatched rows are copied without a shuffle.
        """
        self._recover()
        date_column = self.partition_by[0]
        updates = materialize(updates)
        affected_days = collect_distinct_dates(updates, date_column)

        def apply_updates(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
            keys_df = self._distinct(new_df.select(*keys))
            merged_df = merge_fn(
                union_by_name(
                    existing_df.join(keys_df, list(keys), "left_semi"), new_df
                )
            )
            return union_by_name(
                existing_df.join(keys_df, list(keys), "left_anti"),
                merged_df.hint("rebalance", *self.partition_by),
            )

        if estimate_num_partitions(self._in_place(affected_days)) == 1:
            self.merge(updates, merge_fn)
        else:
            for days in self._portions(affected_days):
                self.rewrite_days(
                    days,
                    partial(apply_updates, updates.filter(col(date_column).isin(days))),
                    dealt=True,
                )

    def replace_groups(self, rows: DataFrame, keys_df: DataFrame) -> list[date]:
        """Replace the existing rows of the given groups, such as site-days, with ``rows``. Return the affected dates.

        ``keys_df`` holds the group keys and the ``partition_by`` columns. A group missing from ``rows`` is deleted.
        Only partitions that already contain one of the groups are rewritten.
        """
        self._recover()
        keys_df = self._distinct(keys_df)
        return self._upsert(
            rows,
            keys_df,
            lambda existing, new: union_by_name(
                existing.join(keys_df, keys_df.columns, "anti"), new
            ),
        )

    def _upsert(
        self,
        rows: DataFrame,
        keys_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> list[date]:
        """Rewrite the affected partitions that have matching keys or need compaction, and append to the rest.

        If an append is interrupted, the retry finds the keys it already wrote and rewrites those partitions.
        """
        affected_paths = self._folders_in(keys_df)
        write_counts = {
            path: self._writes_in(path)
            for path in affected_paths
            if self._folder(path).exists()
        }
        rewrite_paths = self._folders_in(
            self.read_folders(write_counts).join(keys_df, keys_df.columns, "left_semi")
        )
        rewrite_paths |= {
            path for path in write_counts if write_counts[path] >= MAX_APPENDS
        }

        def filter_to_partitions(paths: set[str]) -> DataFrame:
            segments = (
                concat(lit(f"{name}="), col(name).cast("string"))
                for name in self.partition_by
            )
            return (
                rows
                if paths == affected_paths
                else rows.filter(concat_ws("/", *segments).isin(sorted(paths)))
            )

        if rewrite_paths:
            result = self._write_through_stage(
                merge_fn(
                    self.read_folders(rewrite_paths),
                    filter_to_partitions(rewrite_paths),
                )
            )
            self._clear(rewrite_paths - result.folders)
        if append_paths := affected_paths - rewrite_paths:
            self._write(
                merge_fn(self.read_folders([]), filter_to_partitions(append_paths)),
                "append",
            )
        return _parse_partition_dates(affected_paths)

    @staticmethod
    def _distinct(keys_df: DataFrame) -> DataFrame:
        distinct_df, (row_count,) = run_with_observed_metrics(
            keys_df.distinct(), checkpoint, count("*")
        )
        return broadcast_if_small(distinct_df, row_count)

    def _portions(self, days: Sequence[date]) -> list[list[date]]:
        """Split ``days`` into batches of about one Spark partition per core, small enough to sort in memory."""
        num_partitions = estimate_num_partitions(self._in_place(days))
        num_cores = self.spark.sparkContext.defaultParallelism
        batch_size = max(len(days) * num_cores // num_partitions, 1)
        return [
            list(days[start : start + batch_size])
            for start in range(0, len(days), batch_size)
        ]

    def _in_place(self, days: Collection[date] | None) -> DataFrame:
        if days is None:
            return self.read_folders([""] if self.exists() else [])
        return self.read_folders(
            [self._day_folder(day) for day in self.days() if day in days]
        )

    def _folder(self, partition_path: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{partition_path}")

    def _day_folder(self, day: date) -> str:
        return f"{self.partition_by[0]}={day}"

    def _folders_in(self, rows: DataFrame) -> set[str]:
        return self._folders_of(rows.select(*self.partition_by).distinct().collect())

    def _folders_of(self, partitions: Iterable[Row]) -> set[str]:
        return {
            "/".join(f"{name}={row[name]}" for name in self.partition_by)
            for row in partitions
            if None not in row
        }

    def _writes_in(self, partition_path: str) -> int:
        return len(
            {
                match[1]
                for name in self._folder(partition_path).names()
                if (match := _WRITE_ID.match(name))
            }
        )

    def _clear(self, partition_paths: Iterable[str]) -> None:
        for folder in filter(Folder.exists, map(self._folder, partition_paths)):
            no_rows(self.spark, self.schema).drop(*self.partition_by).write.parquet(
                folder.path, "overwrite"
            )

    def _write(
        self, rows: DataFrame, mode: str = "overwrite", dealt: bool = False
    ) -> WriteResult:
        rows = rows.select(*self.schema)
        # Rebalancing coalesces small date partitions into few files and splits large ones across many tasks.
        balanced_df = rows if dealt else rows.hint("rebalance", *self.partition_by)
        # The write tasks collect these metrics, and Spark counts each task once even if it is retried.
        metrics = collect_set(struct(*self.partition_by)), count("*")
        _, (partitions, row_count) = run_with_observed_metrics(
            balanced_df, partial(self._write_arranged, mode=mode), *metrics
        )
        return WriteResult(self._folders_of(partitions), row_count)

    def _write_arranged(self, rows: DataFrame, mode: str = "overwrite") -> None:
        writer = rows.sortWithinPartitions(*self.partition_by, *self.sort_by).write
        writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode, list(self.partition_by), self.compression)

    def _write_through_stage(self, rows: DataFrame, dealt: bool = False) -> WriteResult:
        """Stage ``rows``, then publish them. Overwriting is not atomic, so a full copy is kept until it finishes."""
        with self._stages().working_child("stage") as stage:
            result = self._copy_in(stage)._write(rows, dealt=dealt)
            stage.mark(_COMPLETE)
            self._publish(stage)
        return result

    def _publish(self, stage: Folder) -> None:
        staging_table = self._copy_in(stage)
        staged_df = staging_table.read()
        for batch_df in (
            [staged_df]
            if estimate_num_partitions(staged_df) == 1
            else map(staging_table.read, staging_table._portions(staging_table.days()))
        ):
            self._write_arranged(batch_df)
        stage.mark(_PUBLISHED)

    def _recover(self) -> None:
        """Finish publishing any staged writes left by an interrupted run."""
        for stage in self._unfinished_stages():
            self._publish(stage)

    def _unfinished_stages(self) -> list[Folder]:
        stages = map(self._stages().child, self._stages().names())
        return [
            stage
            for stage in stages
            if stage.child(_COMPLETE).exists() and not stage.child(_PUBLISHED).exists()
        ]

    def _stages(self) -> Folder:
        return Folder(self.spark, f"{self.path}.staging")

    def _copy_in(self, stage: Folder) -> "Table":
        return replace(self, path=f"{stage.path}/rows", compression="zstd")


def _parse_partition_dates(partition_paths: Iterable[str]) -> list[date]:
    return sorted(
        {
            date.fromisoformat(path.partition("/")[0].partition("=")[2])
            for path in partition_paths
        }
    )
