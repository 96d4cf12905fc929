"""Versioned tables with atomic overwrites, in full or by site bucket, and snapshot isolation for readers.

Each write goes to a new, immutable folder. A *version* is a small numbered manifest that maps each site bucket to
its folder, and it is committed last. A reader therefore sees either the old snapshot or the new one, and stays on the
one it started with. An interrupted run leaves only an orphaned folder that no manifest references.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from voltyard.sources.folders import Folder
from voltyard.sources.schema import Schema, to_ddl, no_rows

# A subset of a table's bucket IDs, or None for all buckets.
Buckets = Collection[int] | None


def count_sequential_files(folder: Folder) -> int:
    """Count the files named 0, 1, 2 and so on in a folder, using binary search to avoid listing a long history."""

    def is_missing(index: int) -> bool:
        return not folder.child(str(index)).exists()

    upper_bound = 1
    while not is_missing(upper_bound - 1):
        upper_bound *= 2
    return bisect_left(
        range(upper_bound), True, upper_bound // 2, upper_bound - 1, key=is_missing
    )


@dataclass(frozen=True)
class VersionedTable:
    """A table hash-partitioned by site into ``buckets``, so that an update rewrites only the affected buckets.

    Supports one writer at a time. A writer that detects a concurrent commit fails without changing the table.
    """

    spark: SparkSession
    path: str
    schema: Schema
    sort_by: tuple[str, ...] = ("site_id",)
    buckets: int = 1

    def versions(self) -> int:
        """Return the number of committed versions. Versions are numbered from 0."""
        return count_sequential_files(self._pointers())

    def exists(self) -> bool:
        return self._pointers().child("0").exists()

    def read(self, buckets: Buckets = None, version: int | None = None) -> DataFrame:
        """Read the given version, or the latest by default. A table with no versions reads as empty."""
        return self._rows_in(
            self._folders(self.versions() - 1 if version is None else version), buckets
        )

    def overwrite(self, df: DataFrame, buckets: Buckets = None) -> None:
        """Overwrite the table, or only ``buckets``, which must cover all of ``df``. ``df`` may derive from this table."""
        self._publish(self.versions(), df, buckets)

    def merge(
        self, updates: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> Buckets:
        """Upsert by applying ``merge_fn`` to the union of ``updates`` and the affected buckets. Return those buckets.

        Columns missing from either side are filled with null. The table is written in full if it is new or its bucket
        count has changed.
        """
        next_version = self.versions()
        manifest = self._folders(next_version - 1)
        affected_buckets = None
        if len(manifest) == self.buckets > 1:
            affected_buckets = {
                row[0] for row in updates.select(self._bucket()).distinct().collect()
            }
        if affected_buckets != set():
            existing_df = self._rows_in(manifest, affected_buckets)
            self._publish(
                next_version,
                merge_fn(existing_df.unionByName(updates, allowMissingColumns=True)),
                affected_buckets,
            )
        return affected_buckets

    def restore(self, version: int) -> None:
        """Roll back to an earlier version without copying any data."""
        num_versions = self.versions()
        table_dir = Folder(self.spark, self.path)
        if version not in range(num_versions) or not all(
            table_dir.child(path).exists() for path in self._folders(version) if path
        ):
            raise ValueError(
                f"{self.path} has no version {version}, or no longer has its rows"
            )
        self._pointers().publish(
            str(num_versions), json.dumps(self._folders(version)).encode()
        )

    def superseded(self, keep: int = 2) -> list[str]:
        """List the folders not referenced by the last ``keep`` versions. Deleting them is left to the table's owner."""
        num_versions = self.versions()
        table_dir = Folder(self.spark, self.path)
        referenced = {
            folder
            for version in range(num_versions - max(keep, 1), num_versions)
            for folder in self._folders(version)
        }
        version_dirs = (
            name
            for name in table_dir.names()
            if name.startswith("v") and int(name[1:].partition("-")[0]) < num_versions
        )
        folders = (
            f"{name}/{bucket_dir}"
            for name in version_dirs
            for bucket_dir in table_dir.child(name).names()
            if "=" in bucket_dir
        )
        return [
            f"{self.path}/{folder}" for folder in folders if folder not in referenced
        ]

    def _pointers(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_versions")

    def _folders(self, version: int) -> list[str | None]:
        """Read a version's manifest: the relative path of each bucket, or None for an empty bucket."""
        return (
            json.loads(self._pointers().child(str(version)).tail())
            if version >= 0
            else []
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(col("site_id").cast("long")), lit(self.buckets))

    def _rows_in(self, manifest: list[str | None], buckets: Buckets) -> DataFrame:
        selected = (
            folder
            for bucket, folder in enumerate(manifest)
            if buckets is None or bucket in buckets
        )
        paths = [f"{self.path}/{folder}" for folder in selected if folder]
        return (
            self.spark.read.schema(to_ddl(self.schema)).parquet(*paths)
            if paths
            else no_rows(self.spark, self.schema)
        )

    def _publish(self, version: int, df: DataFrame, buckets: Buckets) -> None:
        manifest = (
            [None] * self.buckets
            if buckets is None or not version
            else self._folders(version - 1)
        )
        if len(manifest) != self.buckets:
            raise ValueError(
                f"{self.path} has {len(manifest)} buckets, and must be written whole to change that"
            )
        version_dir = f"v{version}-{uuid.uuid4().hex}"
        df = df.select(*self.schema)
        if self.buckets > 1:
            bucketed_df = df.withColumn("bucket", self._bucket()).hint(
                "rebalance", "bucket"
            )
        else:
            bucketed_df = df.hint("rebalance").withColumn("bucket", lit(0))
        bucketed_df.sortWithinPartitions("bucket", *self.sort_by).write.parquet(
            f"{self.path}/{version_dir}", partitionBy="bucket"
        )
        written_names = Folder(self.spark, f"{self.path}/{version_dir}").names()
        for bucket in range(self.buckets) if buckets is None else buckets:
            manifest[bucket] = (
                f"{version_dir}/bucket={bucket}"
                if f"bucket={bucket}" in written_names
                else None
            )
        self._pointers().publish(str(version), json.dumps(manifest).encode())
