"""Merge-on-read daily tables for streaming appends, so write cost scales with the batch rather than the partition."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, collect_set, lit

from voltyard.operators.joins import MAX_BROADCAST_ROWS
from voltyard.session import checkpoint
from voltyard.sources.tables import MAX_APPENDS, Table


@dataclass(frozen=True)
class Journal:
    """A table of ``entries`` that may duplicate or supersede each other, merged on read by ``settle``.

    ``settle`` must be idempotent and insensitive to the order and duplication of entries, which makes it safe to replay
    a batch after a restart. A day partition with more than ``max_appends`` appends is compacted, which bounds its file
    count and read cost.
    """

    entries: Table
    settle: Callable[[DataFrame], DataFrame]
    max_appends: int = MAX_APPENDS

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the merged rows for ``days``, or for all days by default."""
        return self.settle(self.entries.read(days)).select(*self.entries.schema)

    def append(self, df: DataFrame) -> None:
        """Append entries. Existing files are only rewritten when their partition is due for compaction."""
        days = self.entries.append(df).days
        if days_to_compact := [
            day for day in days if self.entries.writes_in(day) > self.max_appends
        ]:
            self.entries.rewrite_days(days_to_compact, self.settle)


class KeyFilter:
    """Filters daily tables to the rows that match a row of ``keys_df`` on ``day`` and ``keys``.

    Only the matching day partitions are listed, and each key's min/max range is pushed down to Parquet. Spark cannot
    push down ``timestamp_ntz`` filters, so a table that is looked up by timestamp also stores ``op_minute`` as a key.
    """

    def __init__(self, keys_df: DataFrame, day: str, keys: Sequence[str]):
        keys_df = checkpoint(keys_df.select(day, *keys).distinct())
        # Collect the bounds as strings to avoid time zone conversion.
        ranges = (array(F.min(key), F.max(key)).cast("array<string>") for key in keys)
        count, self._days, *bounds = keys_df.agg(
            F.count("*"), collect_set(day), *ranges
        ).first()
        self._bounds = dict(zip(keys, bounds))
        self._wanted = broadcast(keys_df) if count <= MAX_BROADCAST_ROWS else keys_df

    def rows_of(self, table: Table) -> DataFrame:
        df = table.read(self._days)
        for key, bounds in self._bounds.items():
            df = df.filter(
                col(key).between(
                    *(lit(bound).cast(table.schema[key]) for bound in bounds)
                )
            )
        return df.join(self._wanted, self._wanted.columns, "left_semi").select(
            *table.schema
        )


def read_rows_matching_batch(
    batch_df: DataFrame, table: Table, keys: Sequence[str]
) -> DataFrame:
    """Read the table's rows that match a row of ``batch_df`` on the day partition and ``keys``."""
    return (
        KeyFilter(batch_df, table.partition_by[0], keys).rows_of(table)
        if table.exists()
        else table.read()
    )
