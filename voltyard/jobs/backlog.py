"""Incrementally load readings from a landing folder, processing only what has changed.

A manifest in the warehouse tracks every ingested file with its footer and the days it contains. Changes are detected
by comparing a listing of the landing folder with the manifest, so the folder may be read-only. How a day is loaded
depends on its files:

- A *new* file can only add or supersede readings. It is upserted into the stored days, so a late-arriving row or a
  clock reset never causes earlier files to be reread.
- A *rewritten* file may have dropped rows, which can restore the rows they had superseded. Its days are therefore
  fully reloaded, reading only the files that contain them. The same applies to days that are not stored yet and
  days with a new version of a site-provided file.
- A *deleted* file is treated as cleaned up, and its readings are retained. Its days can no longer be fully reloaded,
  so they only receive upserts from then on.
"""

import logging
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
)

from voltyard.jobs.reports import publish_daily_reports
from voltyard.jobs.site_days import import_log
from voltyard.jobs.telemetry import load_days, merge_readings
from voltyard.operators.joins import union_by_name
from voltyard.operators.readings import (
    operating_date,
    get_rejected_rows,
    get_required_columns,
)
from voltyard.session import checkpoint, run_with_observed_metrics, run_concurrently
from voltyard.sources.feeds import TELEMETRY, Feed
from voltyard.sources.footers import FILE_STATE, file_uri, may_have_nulls
from voltyard.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IncrementalLoadResult:
    """A feed's count of new or rewritten ``files``, and the days that were fully ``loaded`` or ``merged`` into."""

    feed: Feed
    files: int
    loaded: list[date]
    merged: list[date]


def catch_up(
    landing: str, warehouse: Warehouse, with_reports: bool = False
) -> list[IncrementalLoadResult]:
    """Incrementally update the readings and quarantine tables of all three feeds, and optionally the daily reports.

    Nothing is written if any new file is missing columns, and only the affected days are modified. The manifest is
    committed last, so the files of an interrupted run are reprocessed, which is idempotent.
    """
    spark = warehouse.spark
    backlogs = run_concurrently(
        spark, *(partial(_Backlog, feed, landing, warehouse) for feed in TELEMETRY)
    )
    results = run_concurrently(spark, *(backlog.store for backlog in backlogs))
    if with_reports and (
        days := {day for result in results for day in result.loaded + result.merged}
    ):
        publish_daily_reports(warehouse, days)
    run_concurrently(spark, *(backlog.record for backlog in backlogs))
    return results


class _Backlog:
    """A feed's file changes since the manifest was last written. New and rewritten files are validated on creation."""

    def __init__(self, feed: Feed, landing: str, warehouse: Warehouse):
        self._feed, self._warehouse = feed, warehouse
        manifest_df = warehouse.ingested_files(feed).read()
        self._landed = feed.landed(warehouse.spark, landing, known=manifest_df)
        current_files = self._landed.files.footers
        changed_files, (self._count,) = run_with_observed_metrics(
            current_files.join(manifest_df, list(FILE_STATE), "left_anti"),
            checkpoint,
            count("*"),
        )
        self._fresh = (
            self._with_days(changed_files) if self._count else manifest_df.limit(0)
        )
        self._files = union_by_name(
            manifest_df.join(current_files, list(FILE_STATE), "left_semi"), self._fresh
        )

        self._site_files = import_log(feed.site_days(warehouse.spark, landing)).read()
        last_version = coalesce(
            manifest_df.agg(F.max("site_file_version")).scalar(), lit(0)
        )
        self._days = _collect_days_by_name(
            fresh=self._fresh,
            rewritten=manifest_df.join(self._fresh, "path", "left_semi"),
            cleared=manifest_df.join(current_files, "path", "left_anti"),
            from_sites=self._site_files.filter(
                col("first_id") > last_version
            ).withColumn("days", array("op_date")),
        )

    def store(self) -> IncrementalLoadResult:
        feed = self._feed
        warehouse = self._warehouse
        days = self._days
        revised_days = days["rewritten"] | days["from_sites"]
        days_to_load = (
            revised_days | days["fresh"].difference(warehouse.readings(feed).days())
        ) - days["cleared"]
        days_to_merge = (days["fresh"] | days["from_sites"]) - days_to_load
        for day in sorted(revised_days - days_to_load):
            log.warning(
                "no %s reading of %s is withdrawn, as some of that day's files are gone",
                feed.name,
                day,
            )
        if days_to_load:
            load_days(
                *self._rows_and_suspects(self._files, days_to_load),
                feed,
                warehouse,
                days_to_load,
            )
        if days_to_merge:
            date_filter = operating_date(feed).isin(sorted(days_to_merge))
            landed_df, reject_candidates_df = (
                df.filter(date_filter)
                for df in self._rows_and_suspects(self._fresh, days_to_merge)
            )
            merge_readings(landed_df, feed, warehouse)
            rejected_df = get_rejected_rows(
                reject_candidates_df.withColumn("op_date", operating_date(feed)), feed
            )
            warehouse.rejected_readings(feed).replace_groups(
                rejected_df, rejected_df.select("op_date", "reading_id")
            )
        return IncrementalLoadResult(
            feed, self._count, sorted(days_to_load), sorted(days_to_merge)
        )

    def record(self) -> None:
        if self._count or self._days["from_sites"]:
            metadata_df = self._site_files.agg(
                F.max("first_id").alias("site_file_version")
            )
            metadata_df = metadata_df.withColumn(
                "days", lit(sorted(self._days["cleared"])).cast("array<date>")
            )
            self._warehouse.ingested_files(self._feed).overwrite(
                union_by_name(self._files, metadata_df)
            )

    def _with_days(self, files: DataFrame) -> DataFrame:
        """Add a ``days`` column listing each file's operating dates, or null if it is empty. Scans two columns."""
        landed_df = self._landed.files.read(among=files)
        file_days = landed_df.select(
            file_uri(), operating_date(self._feed).alias("day")
        ).distinct()
        return checkpoint(
            files.join(
                file_days.groupBy("uri").agg(collect_list("day").alias("days")),
                "uri",
                "left",
            )
        )

    def _rows_and_suspects(
        self, files: DataFrame, days: Collection[date]
    ) -> list[DataFrame]:
        """Return the rows of the ``files`` that overlap ``days``, and the subset from files that may have rejects."""
        matching_files = checkpoint(
            files.filter(arrays_overlap("days", lit(sorted(days))))
        )
        nullable_files = matching_files.filter(
            may_have_nulls(*get_required_columns(self._feed))
        )
        return [
            self._landed.read_among(selected_files, days)
            for selected_files in (matching_files, nullable_files)
        ]


def _collect_days_by_name(**files_by_name: DataFrame) -> dict[str, set[date]]:
    """Collect each DataFrame's distinct ``days`` in a single job. Dates have low cardinality, so the result is small."""
    labelled_df = union_by_name(
        *(
            df.select(lit(name).alias("name"), explode("days"))
            for name, df in files_by_name.items()
        )
    )
    days_by_name = defaultdict(set)
    for name, day in labelled_df.distinct().collect():
        days_by_name[name].add(day)
    return days_by_name
