"""Load landed telemetry into date-partitioned readings tables."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from voltyard.jobs.site_days import import_log
from voltyard.keys import SITE_DAY_KEY
from voltyard.operators.dealing import repartition_by_day
from voltyard.operators.joins import union_by_name
from voltyard.operators.readings import (
    deduplicate_feed_readings,
    deduplicate_dated_rows,
    is_on_operating_date,
    file_may_contain_day,
    operating_date,
    get_rejected_rows,
    get_required_columns,
    get_sample_keys,
    settle_deliveries,
    upsert_readings,
)
from voltyard.session import checkpoint, run_concurrently
from voltyard.sources.deliveries import CompactionStats
from voltyard.sources.feeds import TELEMETRY, Feed, Landed
from voltyard.sources.footers import may_have_nulls
from voltyard.sources.tables import Table, WriteResult, collect_distinct_dates
from voltyard.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The result of a load: the table ``path`` and the number of ``rows`` in the overwritten partitions.

    ``tallies`` holds the ``landed``, ``rejected`` and ``stored`` row counts per site and day, read back after writing.
    """

    feed: Feed
    path: str
    rows: int
    tallies: DataFrame


def load_feed(
    landed_df: DataFrame,
    feed: Feed,
    warehouse: Warehouse,
    target_date: date | None = None,
) -> LoadResult:
    """Load readings, overwriting the partition of every day in ``landed_df``, or only that of ``target_date``.

    Invalid rows are quarantined with a rejection reason. Other partitions are left untouched, as is a target date
    with no landed data. Readings imported from site-provided files are treated as landed.
    """
    return _load(landed_df, landed_df, feed, warehouse, target_date)


def load_days(
    landed_df: DataFrame,
    reject_candidates_df: DataFrame,
    feed: Feed,
    warehouse: Warehouse,
    days: Collection[date],
) -> LoadResult:
    """Like :func:`load_feed`, but only for the given days, each of which is overwritten even if it has no rows left.

    ``reject_candidates_df`` must be a subset of ``landed_df`` that includes all its invalid rows.
    """
    date_filter = operating_date(feed).isin(list(days))
    return _load(
        landed_df.filter(date_filter),
        reject_candidates_df.filter(date_filter),
        feed,
        warehouse,
        None,
        days,
    )


def ingest(
    landing: str, warehouse: Warehouse, target_date: date | None = None
) -> list[LoadResult]:
    """Load all three feeds as :func:`load_feed` does. Nothing is written if any file is missing columns.

    Only files that may contain the target date are read, and only those with nulls are scanned for rejects.
    """
    spark = warehouse.spark
    days = target_date and [target_date]

    def ingest_feed(feed: Feed, landed: Landed) -> LoadResult:
        file_filter = (
            file_may_contain_day(feed, target_date) if target_date else lit(True)
        )
        reject_candidates_df = landed.read(
            file_filter & may_have_nulls(*get_required_columns(feed)), days
        )
        return _load(
            landed.read(file_filter, days),
            reject_candidates_df,
            feed,
            warehouse,
            target_date,
            landed.site_file_days(days),
        )

    validated_inputs = run_concurrently(
        spark, *(partial(feed.landed, spark, landing) for feed in TELEMETRY)
    )
    return run_concurrently(
        spark,
        *(
            partial(ingest_feed, feed, landed)
            for feed, landed in zip(TELEMETRY, validated_inputs)
        ),
    )


def build_ingest_report(load_results: Sequence[LoadResult]) -> DataFrame:
    """Reconcile landed row counts per feed, site and day as rejected, dropped (duplicate or superseded) or stored."""
    return union_by_name(
        *(
            result.tallies.withColumn("feed", lit(result.feed.name))
            for result in load_results
        )
    ).selectExpr(
        "feed",
        *SITE_DAY_KEY,
        "landed AS rows_landed",
        "rejected AS rows_rejected",
        "landed - rejected - stored AS rows_dropped",
        "stored AS rows_stored",
    )


def merge_readings(landed_df: DataFrame, feed: Feed, warehouse: Warehouse) -> None:
    """Upsert late-arriving and corrected rows into the stored readings, rewriting only the affected partitions."""
    upsert = partial(upsert_readings, feed=feed)
    warehouse.readings(feed).merge_rows(
        deduplicate_feed_readings(feed, landed_df), upsert, get_sample_keys(feed)
    )


def compact_deliveries(
    feed: Feed, warehouse: Warehouse, first_open_day: date
) -> list[CompactionStats]:
    """Compact the streamed days before ``first_open_day`` into fewer files, dropping duplicate and superseded rows.

    Safe to run while the stream is active. A day is only recompacted after it receives late-arriving rows.
    """
    compaction_stats = warehouse.deliveries(feed).compact(
        first_open_day, partial(settle_deliveries, feed=feed)
    )
    for day_stats in compaction_stats:
        log.info(
            "compacted %s of %s from %d files and %d rows to %d and %d",
            feed.name,
            *day_stats,
        )
    return compaction_stats


def _load(
    landed_df: DataFrame,
    reject_candidates_df: DataFrame,
    feed: Feed,
    warehouse: Warehouse,
    target_date: date | None,
    known_days: Collection[date] = (),
) -> LoadResult:
    """Write valid readings and quarantine invalid rows, overwriting ``known_days`` even if they have no rows.

    ``reject_candidates_df`` must include all invalid rows of ``landed_df``.
    """
    spark = warehouse.spark
    table = warehouse.readings(feed)
    quarantine = warehouse.rejected_readings(feed)

    def filter_and_add_op_date(df: DataFrame) -> DataFrame:
        filtered_df = (
            df.filter(is_on_operating_date(feed, target_date)) if target_date else df
        )
        return filtered_df.withColumn("op_date", operating_date(feed))

    stored, rejected = run_concurrently(
        spark,
        partial(
            _store_readings, filter_and_add_op_date(landed_df), feed, table, known_days
        ),
        partial(
            quarantine.replace_days,
            get_rejected_rows(filter_and_add_op_date(reject_candidates_df), feed),
        ),
    )
    affected_days = {*stored.days, *rejected.days, *known_days}
    table.clear_days(affected_days - set(stored.days))
    quarantine.clear_days(affected_days - set(rejected.days))
    log.info(
        "stored %d %s readings of %d day(s) in %s",
        stored.rows,
        feed.name,
        len(affected_days),
        table.path,
    )

    counts_df = union_by_name(
        table.read_folders(stored.folders).selectExpr(
            *SITE_DAY_KEY, "deliveries landed", "0 rejected", "1 stored"
        ),
        quarantine.read_folders(rejected.folders).selectExpr(
            *SITE_DAY_KEY, "1L landed", "1 rejected", "0 stored"
        ),
    )
    daily_counts_df = counts_df.groupBy(*SITE_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in ("landed", "rejected", "stored"))
    )
    return LoadResult(feed, table.path, stored.rows, checkpoint(daily_counts_df))


def _store_readings(
    filed: DataFrame, feed: Feed, table: Table, known_days: Collection[date]
) -> WriteResult:
    if not import_log(table).exists():
        readings = deduplicate_dated_rows(repartition_by_day(filed), feed)
        return table.replace_days(
            readings.withColumn("merge_action", lit("kept")), dealt=True
        )

    def merge_with_imported(stored_df: DataFrame) -> DataFrame:
        imported_df = stored_df.filter("merge_action = 'imported'").select(
            *filed.columns, lit(True).alias("is_imported")
        )
        merge_action = when(col("is_imported"), "imported").otherwise("kept")
        return deduplicate_dated_rows(
            repartition_by_day(union_by_name(filed, imported_df)), feed
        ).withColumn("merge_action", merge_action)

    return table.rewrite_days(
        {*collect_distinct_dates(filed), *known_days}, merge_with_imported, dealt=True
    )
