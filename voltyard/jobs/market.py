"""Archive price pulls and publish their signals."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from voltyard.keys import RUN_KEY
from voltyard.operators.market import with_price_signals
from voltyard.operators.pulls import (
    select_pull,
    convert_to_utc,
    select_pull_with_file_pruning,
    get_latest_pull,
    select_newer_pull,
    run_snapshots,
    with_run_columns,
)
from voltyard.sources.feeds import PRICES
from voltyard.sources.warehouse import Warehouse


def archive_pulls(landed: DataFrame, warehouse: Warehouse) -> list[date]:
    """Archive each pull as a raw snapshot keyed by site and run ID, and return the affected days.

    A new run only appends a file. A later pull in the same minute replaces the snapshot, which rewrites that hour.
    """
    pulls = with_run_columns(landed).withColumn(
        "utc_offset_seconds", lit(0).cast("long")
    )
    return warehouse.market_archive.merge(pulls, run_snapshots, RUN_KEY)


def publish_signals(
    snapshots: DataFrame, warehouse: Warehouse, run_id: str | None = None
) -> None:
    """Overwrite the processed market table with signals from each site's latest landed pull, or from the given run."""
    _publish(select_pull(snapshots.select(*PRICES.schema), run_id), warehouse)


def refresh_signals(
    landing: str, warehouse: Warehouse, run_id: str | None = None
) -> None:
    """Like :func:`publish_signals`, but read only the landed files that may contain the selected pulls."""
    _publish(
        select_pull_with_file_pruning(PRICES.landed(warehouse.spark, landing), run_id),
        warehouse,
    )


def _publish(pulls: DataFrame, warehouse: Warehouse) -> None:
    warehouse.processed_market.overwrite(with_run_columns(with_price_signals(pulls)))


def publish_archived_signals(
    warehouse: Warehouse, days: Collection[date] | None = None
) -> None:
    """Publish each site's latest archived snapshot in ``days`` (default: all), unless a later run is already published."""
    signals = convert_to_utc(
        with_price_signals(get_latest_pull(warehouse.market_archive.read(days)))
    )
    warehouse.processed_market.overwrite(
        select_newer_pull(warehouse.processed_market.read(), signals)
    )
