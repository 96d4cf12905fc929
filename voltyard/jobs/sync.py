"""Hourly refresh that archives, enriches and publishes prices and forecasts in two independent branches."""

import logging
import time
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_from_entries,
    max_by,
    struct,
    when,
)

from voltyard.functions.clock import run_id
from voltyard.jobs import market, weather
from voltyard.keys import PULL_KEY, RUN_KEY, SITE_KEY
from voltyard.operators.joins import union_by_name
from voltyard.session import Result, checkpoint, run_concurrently
from voltyard.sources.feeds import PAYLOADS, PRICES, Feed
from voltyard.sources.footers import literal_path
from voltyard.sources.schema import InvalidInputError
from voltyard.sources.tables import Table
from voltyard.sources.versions import VersionedTable
from voltyard.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BRANCHES = ("market", "weather")


def run_with_retries(
    name: str, step: Callable[[], Result], retries: int, delay_seconds: float
) -> Result:
    """Run a step, retrying up to ``retries`` times. Invalid input is not a transient error, so it fails immediately."""
    for retries_left in reversed(range(retries + 1)):
        try:
            return step()
        except Exception as error:
            if isinstance(error, InvalidInputError) or not retries_left:
                log.error("%s failed for good: %s", name, error)
                raise
            log.warning(
                "%s failed and will be tried again in %s seconds: %s",
                name,
                delay_seconds,
                error,
            )
            time.sleep(delay_seconds)


def sync(
    landing: str, warehouse: Warehouse, retries: int = 2, delay_seconds: float = 5.0
) -> None:
    """Run both branches on the files that have landed or changed since the last run.

    Their pulls are archived, and only the affected days are scanned for pulls newer than the published ones. Files
    are marked as processed last, so those of an interrupted run are reprocessed. If one branch fails, the other
    still runs to completion before the error is raised.
    """
    spark = warehouse.spark

    def run_branch(
        feed: Feed,
        archive_fn: Callable[..., list[date]],
        publish_fn: Callable[..., None],
        table: VersionedTable,
    ) -> None:
        def run_step(action: str, step: Callable[[], Result]) -> Result:
            return run_with_retries(
                f"{action} {feed.name}", step, retries, delay_seconds
            )

        manifest = warehouse.taken_files(feed)
        new_files = run_step(
            "listing",
            lambda: checkpoint(
                feed.files(spark, landing).drop("uri").subtract(manifest.read())
            ),
        )
        # Safe to collect: Spark already holds the paths of all input files on the driver.
        paths = [literal_path(row.path) for row in new_files.select("path").collect()]
        read_new_files = partial(feed.read_files, spark, paths, landing)
        days = (
            run_step("archiving", lambda: archive_fn(read_new_files(), warehouse))
            if paths
            else []
        )
        if days or not table.exists():
            run_step(
                "publishing",
                partial(publish_fn, warehouse, days if table.exists() else None),
            )
        if paths:
            run_step(
                "recording",
                partial(manifest.merge, new_files, lambda df: df.distinct()),
            )

    run_concurrently(
        spark,
        partial(
            run_branch,
            PRICES,
            market.archive_pulls,
            market.publish_archived_signals,
            warehouse.processed_market,
        ),
        partial(
            run_branch,
            PAYLOADS,
            weather.extract_forecasts,
            weather.publish_archived_estimates,
            warehouse.processed_weather,
        ),
    )


def _build_branch_records(
    branch: str, pulls: DataFrame, archive: Table, processed_table: VersionedTable
) -> DataFrame:
    """Return one row for each pull, archived run and published hour of a branch."""
    archived_runs = (
        archive.read()
        .select(*RUN_KEY)
        .distinct()
        .withColumnRenamed("run_id", "archived_run")
    )
    published_df = processed_table.read().select(
        *SITE_KEY, col("run_id").alias("published_run")
    )
    return union_by_name(pulls, archived_runs, published_df).withColumn(
        "branch", lit(branch)
    )


def build_sync_report(landing: str, warehouse: Warehouse) -> DataFrame:
    """Report the status of both branches for each site, based on the tables written by :func:`sync`.

    A branch is ``fresh`` if its latest pull is published, ``stale`` if an earlier one is, and ``missing`` otherwise.
    """
    spark = warehouse.spark
    price_pulls = (
        PRICES.read_if_landed(spark, landing)
        .select(*PULL_KEY)
        .distinct()
        .withColumn("valid", lit(True))
    )
    forecast_pulls = (
        PAYLOADS.read_if_landed(spark, landing)
        .select(*PULL_KEY, "payload_id")
        .distinct()
        .join(
            warehouse.rejected_payloads.read().select("payload_id", "verdict"),
            "payload_id",
            "left",
        )
        .select(*PULL_KEY, "payload_id", col("verdict").isNull().alias("valid"))
    )
    branch_records = union_by_name(
        _build_branch_records(
            "market", price_pulls, warehouse.market_archive, warehouse.processed_market
        ),
        _build_branch_records(
            "weather",
            forecast_pulls,
            warehouse.weather_archive,
            warehouse.processed_weather,
        ),
    )

    published_run_id = F.max("published_run")
    is_latest_valid = max_by("valid", struct("pulled_at", "payload_id"))
    is_latest_published = is_latest_valid & (
        run_id(F.max("pulled_at")) == published_run_id
    )
    state = struct(
        count("valid").alias("pulls"),
        count_if(~col("valid")).alias("rejected"),
        count("archived_run").alias("runs_archived"),
        published_run_id.alias("published_run_id"),
        count("published_run").alias("published_rows"),
        when(is_latest_published, "fresh")
        .when(published_run_id.isNotNull(), "stale")
        .alias("status"),
    )
    return (
        branch_records.groupBy(*SITE_KEY, "branch")
        .agg(state.alias("state"))
        .groupBy(*SITE_KEY)
        .agg(map_from_entries(collect_list(struct("branch", "state"))).alias("states"))
        .withColumn("branch", explode(lit(list(BRANCHES))))
        .withColumn("state", col("states")[col("branch")])
        .select(*SITE_KEY, "branch", "state.*")
        .fillna(
            {
                "pulls": 0,
                "rejected": 0,
                "runs_archived": 0,
                "published_rows": 0,
                "status": "missing",
            }
        )
    )
