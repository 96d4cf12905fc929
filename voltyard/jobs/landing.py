"""Landing folder maintenance: audit all files and index the days and pulls they contain.

Both indexes also cache Parquet footers, so later jobs can validate and prune files without opening them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    collect_list,
    count,
    count_if,
    isnull,
    lit,
    struct,
)

from voltyard.functions.clock import from_epoch_micros
from voltyard.keys import SITE_KEY
from voltyard.operators.joins import union_by_name
from voltyard.operators.readings import operating_date
from voltyard.session import checkpoint, run_with_observed_metrics, run_concurrently
from voltyard.sources.feeds import FEEDS, FORECASTS, PRICES, TELEMETRY, Feed, Landed
from voltyard.sources.folders import Folder
from voltyard.sources.footers import (
    FILE_STATE,
    file_uri,
    read_footers,
    missing_columns_error,
    type_mismatch_error,
)
from voltyard.sources.schema import InvalidInputError


def audit_files(spark: SparkSession, landing: str) -> DataFrame:
    """List every landed file with its row count, ``ts`` range and schema validation error (``fault``), if any.

    Jobs fail on the first invalid file in their feeds. The audit reports all of them at once and, like that
    validation, reads only footers.
    """
    ts_stats = F.filter("footer.spans", lambda stats: stats["column"] == "ts")

    def audit_feed(feed: Feed) -> DataFrame:
        return read_footers(spark, [feed.path(landing)]).select(
            lit(feed.name).alias("feed"),
            "path",
            "footer.rows",
            from_epoch_micros(array_min(ts_stats["low"])).alias("first_ts"),
            from_epoch_micros(array_max(ts_stats["high"])).alias("last_ts"),
            coalesce(
                missing_columns_error(feed.schema), type_mismatch_error(feed.schema)
            ).alias("fault"),
        )

    if not (
        landed_feeds := [
            feed for feed in FEEDS if Folder(spark, feed.path(landing)).exists()
        ]
    ):
        raise InvalidInputError(f"no feed has landed in {landing}")
    return union_by_name(
        *run_concurrently(spark, *(partial(audit_feed, feed) for feed in landed_feeds))
    )


def index_telemetry_days(spark: SparkSession, landing: str) -> list[int]:
    """Index the days in each new or changed telemetry file, and return the number of such files per feed.

    Footers only provide min/max timestamps. A single row from a reset clock, or one that arrives weeks late, widens
    that range to days for which the file has no data. The index lets a daily load prune those files too, and skip
    row groups outside the day's reading ID range in the remaining files. Building it scans each file's ID column and
    two timestamp columns once. A stale index is safe: unindexed files fall back to footer statistics.
    """

    def index_feed(feed: Feed) -> int:
        if not Folder(spark, feed.path(landing)).exists():
            return 0
        index_table = feed.day_index(spark, landing)
        listed_files = feed.files(spark, landing).join(
            index_table.read(), list(FILE_STATE), "left"
        )
        files, (new_file_count,) = run_with_observed_metrics(
            listed_files, checkpoint, count_if(isnull("day_ids"))
        )
        if new_file_count:
            indexed_files = files.filter("day_ids IS NOT NULL")
            new_files = files.filter("day_ids IS NULL").drop("day_ids")
            landed = feed.landed(spark, landing)
            _cache_footers(landed, files)
            landed_df = landed.files.read(among=new_files)
            id_range = struct(
                "day",
                F.min("reading_id").alias("first_id"),
                F.max("reading_id").alias("last_id"),
            )
            dated_df = landed_df.select(
                file_uri(), operating_date(feed).alias("day"), "reading_id"
            )
            daily_id_ranges = dated_df.groupBy("uri", "day").agg(id_range.alias("ids"))
            new_entries = (
                new_files.join(daily_id_ranges, "uri", "left")
                .groupBy(*FILE_STATE)
                .agg(collect_list("ids").alias("day_ids"))
            )
            index_table.overwrite(union_by_name(indexed_files, new_entries))
        return new_file_count

    return run_concurrently(spark, *(partial(index_feed, feed) for feed in TELEMETRY))


def index_latest_pulls(spark: SparkSession, landing: str) -> list[int]:
    """Index each site's latest price and forecast pull, and return the number of new or changed files per feed.

    Footers cannot show whether an old file contains the latest pull of a site that stopped reporting, so a refresh
    must scan the site and timestamp columns of the full history. With the index, it scans them only in files that
    landed after indexing.
    """

    def index_feed(feed: Feed) -> int:
        if not Folder(spark, feed.path(landing)).exists():
            return 0
        listed_files = feed.files(spark, landing)
        landed = feed.landed(spark, landing)
        indexed_pulls = landed.indexed_pulls()
        new_files, (new_file_count,) = run_with_observed_metrics(
            listed_files.join(indexed_pulls, list(FILE_STATE), "left_anti"),
            checkpoint,
            count("*"),
        )
        if new_file_count:
            _cache_footers(landed, listed_files)
            new_pulls = (
                landed.files.read(among=new_files)
                .groupBy(file_uri(), *SITE_KEY)
                .agg(F.max("pulled_at").alias("pulled_at"))
            )
            pulls = union_by_name(
                indexed_pulls, new_pulls.join(new_files, "uri")
            ).dropna(subset="pulled_at")
            latest_pulls = pulls.groupBy(*SITE_KEY).agg(
                F.max(struct("pulled_at", *FILE_STATE)).alias("pull")
            )
            files = (
                union_by_name(indexed_pulls, new_files).select(*FILE_STATE).distinct()
            )
            entries = files.join(
                latest_pulls.select(*SITE_KEY, "pull.*"), list(FILE_STATE), "left"
            )
            feed.pull_index(spark, landing).overwrite(entries)
        return new_file_count

    return run_concurrently(
        spark, *(partial(index_feed, feed) for feed in (PRICES, FORECASTS))
    )


def _cache_footers(landed: Landed, listed_files: DataFrame) -> None:
    """Write the footer cache. Files are listed before they are opened, so any modified in between will be reread."""
    footers = landed.files.footers.select("path", "footer")
    landed.feed.footer_index(landed.spark, landed.landing).overwrite(
        listed_files.join(footers, "path")
    )
