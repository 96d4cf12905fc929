"""Select and deduplicate successive, overlapping pulls from a price or forecast service."""

from collections.abc import Sequence
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, desc, hour, lit, to_date

from voltyard.functions import clock
from voltyard.keys import PULL_KEY, RUN_KEY, SITE_KEY
from voltyard.operators.joins import broadcast_if_small, union_by_name
from voltyard.session import checkpoint, run_with_observed_metrics
from voltyard.sources.feeds import Landed
from voltyard.sources.footers import covers

RUN_DURATION = timedelta(minutes=1)


def deduplicate_pull_rows(landed: DataFrame) -> DataFrame:
    """Deduplicate to one row per pull and hour, which bounds the size of a pull by the service's horizon."""
    return landed.dropDuplicates([*PULL_KEY, "ts"])


def get_latest_pull(df: DataFrame, keys: Sequence[str] = SITE_KEY) -> DataFrame:
    """Return the rows of the latest pull per key. Uses an aggregate, so no single task holds a key's full history."""
    latest_df = checkpoint(df.groupBy(*keys).agg(F.max("pulled_at").alias("pulled_at")))
    return df.join(broadcast_if_small(latest_df), [*keys, "pulled_at"], "left_semi")


def select_newer_pull(published_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the rows of the later run per site, preferring ``incoming_df`` on ties. Each input has one pull per site."""
    combined_df = union_by_name(
        published_df.withColumn("_offered", lit(False)),
        incoming_df.withColumn("_offered", lit(True)),
    )
    rank = F.rank().over(
        Window.partitionBy(*SITE_KEY).orderBy(desc("run_id"), desc("_offered"))
    )
    return (
        combined_df.withColumn("_rank", rank)
        .filter("_rank = 1")
        .drop("_rank", "_offered")
    )


def convert_to_utc(archived_df: DataFrame) -> DataFrame:
    """Convert ``ts`` of archived hourly rows from local time to UTC. It becomes null if the source gave no offset."""
    return archived_df.withColumn("ts", clock.to_utc("ts", "utc_offset_seconds"))


def select_pull(landed: DataFrame, run_id: str | None = None) -> DataFrame:
    """Return one row per hour of each site's latest pull, optionally restricted to the given run."""
    if run_id is not None:
        start = clock.run_start(run_id)
        end = start + RUN_DURATION
        landed = landed.filter(
            (col("pulled_at") >= clock.timestamp_literal(start))
            & (col("pulled_at") < clock.timestamp_literal(end))
        )
    return deduplicate_pull_rows(get_latest_pull(landed))


def select_pull_with_file_pruning(
    landed: Landed, run_id: str | None = None
) -> DataFrame:
    """Like :func:`select_pull`, but read full rows only from files that may contain the selected pulls."""
    if run_id is not None:
        return select_pull(
            landed.read(covers("pulled_at", [clock.run_start(run_id)], RUN_DURATION)),
            run_id,
        )
    latest_df = (
        landed.pull_times()
        .groupBy(*SITE_KEY)
        .agg(F.max("pulled_at").alias("pulled_at"))
    )
    latest_df, (site_count, pull_dates) = run_with_observed_metrics(
        latest_df, checkpoint, count("*"), collect_set(to_date("pulled_at"))
    )
    pruned_df = landed.read(
        covers(
            "pulled_at",
            (datetime.combine(day, time()) for day in pull_dates),
            timedelta(1),
        )
    )
    return deduplicate_pull_rows(
        pruned_df.join(
            broadcast_if_small(latest_df, site_count), list(PULL_KEY), "left_semi"
        )
    )


def with_run_columns(df: DataFrame) -> DataFrame:
    """Add the minute-resolution ``run_id`` and the partition columns ``run_date`` and ``run_hour``."""
    partition_cols = {"run_date": to_date("pulled_at"), "run_hour": hour("pulled_at")}
    return df.withColumns({"run_id": clock.run_id("pulled_at"), **partition_cols})


def run_snapshots(landed: DataFrame) -> DataFrame:
    """Return one snapshot per site and run: the last pull in that minute, which fully replaces earlier ones."""
    last_pulled_at = F.max("pulled_at").over(Window.partitionBy(*RUN_KEY))
    return (
        with_run_columns(deduplicate_pull_rows(landed))
        .withColumn("_last", last_pulled_at)
        .filter("pulled_at = _last")
        .drop("_last")
    )
