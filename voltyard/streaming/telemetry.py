"""Streaming queries for site-level feeds: deliveries, daily energy, power versus irradiance, and heartbeats."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lead, to_date
from pyspark.sql.streaming import StreamingQuery

from voltyard.functions.clock import (
    minute_interval,
    seconds_between,
    with_day_and_minute,
)
from voltyard.keys import SITE_KEY, SITE_TS_KEY, STORED_TS_KEY
from voltyard.operators import settling
from voltyard.operators.dealing import repartition_by_key_range
from voltyard.operators.energy import (
    compute_energy_from_deliveries,
    collect_power_deliveries,
)
from voltyard.operators.joins import union_by_name
from voltyard.operators.readings import operating_date
from voltyard.operators.settling import JOIN_SIDE_COLUMNS, SILENCE_TIMEOUT_MINUTES
from voltyard.session import checkpoint
from voltyard.sources.feeds import ENVIRONMENT, INVERTER, Feed
from voltyard.sources.journals import read_rows_matching_batch
from voltyard.streaming.runner import StreamRunner, with_batch_id


def deliveries(runner: StreamRunner, feed: Feed) -> StreamingQuery:
    """Append every incoming row of a feed to its date-partitioned table, ingesting each file exactly once."""
    deliveries_df = runner.read(feed).withColumn("op_date", operating_date(feed))
    return runner.start_numbered(
        deliveries_df,
        f"{feed.name}_deliveries",
        runner.warehouse.deliveries(feed).append_batch,
    )


def build_delivery_report(deliveries_df: DataFrame) -> DataFrame:
    """Return the row count, distinct reading count and last arrival time per site and day of a delivery table."""
    return deliveries_df.groupBy(*SITE_KEY, "op_date").agg(
        count("*").alias("rows_stored"),
        count_distinct("reading_id").alias("readings"),
        F.max("received_at").alias("last_received_at"),
    )


def count_stored_copies(deliveries_df: DataFrame, first_open_day: date) -> DataFrame:
    """Count the stored ``copies`` of each reading in a delivery table, and flag whether its day is ``closed``."""
    is_closed = (col("op_date") < first_open_day).alias("closed")
    grouped_readings = repartition_by_key_range(
        deliveries_df, ["op_date", "reading_id"]
    ).groupBy("reading_id", *SITE_TS_KEY, "op_date")
    return grouped_readings.agg(is_closed, count("*").alias("copies"))


def daily_energy(runner: StreamRunner) -> StreamingQuery:
    """Maintain daily energy metrics for each site.

    A correction must replace the reading it supersedes, however late it arrives, so each site-day's power readings
    stay in Spark's state store with no watermark. Each batch recomputes only the affected days and reads no table.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark does not rebalance the output of a stateful query. Each date has only one row per site.
        runner.warehouse.live_energy.append(
            with_batch_id(
                compute_energy_from_deliveries(batch_df), batch_id
            ).repartition("op_date")
        )

    return runner.start_numbered(
        collect_power_deliveries(runner.read(INVERTER)), "daily_energy", process_batch
    )


def power_irradiance(runner: StreamRunner) -> StreamingQuery:
    """Join inverter and environment readings on site and timestamp. Unmatched rows stay in a table indefinitely."""
    state_table = runner.warehouse.live_halves
    pairs_table = runner.warehouse.live_pairs

    def read_join_side(feed: Feed) -> DataFrame:
        id_column = f"{feed.name}_reading_id"
        return runner.read(feed).select(
            *SITE_TS_KEY,
            col("reading_id").alias(id_column),
            *JOIN_SIDE_COLUMNS[id_column],
        )

    def process_batch(batch_df: DataFrame) -> None:
        new_df = checkpoint(state_table.settle(batch_df))
        merged_df = state_table.settle(
            union_by_name(
                new_df,
                read_rows_matching_batch(new_df, state_table.entries, STORED_TS_KEY),
            )
        )
        pairs_table.append(checkpoint(merged_df.dropna(subset=list(JOIN_SIDE_COLUMNS))))
        state_table.append(new_df)

    return runner.start(
        with_day_and_minute(
            union_by_name(read_join_side(INVERTER), read_join_side(ENVIRONMENT))
        ),
        "power_irradiance",
        process_batch,
    )


def heartbeats(runner: StreamRunner) -> StreamingQuery:
    """Record the arrival times of each site's inverter rows as heartbeats.

    Each time window is as long as the gap timeout, so no reportable gap fits inside one. :func:`detect_heartbeat_gaps`
    therefore needs only the first and last arrival per window, however often a site sends data.
    """
    heartbeats_df = runner.read(INVERTER).select(
        *SITE_KEY,
        col("received_at").alias("first_heard_at"),
        col("received_at").alias("last_heard_at"),
        to_date("received_at").alias("heard_date"),
    )
    table = runner.warehouse.live_heartbeats
    return runner.start(
        heartbeats_df,
        "heartbeats",
        lambda batch_df: table.append(table.settle(batch_df)),
    )


def detect_heartbeat_gaps(heartbeats_df: DataFrame) -> DataFrame:
    """Return each site's heartbeat gaps that exceed the timeout.

    Ongoing gaps are measured up to the latest arrival across all sites, not the wall clock.
    """
    latest_arrival = heartbeats_df.agg(F.max("last_heard_at")).scalar()
    last_seen = col("last_heard_at")
    next_seen = col("heard_again_at")
    gap_end = col("until")
    daily_df = heartbeats_df.groupBy(*SITE_KEY, "heard_date").agg(
        *settling.first_and_last_seen_aggs()
    )

    def with_next_arrival(intervals_df: DataFrame, *keys: str) -> DataFrame:
        next_arrival = lead("first_heard_at").over(
            Window.partitionBy(*keys).orderBy("first_heard_at")
        )
        return intervals_df.withColumn("heard_again_at", next_arrival)

    intraday_df = with_next_arrival(heartbeats_df, *SITE_KEY, "heard_date").filter(
        next_seen.isNotNull()
    )
    return (
        intraday_df.unionByName(with_next_arrival(daily_df, *SITE_KEY))
        .withColumn("until", coalesce(next_seen, latest_arrival))
        .filter(gap_end > last_seen + minute_interval(SILENCE_TIMEOUT_MINUTES))
        .select(
            *SITE_KEY,
            last_seen,
            next_seen,
            seconds_between(last_seen, gap_end).alias("silent_seconds"),
            next_seen.isNull().alias("ongoing"),
        )
    )
