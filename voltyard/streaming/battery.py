"""Streaming queries for battery data: rack temperature spreads, module status and thermal alerts."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, struct, to_date
from pyspark.sql.streaming import StreamingQuery

from voltyard.functions.clock import with_day_and_minute, with_tick
from voltyard.keys import MODULE_KEY, RACK_TICK_KEY, SITE_TS_KEY, STORED_TS_KEY
from voltyard.operators.anomalies import (
    Z_SCORE_COLUMN,
    THRESHOLD_SIGMA,
    filter_valid_scans,
    thermal_anomalies,
)
from voltyard.operators.joins import union_by_name
from voltyard.operators.readings import filter_complete_module_ids
from voltyard.operators.thermal import TEMPERATURE
from voltyard.session import checkpoint
from voltyard.sources.feeds import BATTERY, BATTERY_MEASURES, SCANS
from voltyard.sources.journals import read_rows_matching_batch
from voltyard.sources.warehouse import Warehouse
from voltyard.streaming.runner import StreamRunner, with_batch_id


def rack_spreads(runner: StreamRunner) -> StreamingQuery:
    """Maintain the temperature spread per rack and tick. Superseded readings count too, so a spread never narrows."""
    temperature = col(TEMPERATURE)
    valid_df = runner.read(BATTERY).filter(
        col("rack_id").isNotNull() & temperature.isNotNull()
    )
    min_max_df = with_tick(valid_df).select(
        *RACK_TICK_KEY,
        to_date("tick").alias("op_date"),
        temperature.alias("max_temp_c"),
        temperature.alias("min_temp_c")
    )
    table = runner.warehouse.live_spreads
    return runner.start(
        min_max_df,
        "rack_spreads",
        lambda batch_df: table.append(table.settle(batch_df)),
    )


def _latest_per_module(rows: DataFrame) -> DataFrame:
    latest_reading = F.max(struct("tick", "reading_id", "ts", *BATTERY_MEASURES))
    return (
        rows.groupBy(*MODULE_KEY)
        .agg(latest_reading.alias("newest"))
        .select(*MODULE_KEY, "newest.*")
    )


def module_status(runner: StreamRunner) -> StreamingQuery:
    """Maintain the latest reading for each module. A late-arriving reading for an older tick never replaces it."""
    table = runner.warehouse.live_modules
    readings_df = with_tick(filter_complete_module_ids(runner.read(BATTERY))).select(
        *table.schema
    )
    return runner.start(
        readings_df,
        "module_status",
        lambda batch_df: table.merge(batch_df, _latest_per_module),
    )


def thermal_alerts(
    runner: StreamRunner, threshold_sigma: float = THRESHOLD_SIGMA
) -> StreamingQuery:
    """Maintain the active thermal alerts, retracting any that late-arriving readings invalidate.

    Duplicate scan rows count, so a replayed batch cannot be distinguished from new data by its content. Each batch is
    therefore partitioned by its batch ID, so that a replay overwrites it. Only the affected timestamps are rescored.
    """
    scans_table = runner.warehouse.live_scans
    alerts_table = runner.warehouse.live_alerts

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scans_table.replace_days(with_batch_id(batch_df, batch_id))
        scored_df = thermal_anomalies(
            read_rows_matching_batch(batch_df, scans_table, STORED_TS_KEY),
            threshold_sigma=threshold_sigma,
        )
        grouped_anomalies = scored_df.filter("is_thermal_anomaly").groupBy(
            *SCANS.schema, Z_SCORE_COLUMN, "op_date"
        )
        # A tombstone (null copies) supersedes a timestamp's earlier alerts even if it has no anomalies now.
        tombstones_df = (
            read_rows_matching_batch(batch_df, alerts_table.entries, SITE_TS_KEY)
            .select(*SITE_TS_KEY, "op_date")
            .distinct()
        )
        entries_df = union_by_name(
            grouped_anomalies.agg(count("*").alias("copies")), tombstones_df
        )
        alerts_table.append(checkpoint(with_batch_id(entries_df, batch_id)))

    scans_df = with_day_and_minute(filter_valid_scans(runner.read(SCANS)))
    return runner.start_numbered(scans_df, "thermal_alerts", process_batch)


def read_active_alerts(
    warehouse: Warehouse, days: Collection[date] | None = None
) -> DataFrame:
    """Return the scan rows currently flagged by :func:`thermal_alerts`, including duplicates, with their z-scores."""
    # Deduplicate without the score, since a replayed batch may differ by floating-point rounding.
    alerts_df = (
        warehouse.live_alerts.read(days)
        .filter("copies > 0")
        .dropDuplicates(list(SCANS.schema))
    )
    return alerts_df.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        *SCANS.schema, Z_SCORE_COLUMN
    )
