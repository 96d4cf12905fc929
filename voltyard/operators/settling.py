"""Merge rules that reduce the entries of each live table to its current rows.

Every rule is idempotent and unaffected by input order or duplicate entries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from voltyard.functions.clock import floor_timestamp
from voltyard.keys import RACK_TICK_KEY, RUN_KEY, SITE_KEY, STORED_TS_KEY
from voltyard.operators.energy import POWER
from voltyard.operators.environment import IRRADIANCE
from voltyard.operators.joins import summary_to_join
from voltyard.operators.market import with_price_signals
from voltyard.operators.pulls import run_snapshots
from voltyard.operators.thermal import risk_band
from voltyard.sources.feeds import PRICES

SILENCE_TIMEOUT_MINUTES = 30

# Maps the reading ID column of each join side to that side's value columns.
JOIN_SIDE_COLUMNS = {
    "inverter_reading_id": (POWER,),
    "environment_reading_id": (IRRADIANCE, "grid_condition_ok"),
}


def newest_halves(rows: DataFrame) -> DataFrame:
    """Combine the latest inverter and environment readings for each timestamp. Either side may be missing."""
    return rows.groupBy(*STORED_TS_KEY, "op_date").agg(
        *(
            max_by(name, id_col).alias(name)
            for id_col, value_cols in JOIN_SIDE_COLUMNS.items()
            for name in (id_col, *value_cols)
        )
    )


def widest_spreads(rows: DataFrame) -> DataFrame:
    """Return the overall min and max temperature, their spread and its risk band per rack and tick."""
    spread = col("max_temp_c") - col("min_temp_c")
    return (
        rows.groupBy(*RACK_TICK_KEY, "op_date")
        .agg(
            F.max("max_temp_c").alias("max_temp_c"),
            F.min("min_temp_c").alias("min_temp_c"),
        )
        .withColumns({"delta_t_c": spread, "risk_band": risk_band(spread)})
    )


def first_and_last_seen_aggs() -> list[Column]:
    return [
        F.min("first_heard_at").alias("first_heard_at"),
        F.max("last_heard_at").alias("last_heard_at"),
    ]


def heartbeat_slots(rows: DataFrame) -> DataFrame:
    """Return each site's first and last arrival time per tumbling window of ``SILENCE_TIMEOUT_MINUTES``."""
    slot = floor_timestamp("first_heard_at", SILENCE_TIMEOUT_MINUTES)
    return (
        rows.withColumn("slot", slot)
        .groupBy(*SITE_KEY, "heard_date", "slot")
        .agg(*first_and_last_seen_aggs())
    )


def compute_run_signals(rows: DataFrame) -> DataFrame:
    """Compute price signals for the latest pull of each run, using all of its hours received so far."""
    return with_price_signals(run_snapshots(rows.select(*PRICES.schema)), RUN_KEY)


def of_last_batch(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct rows with the highest ``batch_id`` per key, which fully replace those of earlier batches."""
    latest_batches = summary_to_join(rows, keys, F.max("batch_id").alias("batch_id"))
    return rows.join(latest_batches, latest_batches.columns, "left_semi").distinct()
