"""Streaming queries for market and weather data: price signals, solar estimates and operating recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from voltyard.jobs.weather import quarantine_payloads
from voltyard.keys import PULL_KEY, RUN_KEY, SITE_KEY
from voltyard.operators import payloads
from voltyard.operators.joins import union_by_name
from voltyard.operators.pulls import get_latest_pull, with_run_columns
from voltyard.operators.settling import compute_run_signals
from voltyard.operators.strategy import (
    compute_current_conditions,
    get_top_recommendations,
)
from voltyard.operators.weather import estimate_solar, fill_gaps
from voltyard.session import checkpoint
from voltyard.sources.feeds import FORECASTS, PAYLOADS, PRICES
from voltyard.sources.journals import read_rows_matching_batch
from voltyard.sources.tables import cached
from voltyard.streaming.runner import StreamRunner, with_batch_id


def market_signals(runner: StreamRunner) -> StreamingQuery:
    """Maintain each run's market signals, recomputing its thresholds and signals when more rows of a pull arrive."""
    signals_table = runner.warehouse.live_signals

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_runs_df = union_by_name(
            batch_df, read_rows_matching_batch(batch_df, signals_table.entries, RUN_KEY)
        )
        signals_table.append(
            checkpoint(with_batch_id(compute_run_signals(affected_runs_df), batch_id))
        )

    return runner.start_numbered(
        with_run_columns(runner.read(PRICES)), "market_signals", process_batch
    )


def weather_estimates(runner: StreamRunner) -> StreamingQuery:
    """Maintain the solar estimate from each site's latest valid response, and quarantine invalid responses.

    Each batch rewrites only the buckets of sites that have a valid response in it.
    """
    warehouse = runner.warehouse

    def process_batch(batch_df: DataFrame) -> None:
        with cached(payloads.judge_payloads(batch_df)) as validated_df:
            quarantine_payloads(validated_df, warehouse.live_rejected_payloads)
            hourly_df = payloads.explode_forecast_hours(
                payloads.get_latest_valid_payloads(validated_df, SITE_KEY)
            )
            estimates_df = estimate_solar(
                fill_gaps(hourly_df, SITE_KEY, order="hour_index")
            )
            warehouse.live_weather.merge(
                estimates_df,
                lambda rows: payloads.keep_latest_payload_hours(rows, SITE_KEY),
            )

    return runner.start(runner.read(PAYLOADS), "weather_estimates", process_batch)


def _latest_pull_per_feed(rows: DataFrame) -> DataFrame:
    return get_latest_pull(rows, ["feed", *SITE_KEY]).dropDuplicates(
        ["feed", *PULL_KEY, "ts"]
    )


def recommendations(runner: StreamRunner) -> StreamingQuery:
    """Maintain each site's top recommendations.

    The latest price and forecast pulls are stored too, since a pull may span several batches. Both tables use the
    same bucketing, so each batch reads and rewrites only the buckets of its own sites.
    """
    pulls_table = runner.warehouse.live_pulls
    recommendations_table = runner.warehouse.live_recommendations

    def process_batch(batch_df: DataFrame) -> None:
        buckets = pulls_table.merge(batch_df, _latest_pull_per_feed)
        prices_df, forecasts_df = (
            pulls_table.read(buckets).filter(col("feed") == feed.name)
            for feed in (PRICES, FORECASTS)
        )
        conditions_df = compute_current_conditions(
            prices_df, estimate_solar(fill_gaps(forecasts_df))
        )
        recommendations_table.overwrite(get_top_recommendations(conditions_df), buckets)

    pulls_df = union_by_name(
        *(
            runner.read(feed).withColumn("feed", lit(feed.name))
            for feed in (PRICES, FORECASTS)
        )
    )
    return runner.start(pulls_df, "recommendations", process_batch)
