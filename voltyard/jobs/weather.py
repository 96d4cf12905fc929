"""Jobs that validate and archive weather forecasts and publish solar estimates."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count_if, exists

from voltyard.keys import RUN_KEY
from voltyard.operators import payloads, weather
from voltyard.operators.pulls import (
    select_pull,
    convert_to_utc,
    select_pull_with_file_pruning,
    get_latest_pull,
    select_newer_pull,
    with_run_columns,
)
from voltyard.session import checkpoint
from voltyard.sources.feeds import FORECASTS, WEATHER_MEASURES
from voltyard.sources.schema import (
    InvalidInputError,
    require_columns,
    require_non_empty,
)
from voltyard.sources.tables import Table, cached
from voltyard.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def quarantine_payloads(
    validated: DataFrame, table: Table, strict: bool = False
) -> None:
    """Quarantine rejected payloads with their verdicts. In ``strict`` mode, raise after writing if there are any."""
    rejected = payloads.rejected_payloads(validated)
    counts = dict(sorted(rejected.groupBy("verdict").count().collect()))
    if not counts:
        return
    table.merge(rejected, lambda df: df.distinct(), ["payload_id"])
    if strict:
        raise InvalidInputError(f"forecast payloads were rejected: {counts}")
    log.warning("quarantined forecast payloads in %s: %s", table.path, counts)


def validate_payloads(
    landed: DataFrame, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Validate each forecast payload, quarantine the rejected ones, and return a summary of the verdicts."""
    with cached(payloads.judge_payloads(landed)) as validated:
        quarantine_payloads(validated, warehouse.rejected_payloads, strict)
        return checkpoint(payloads.summarize_verdicts(validated))


def extract_forecasts(
    landed: DataFrame, warehouse: Warehouse, strict: bool = False
) -> list[date]:
    """Parse, gap-fill and archive the latest valid payload per site and run, and return the affected days."""
    with cached(payloads.judge_payloads(landed)) as validated:
        quarantine_payloads(validated, warehouse.rejected_payloads, strict)
        _log_quality_warnings(validated.filter(payloads.is_valid()))
        hourly = payloads.explode_forecast_hours(
            payloads.get_latest_valid_payloads(with_run_columns(validated), RUN_KEY)
        )
        filled = weather.fill_gaps(hourly, RUN_KEY, order="hour_index")
        flagged = filled.withColumn(
            "temperature_out_of_range", weather.out_of_range(col("temperature_2m"))
        )
        return warehouse.weather_archive.merge(
            flagged, lambda df: payloads.keep_latest_payload_hours(df, RUN_KEY), RUN_KEY
        )


def _log_quality_warnings(valid: DataFrame) -> None:
    n_incomplete, n_out_of_range = valid.agg(
        count_if(exists(concat(*WEATHER_MEASURES), lambda value: value.isNull())),
        count_if(exists("temperature_2m", weather.out_of_range)),
    ).first()
    if n_incomplete:
        log.warning(
            "%d forecasts have missing values, which are filled where possible",
            n_incomplete,
        )
    if n_out_of_range:
        log.warning(
            "%d forecasts have temperatures outside %s °C",
            n_out_of_range,
            weather.PLAUSIBLE_TEMPERATURE_C,
        )


def publish_estimates(
    snapshots: DataFrame, warehouse: Warehouse, run_id: str | None = None
) -> None:
    """Overwrite the processed weather table with solar estimates from each site's latest pull, or from the given run.

    If no matching pull exists, the job fails and leaves the existing table unchanged.
    """
    require_columns(snapshots, FORECASTS.schema, "the raw forecast")
    pulls = select_pull(snapshots.select(*FORECASTS.schema), run_id)
    require_non_empty(pulls if run_id else snapshots, "the raw forecast")
    _publish(pulls, warehouse)


def refresh_estimates(
    landing: str, warehouse: Warehouse, run_id: str | None = None
) -> None:
    """Like :func:`publish_estimates`, but prune landed files that cannot contain the selected pulls."""
    landed = FORECASTS.landed(warehouse.spark, landing)
    pulls = select_pull_with_file_pruning(landed, run_id)
    require_non_empty(
        pulls if run_id else landed.files.footers.filter("footer.rows > 0"),
        "the raw forecast",
    )
    _publish(pulls, warehouse)


def _publish(pulls: DataFrame, warehouse: Warehouse) -> None:
    warehouse.processed_weather.overwrite(
        with_run_columns(weather.estimate_solar(weather.fill_gaps(pulls)))
    )


def publish_archived_estimates(
    warehouse: Warehouse, days: Collection[date] | None = None
) -> None:
    """Publish each site's latest archived forecast for ``days`` (default: all), unless a newer run is published."""
    filled = weather.fill_gaps(
        get_latest_pull(warehouse.weather_archive.read(days)),
        RUN_KEY,
        order="hour_index",
    )
    estimates = convert_to_utc(weather.estimate_solar(filled))
    warehouse.processed_weather.overwrite(
        select_newer_pull(warehouse.processed_weather.read(), estimates)
    )


def merge_forecasts(landed: DataFrame, warehouse: Warehouse) -> None:
    """Upsert pulls into the best-forecast table, rewriting only the days they cover."""
    warehouse.best_forecast.merge(
        weather.to_versioned_forecasts(landed), weather.fold_forecasts
    )
