"""Queries on raw forecast API payloads."""

from pyspark.sql import DataFrame, SparkSession

from voltyard.jobs.weather import validate_payloads, extract_forecasts
from voltyard.operators import payloads
from voltyard.operators.payloads import MEASURE_FIELD_MAPPING
from voltyard.plans import inputs
from voltyard.plans.fragments import RUN_ID_SQL, fill_gaps_sql
from voltyard.plans.weather import MEASURES_SQL
from voltyard.sources.feeds import PAYLOADS, WEATHER_MEASURES

JUDGED_SQL = f"""(
    SELECT *, {RUN_ID_SQL} AS run_id, CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
        WHEN json_type(parsed) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN coalesce(len(json_keys(parsed, '$.hourly')), 0) = 0 THEN 'empty_section'
        WHEN len([1 FOR member IN members IF json_type(member) = 'ARRAY']) < 5 THEN 'missing_array'
        WHEN list_unique([len(entries) FOR entries IN arrays]) > 1 THEN 'unequal_lengths'
        WHEN len(arrays[1]) = 0 THEN 'no_rows'
        WHEN len([1 FOR t IN arrays[1]
            IF strftime(try_strptime(t ->> '$', '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = (t ->> '$')]) < len(arrays[1])
            THEN 'bad_time'
        WHEN len([1 FOR x IN flatten(arrays[2:]) IF json_type(x) IN ('VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT')]) > 0
            THEN 'bad_number'
        ELSE 'ok' END AS verdict
    FROM (SELECT *, [json_extract(member, '$[*]') FOR member IN members] AS arrays
        FROM (SELECT *, if(json_valid(body), body, NULL) AS parsed,
                json_extract(parsed, {[f"$.hourly.{name}" for name in ("time", *MEASURE_FIELD_MAPPING)]}) AS members
            FROM (SELECT DISTINCT * FROM forecast_payloads))))"""


def latest_hourly_rows_sql(keys: str) -> str:
    """Build a subquery that explodes the latest valid payload per key into hourly rows."""
    measure_exprs = ", ".join(
        f"unnest(arrays[{n}])::DOUBLE AS {name}"
        for n, name in enumerate(WEATHER_MEASURES, start=2)
    )
    return f"""(
        SELECT payload_id, site_id, pulled_at, run_id, unnest(range(len(arrays[1])))::INT AS hour_index,
            strptime(unnest(arrays[1]) ->> '$', '%Y-%m-%dT%H:%M') AS ts, {measure_exprs},
            if(json_type(parsed, '$.utc_offset_seconds') LIKE '%BIGINT', parsed ->> 'utc_offset_seconds', NULL)::BIGINT
                AS offset_seconds
        FROM (FROM {JUDGED_SQL} WHERE verdict = 'ok'
            QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY pulled_at DESC, payload_id DESC) = 1))"""


def check_forecast_payloads(
    spark: SparkSession, landing: str, strict: bool = False
) -> DataFrame:
    """Return each payload's validation result. Invalid payloads are quarantined, and fail the query if ``strict``."""
    return validate_payloads(
        PAYLOADS.read(spark, landing), inputs.scratch_warehouse(spark), strict
    )


CHECK_FORECAST_PAYLOADS_SQL = f"""
    SELECT payload_id, site_id, pulled_at, verdict, if(verdict = 'ok', len(arrays[1])::INT, NULL) AS forecast_hours
    FROM {JUDGED_SQL}"""


def decode_forecast(spark: SparkSession, landing: str) -> DataFrame:
    """Decode each valid payload into hourly rows with local and UTC timestamps."""
    return payloads.decode_forecasts(
        payloads.judge_payloads(PAYLOADS.read(spark, landing))
    )


DECODE_FORECAST_SQL = f"""
    SELECT payload_id, hour_index, site_id, pulled_at, ts AS ts_local, ts - to_seconds(offset_seconds) AS ts_utc,
        {MEASURES_SQL}
    FROM {latest_hourly_rows_sql("payload_id")}"""


def extract_weather_forecasts(spark: SparkSession, landing: str) -> DataFrame:
    """Decode, validate and gap-fill all payloads, and return the resulting weather archive."""
    warehouse = inputs.scratch_warehouse(spark)
    extract_forecasts(PAYLOADS.read_checked(spark, landing), warehouse)
    return warehouse.weather_archive.read().select(
        "site_id",
        "run_id",
        "hour_index",
        "payload_id",
        "ts",
        *WEATHER_MEASURES,
        "temperature_out_of_range",
    )


EXTRACT_WEATHER_FORECASTS_SQL = f"""
    SELECT site_id, run_id, hour_index, payload_id, ts, {MEASURES_SQL},
        coalesce(temperature_2m NOT BETWEEN -40 AND 50, false) AS temperature_out_of_range
    FROM {fill_gaps_sql(latest_hourly_rows_sql("site_id, run_id"), "payload_id", "hour_index")}"""
