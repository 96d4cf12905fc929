"""Validate raw forecast service responses and explode their parallel arrays into hourly rows."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    dense_rank,
    desc,
    exists,
    from_json,
    get,
    inline,
    lit,
    max_by,
    posexplode,
    schema_of_variant,
    size,
    struct,
    to_date,
    transform,
    when,
    xxhash64,
)

from voltyard.functions.clock import to_utc

# Maps each required measure array in a response's "hourly" object to its output column.
MEASURE_FIELD_MAPPING = {
    "temperature_2m": "temperature_2m",
    "cloudcover": "cloudcover_percent",
    "direct_radiation": "direct_radiation_w_m2",
    "diffuse_radiation": "diffuse_radiation_w_m2",
}
VERDICT_OK = "ok"

_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d\z"
_NUMERIC_ARRAY_TYPE_PATTERN = r"\AARRAY<(VOID|BIGINT|DOUBLE|DECIMAL)"
# Only these fields are parsed. All others are skipped, so their contents and any duplicate names have no effect.
_PAYLOAD_SCHEMA = f"""utc_offset_seconds variant,
    hourly struct<{", ".join(f"{name}: variant" for name in ("time", *MEASURE_FIELD_MAPPING))}>"""
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _is_json_object(body: Column) -> Column:
    """Check whether ``body`` is exactly one JSON object.

    The parser stops after the first value and ignores trailing text. To detect that, the body is wrapped in an array
    and followed by a sentinel: a hash that the body cannot forge, which is parsed only if the body ends cleanly.
    """
    sentinel = xxhash64(body).cast("string")
    wrapped_body = concat(lit("["), body, lit(',{"seal":"'), sentinel, lit('"}]'))
    parsed = F.array(
        from_json(wrapped_body, "array<struct<seal: string>>", _STRICT_JSON_OPTIONS)
    )
    return exists(
        parsed,
        lambda items: get(items, 0).isNotNull()
        & get(items, 1)["seal"].eqNullSafe(sentinel),
    )


def _count_hourly_fields(body: Column) -> Column:
    """Count all fields in the body's ``hourly`` object, including those outside the payload schema."""
    return size(
        from_json(body, "hourly map<string, string>", _STRICT_JSON_OPTIONS)["hourly"]
    )


def _with_optimizer_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator, so the optimizer cannot inline their expressions into downstream filters."""
    return rows.select(
        "*",
        inline(
            F.array(struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def judge_payloads(payloads_df: DataFrame) -> DataFrame:
    """Validate responses, returning one row each with a ``verdict``: ``ok`` or the first failed check.

    Also adds ``utc_offset_seconds``, the ``ts`` array and one array per measure. Use these only if the verdict is ``ok``.
    """

    def get_hourly_field(name: str) -> Column:
        return col("_document.hourly")[name]

    def parse_timestamp(text: Column) -> Column:
        return when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))

    body = col("body")
    offset = col("_document.utc_offset_seconds")
    document = when(
        _is_json_object(body), from_json(body, _PAYLOAD_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    parsed_df = _with_optimizer_barrier(
        _with_optimizer_barrier(payloads_df.distinct(), _document=document),
        utc_offset_seconds=when(
            schema_of_variant(offset) == "BIGINT", offset.try_cast("bigint")
        ),
        ts=transform(
            get_hourly_field("time").try_cast("array<string>"), parse_timestamp
        ),
        **{
            column: get_hourly_field(name).try_cast("array<double>")
            for name, column in MEASURE_FIELD_MAPPING.items()
        },
    )

    timestamps = col("ts")
    measures = [col(column) for column in MEASURE_FIELD_MAPPING.values()]
    rejection_rules = {
        "http_error": col("http_status").isNull() | (col("http_status") >= 400),
        "bad_json": col("_document").isNull(),
        "empty_section": col("_document.hourly").isNull()
        | timestamps.isNull() & (_count_hourly_fields(body) == 0),
        "missing_array": reduce(
            or_, (array.isNull() for array in (timestamps, *measures))
        ),
        "unequal_lengths": reduce(
            or_, (size(array) != size(timestamps) for array in measures)
        ),
        "no_rows": size(timestamps) == 0,
        "bad_time": exists(timestamps, lambda ts: ts.isNull()),
        "bad_number": reduce(
            or_,
            (
                ~schema_of_variant(get_hourly_field(name)).rlike(
                    _NUMERIC_ARRAY_TYPE_PATTERN
                )
                for name in MEASURE_FIELD_MAPPING
            ),
        ),
    }
    verdict = coalesce(
        *(when(condition, reason) for reason, condition in rejection_rules.items()),
        lit(VERDICT_OK),
    )
    return parsed_df.withColumn("verdict", verdict).drop("_document")


def is_valid() -> Column:
    return col("verdict") == VERDICT_OK


def summarize_verdicts(validated_df: DataFrame) -> DataFrame:
    """Return each payload's verdict and, for valid payloads, the number of forecast hours."""
    hour_count = when(is_valid(), size("ts")).alias("forecast_hours")
    return validated_df.select(
        "payload_id", "site_id", "pulled_at", "verdict", hour_count
    )


def rejected_payloads(validated_df: DataFrame) -> DataFrame:
    """Return the invalid payloads as received, with their verdict and ``run_date``."""
    return (
        validated_df.filter(~is_valid())
        .select("payload_id", "site_id", "pulled_at", "http_status", "body", "verdict")
        .withColumn("run_date", to_date("pulled_at"))
    )


def get_latest_valid_payloads(
    validated_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest valid payload per key, by ``pulled_at`` and then ``payload_id``, without its body."""
    payload = struct(
        *(
            name
            for name in validated_df.columns
            if name not in (*keys, "http_status", "body", "verdict")
        )
    )
    latest_payload = max_by(payload, struct("pulled_at", "payload_id"))
    return (
        validated_df.filter(is_valid())
        .groupBy(*keys)
        .agg(latest_payload.alias("_newest"))
        .select(*keys, "_newest.*")
    )


def explode_forecast_hours(valid_df: DataFrame) -> DataFrame:
    """Explode payloads to one row per array position (``hour_index``). ``ts`` stays in the service's local time."""
    array_cols = ["ts", *MEASURE_FIELD_MAPPING.values()]
    other_cols = [name for name in valid_df.columns if name not in array_cols]
    exploded_df = valid_df.select(
        *other_cols, posexplode(arrays_zip(*array_cols)).alias("hour_index", "_hour")
    )
    return exploded_df.select(*other_cols, "hour_index", "_hour.*")


def keep_latest_payload_hours(hourly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge stored and incoming payloads, keeping only the deduplicated hourly rows of the latest payload per key."""
    latest_first_window = Window.partitionBy(*keys).orderBy(
        desc("pulled_at"), desc("payload_id")
    )
    ranked_df = hourly_df.withColumn("_rank", dense_rank().over(latest_first_window))
    return (
        ranked_df.filter("_rank = 1")
        .drop("_rank")
        .dropDuplicates([*keys, "hour_index"])
    )


def decode_forecasts(validated_df: DataFrame) -> DataFrame:
    """Return the hourly rows of every valid payload, in local time and, if the payload has an offset, in UTC."""
    return explode_forecast_hours(validated_df.filter(is_valid())).select(
        "payload_id",
        "hour_index",
        "site_id",
        "pulled_at",
        col("ts").alias("ts_local"),
        to_utc("ts", "utc_offset_seconds").alias("ts_utc"),
        *MEASURE_FIELD_MAPPING.values(),
    )
