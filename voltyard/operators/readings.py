"""Deduplicate raw telemetry into readings: one row per sample, resolving duplicates, resends and corrections."""

from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    lit,
    max_by,
    row_number,
    struct,
    to_date,
    when,
    window,
)

from voltyard.functions.clock import (
    MINUTES_PER_DAY,
    SAMPLING_MINUTES,
    timestamp_literal,
    minute_interval,
    with_tick,
)
from voltyard.functions.numeric import all_not_null
from voltyard.keys import (
    MODULE_KEY,
    MODULE_TICK_KEY,
    RACK_DAY_KEY,
    SITE_KEY,
    SITE_DAY_KEY,
    SITE_TS_KEY,
)
from voltyard.operators.dealing import repartition_by_keys
from voltyard.operators.joins import broadcast_if_small, is_broadcastable
from voltyard.session import checkpoint
from voltyard.sources.feeds import BATTERY, BATTERY_MEASURES, Feed
from voltyard.sources.footers import covers, may_have_nulls

LATE_AFTER_MINUTES = 60
MERGE_ACTIONS = ("kept", "inserted", "updated", "imported")
# IDs of readings imported from site files start here, far above the IDs assigned by the feeds.
FIRST_IMPORTED_ID = 2**62
# After a power loss, device clocks reset to the start of one of these years.
CLOCK_RESET_YEARS = (1970, 1980, 2000)


def newest(
    rows: DataFrame, keys: Sequence[str], version: str = "reading_id"
) -> DataFrame:
    """Return the row with the highest ``version`` per key, preserving nulls. Rows tied on version must be duplicates.

    Unlike a ranking window, an aggregate collapses duplicates incrementally. With one ``max_by`` per
    fixed-width column it needs no sort and allows unused columns to be pruned.
    """
    agg_exprs = [
        expr(f"max_by(`{name}`, `{version}`) AS `{name}`")
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*agg_exprs)


def deduplicate_site_readings(raw_df: DataFrame) -> DataFrame:
    """Return one inverter or environment reading per site and ``ts``, with ``op_date``, partitioned by site and day."""
    dated_df = raw_df.filter(all_not_null(*SITE_TS_KEY)).withColumn(
        "op_date", to_date("ts")
    )
    return _move_op_date_last(
        newest(repartition_by_keys(dated_df, SITE_DAY_KEY), [*SITE_TS_KEY, "op_date"])
    )


def filter_complete_module_ids(raw_df: DataFrame) -> DataFrame:
    """Keep the battery rows whose site, rack and module IDs are all non-null."""
    return raw_df.filter(all_not_null(*MODULE_KEY))


def battery_readings(
    raw_df: DataFrame, interval_minutes: int = SAMPLING_MINUTES
) -> DataFrame:
    """Return one battery reading per module and ``tick``, with the tick's date as ``op_date``.

    The result is partitioned by rack and day, so steps whose keys include the rack and ``op_date`` need no shuffle.
    """
    samples_df = with_tick(
        filter_complete_module_ids(raw_df), interval_minutes
    ).withColumn("op_date", to_date("tick"))
    return _move_op_date_last(
        newest(
            repartition_by_keys(samples_df, RACK_DAY_KEY), [*MODULE_TICK_KEY, "op_date"]
        )
    )


def build_battery_steps(
    battery_df: DataFrame, interval_minutes: int = SAMPLING_MINUTES
) -> DataFrame:
    """Return battery readings with the measures from exactly one tick earlier as ``previous_<measure>``.

    Accepts raw rows or stored readings. Each row is also emitted as a lag candidate for the next tick, so one
    aggregate deduplicates both current and previous values without a window sort. Rows are repartitioned by rack and
    day before being duplicated, and only those in a day's last tick are also shuffled to the next day's partition.
    """
    is_previous = col("_past")
    current_id = when(~is_previous, col("reading_id"))
    previous_id = when(is_previous, col("reading_id"))
    next_tick = col("tick") + minute_interval(interval_minutes)
    op_dates = explode(array_distinct(array(to_date("tick"), to_date(next_tick))))
    return (
        repartition_by_keys(
            with_tick(
                filter_complete_module_ids(battery_df), interval_minutes
            ).withColumn("op_date", op_dates),
            RACK_DAY_KEY,
        )
        .withColumn("_past", explode(lit([False, True])))
        .withColumn("tick", when(is_previous, next_tick).otherwise(col("tick")))
        .groupBy(*MODULE_TICK_KEY, "op_date")
        .agg(
            F.max(current_id).alias("reading_id"),
            *(max_by(name, current_id).alias(name) for name in BATTERY_MEASURES),
            *(
                max_by(name, previous_id).alias(f"previous_{name}")
                for name in BATTERY_MEASURES
            ),
        )
        .filter(col("reading_id").isNotNull() & (to_date("tick") == col("op_date")))
        .transform(_move_op_date_last)
    )


def _move_op_date_last(rows: DataFrame) -> DataFrame:
    return rows.select(*rows.drop("op_date").columns, "op_date")


def deduplicate_feed_readings(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Deduplicate the raw rows of any of the three telemetry feeds into readings."""
    return (
        battery_readings(raw_df)
        if feed is BATTERY
        else deduplicate_site_readings(raw_df)
    )


def get_sample_keys(feed: Feed) -> tuple[str, ...]:
    """Return the columns that identify a sample in rows partitioned by ``op_date``."""
    return (*(MODULE_TICK_KEY if feed is BATTERY else SITE_TS_KEY), "op_date")


def get_repartition_keys(feed: Feed) -> tuple[str, ...]:
    """Return the subset of :func:`get_sample_keys` to repartition by: rack and day for battery, else site and day."""
    return RACK_DAY_KEY if feed is BATTERY else SITE_DAY_KEY


def get_sort_keys(feed: Feed) -> tuple[str, ...]:
    """Return :func:`get_sample_keys` without ``op_date``, in the sort order of stored readings: site, then time."""
    return (
        (*SITE_KEY, "tick", "rack_id", "battery_module_id")
        if feed is BATTERY
        else SITE_TS_KEY
    )


def deduplicate_dated_rows(filed: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate rows that already have ``op_date``, adding each sample's input row count as ``deliveries``.

    Unlike :func:`newest`, this selects whole rows, so Spark uses a sort-based aggregate. The output is ordered by day
    and :func:`get_sort_keys`, so a task that also writes the rows buffers and sorts them only once.
    """
    valid_df = filed.filter(all_not_null(*get_required_columns(feed)))
    samples_df = with_tick(valid_df) if feed is BATTERY else valid_df
    keys = ("op_date", *get_sort_keys(feed))
    latest_reading = max_by(
        struct(*samples_df.drop(*keys).columns), "reading_id"
    ).alias("_reading")
    deduplicated_df = samples_df.groupBy(*keys).agg(
        latest_reading, count("*").alias("deliveries")
    )
    return deduplicated_df.select(*get_sample_keys(feed), "_reading.*", "deliveries")


def get_rejected_rows(filed: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows with a null in a required column, with the rejection ``reason``."""
    return filed.filter(~all_not_null(*get_required_columns(feed))).withColumn(
        "reason", rejection_reason(feed)
    )


def settle_deliveries(filed: DataFrame, feed: Feed) -> DataFrame:
    """Keep the latest row per sample and one copy of each rejected row, leaving all column values unchanged."""
    flagged_df = filed.withColumn(
        "_reject", when(~all_not_null(*get_required_columns(feed)), col("reading_id"))
    )
    samples_df = (
        with_tick(flagged_df, ts=coalesce("ts", "received_at"))
        if feed is BATTERY
        else flagged_df
    )
    return newest(samples_df, [*get_sample_keys(feed), "_reject"]).select(
        *filed.columns
    )


def upsert_readings(candidates: DataFrame, feed: Feed) -> DataFrame:
    """Upsert incoming readings, identified by a null ``merge_action``, into the stored readings.

    An incoming reading is ``inserted`` if its sample is new, and ``updated`` if it supersedes the stored one.
    Otherwise the stored row is unchanged, so merging a batch is idempotent.
    """
    keys = get_sample_keys(feed)
    value_cols = [
        name for name in candidates.columns if name not in (*keys, "merge_action")
    ]
    stored_id = F.max(when(col("merge_action").isNotNull(), col("reading_id")))
    # Aggregating the string column directly would force a sort-based aggregate.
    stored_action = coalesce(
        *(when(bool_or(col("merge_action") == name), name) for name in MERGE_ACTIONS)
    )
    action = (
        when(stored_id.isNull(), "inserted")
        .when(F.max("reading_id") > stored_id, "updated")
        .otherwise(stored_action)
    )
    return candidates.groupBy(*keys).agg(
        *(max_by(name, "reading_id").alias(name) for name in value_cols),
        action.alias("merge_action"),
    )


def get_required_columns(feed: Feed) -> tuple[str, ...]:
    """Return the columns that must be non-null for a raw row to be a valid reading."""
    return ("ts", *(MODULE_KEY if feed is BATTERY else SITE_KEY))


def rejection_reason(feed: Feed) -> Column:
    """Return the reason a raw row is rejected, or null if it is valid."""
    return coalesce(
        *(
            when(col(name).isNull(), f"missing_{name}")
            for name in get_required_columns(feed)
        )
    )


def _day_start_offset_minutes(feed: Feed) -> float:
    """Return how many minutes before midnight a feed's day starts. A 23:59:55 battery reading is in the next day."""
    return SAMPLING_MINUTES / 2 if feed is BATTERY else 0


def operating_date(feed: Feed) -> Column:
    """Return a raw row's partition date: its sample date, or its arrival date if ``ts`` is null."""
    return to_date(
        coalesce(
            col("ts") + minute_interval(_day_start_offset_minutes(feed)), "received_at"
        )
    )


def is_on_operating_date(feed: Feed, day: date) -> Column:
    """Check whether :func:`operating_date` is ``day``, using ranges on stored columns to allow predicate pushdown."""

    def is_within_day(column: str, start: Column) -> Column:
        return (col(column) >= start) & (
            col(column) < start + minute_interval(MINUTES_PER_DAY)
        )

    sampled_on_day = is_within_day(
        "ts", timestamp_literal(day) - minute_interval(_day_start_offset_minutes(feed))
    )
    return sampled_on_day | (
        col("ts").isNull() & is_within_day("received_at", timestamp_literal(day))
    )


def file_may_contain_samples(feed: Feed, day: date) -> Column:
    """Check from its footer statistics whether a file may contain a sample from ``day``."""
    return covers(
        "ts",
        [
            datetime.combine(day, time())
            - timedelta(minutes=_day_start_offset_minutes(feed))
        ],
        timedelta(1),
    )


def file_may_contain_day(feed: Feed, day: date) -> Column:
    """Check from its footer statistics whether a file may contain a row matching :func:`is_on_operating_date`."""
    may_have_null_ts_rows = may_have_nulls("ts") & covers(
        "received_at", [datetime.combine(day, time())], timedelta(1)
    )
    return file_may_contain_samples(feed, day) | may_have_null_ts_rows


def build_site_day_filter(
    site_days_df: DataFrame,
) -> Callable[[DataFrame, Feed], DataFrame]:
    """Build a filter that prunes a raw feed to the given site-days, so that other rows are not shuffled.

    The filter is a no-op if there are too many site-days to broadcast, so the query's own joins must not rely on it.
    """
    target_days_df = checkpoint(site_days_df.select(*SITE_DAY_KEY).distinct())
    can_broadcast = is_broadcastable(target_days_df)

    def prune(raw_df: DataFrame, feed: Feed) -> DataFrame:
        if not can_broadcast:
            return raw_df
        offset_minutes = _day_start_offset_minutes(feed)
        day_starts_df = target_days_df.select(
            *SITE_KEY,
            (
                col("op_date").cast("timestamp_ntz") - minute_interval(offset_minutes)
            ).alias("_start"),
        )
        windowed_df = raw_df.withColumn(
            "_start",
            window("ts", "1 day", "1 day", f"{-60 * offset_minutes} seconds")["start"],
        )
        return windowed_df.join(
            broadcast(day_starts_df), [*SITE_KEY, "_start"], "left_semi"
        ).select(*raw_df.columns)

    return prune


def is_late(sample_time_col: str = "ts") -> Column:
    return col("received_at") > col(sample_time_col) + minute_interval(
        LATE_AFTER_MINUTES
    )


def days_late() -> Column:
    """Return the number of calendar days between a row's sample time and its arrival."""
    return datediff(to_date("received_at"), to_date("ts"))


def nullify_reset_timestamps(raw_df: DataFrame) -> DataFrame:
    """Set ``ts`` to null in raw rows recorded by a device whose clock had been reset.

    A reset clock counts up from one of the :data:`CLOCK_RESET_YEARS`, so its timestamps form a run of consecutive years
    that starts there and is separated by a gap from the site's later samples and arrivals. Latency is not considered.
    """
    year = explode(array(F.year("ts"), F.year("received_at"))).alias("_year")
    years_df = raw_df.select(*SITE_KEY, year).dropna().distinct()
    years_df = years_df.withColumn(
        "run",
        col("_year")
        - row_number().over(Window.partitionBy(*SITE_KEY).orderBy("_year")),
    )
    run_window = Window.partitionBy(*SITE_KEY, "run")
    is_reset = F.min("_year").over(run_window).isin(*CLOCK_RESET_YEARS) & (
        col("run") < F.max("run").over(Window.partitionBy(*SITE_KEY))
    )
    reset_years_df = checkpoint(
        years_df.select(*SITE_KEY, "_year", is_reset.alias("_reset")).filter("_reset")
    )
    flagged_df = raw_df.withColumn("_year", F.year("ts")).join(
        broadcast_if_small(reset_years_df), [*SITE_KEY, "_year"], "left"
    )
    return flagged_df.withColumn("ts", when(col("_reset").isNull(), col("ts"))).select(
        *raw_df.columns
    )
