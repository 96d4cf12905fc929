"""Metrics and time series for the monitoring dashboard, computed for any number of sites, days and requests."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_format,
    explode,
    inline,
    lit,
    map_from_entries,
    row_number,
    size,
    struct,
    to_date,
    transform,
    try_element_at,
    when,
)

from voltyard.functions import clock
from voltyard.functions.labels import format_with_unit, module_label
from voltyard.functions.numeric import value_range
from voltyard.keys import (
    MODULE_KEY,
    MODULE_DAY_KEY,
    RACK_DAY_KEY,
    SITE_KEY,
    SITE_DAY_KEY,
)
from voltyard.operators.assets import apply_hardware_selections
from voltyard.operators.dealing import repartition_by_keys
from voltyard.operators.electrical import CURRENT, VOLTAGE, is_under_load
from voltyard.operators.energy import POWER, energy_and_rte
from voltyard.operators.joins import broadcast_if_small, union_by_name, summary_to_join
from voltyard.operators.market import PRICE
from voltyard.operators.sequences import with_row_number
from voltyard.operators.thermal import TEMPERATURE
from voltyard.session import checkpoint, materialize
from voltyard.sources.feeds import MAIN_SENSOR

HEADLINES = (
    "max_ambient_c",
    "total_discharged_mwh",
    "total_charged_mwh",
    "rte_percent",
)
HEADLINE_PANEL = (
    "max_ambient_c",
    "total_charged_mwh",
    "total_discharged_mwh",
    "rte_percent",
)
# Metrics that depend on the hardware selection, mapped to the function that merges their partial aggregates.
BATTERY_FIGURES = {
    "battery_readings": F.sum,
    "under_load_readings": F.sum,
    "max_delta_t_c": F.max,
}
# Target number of module-day rows per partition: about a million readings once exploded.
TASK_MODULE_DAYS = 7_000


def available_dates(environment: DataFrame) -> DataFrame:
    """Return the dates with environment data for each site, numbered in ascending order."""
    dates_df = (
        environment.filter(col("ts").isNotNull())
        .select(*SITE_KEY, to_date("ts").alias("op_date"))
        .distinct()
    )
    return dates_df.select(
        *SITE_DAY_KEY,
        clock.date_key("op_date").alias("date_key"),
        date_format("op_date", "yyyy-MM-dd").alias("date_label"),
        row_number()
        .over(Window.partitionBy(*SITE_KEY).orderBy("op_date"))
        .alias("seq"),
    )


def union_ordered_telemetry(
    environment: DataFrame, inverter: DataFrame, battery: DataFrame
) -> DataFrame:
    """Union the three feeds and number the readings by time per site and feed. Sites missing a feed are dropped."""
    feed_dfs = {
        "environment": environment.select(
            *SITE_KEY, "reading_id", "ts", col(MAIN_SENSOR).alias("temperature_c")
        ),
        "inverter": inverter.select(*SITE_KEY, "reading_id", "ts", POWER),
        "battery": battery.select(
            *MODULE_KEY,
            "reading_id",
            "ts",
            col(TEMPERATURE).alias("temperature_c"),
            VOLTAGE,
        ),
    }
    readings_df = checkpoint(
        union_by_name(
            *(df.withColumn("feed", lit(feed)) for feed, df in feed_dfs.items())
        )
    )
    feed_counts_df = readings_df.groupBy(*SITE_KEY).agg(
        size(collect_set("feed")).alias("feeds")
    )
    incomplete_sites_df = broadcast_if_small(
        feed_counts_df.filter(col("feeds") < len(feed_dfs))
    )
    bucketed_df = readings_df.withColumn(
        "slot", clock.floor_timestamp("ts", clock.SAMPLING_MINUTES)
    )
    return (
        with_row_number(
            bucketed_df, [*SITE_KEY, "feed"], col("slot"), ["ts", "reading_id"], "seq"
        )
        .join(incomplete_sites_df, list(SITE_KEY), "left_anti")
        .withColumn("module_label", module_label("battery_module_id"))
        .select(
            *SITE_KEY,
            "feed",
            "seq",
            "reading_id",
            "ts",
            "rack_id",
            "module_label",
            "temperature_c",
            POWER,
            VOLTAGE,
        )
    )


def compute_headline_metrics(environment: DataFrame, inverter: DataFrame) -> DataFrame:
    """Compute :data:`HEADLINES` for each site and day present in both feeds. Hardware filters do not apply."""
    ambient_df = environment.groupBy(*SITE_DAY_KEY).agg(
        F.max(MAIN_SENSOR).alias("max_ambient_c")
    )
    return ambient_df.join(energy_and_rte(inverter), list(SITE_DAY_KEY)).select(
        *SITE_DAY_KEY, *HEADLINES
    )


def daily_kpis(environment: DataFrame, inverter: DataFrame) -> DataFrame:
    """Return the headline metrics as numeric values and formatted display strings."""
    return compute_headline_metrics(environment, inverter).select(
        *SITE_DAY_KEY,
        *HEADLINE_PANEL,
        format_with_unit("max_ambient_c", 1, "°C").alias("ambient_text"),
        format_with_unit("rte_percent", 1, "%").alias("rte_text"),
        format_with_unit("total_charged_mwh", 2, "MWh").alias("charged_text"),
        format_with_unit("total_discharged_mwh", 2, "MWh").alias("discharged_text"),
    )


def metric_series(
    battery: DataFrame, prices: DataFrame, estimates: DataFrame
) -> DataFrame:
    """Return the line chart time series in long format. Site-level series have empty rack and module IDs."""

    def unpivot_metrics(df: DataFrame, *metrics: str) -> DataFrame:
        long_df = df.unpivot(
            [*MODULE_KEY, "ts"], list(metrics), "metric", "metric_value"
        )
        return long_df.select(*MODULE_KEY, "metric", "ts", "metric_value")

    empty_id_cols = {"rack_id": lit(""), "battery_module_id": lit("")}
    return (
        unpivot_metrics(battery, VOLTAGE, TEMPERATURE)
        .union(unpivot_metrics(prices.withColumns(empty_id_cols), PRICE))
        .union(
            unpivot_metrics(
                estimates.withColumns(empty_id_cols),
                "temperature_2m",
                "estimated_power_kw",
            )
        )
    )


def with_requested_day(requests: DataFrame) -> DataFrame:
    """Add ``op_date``, parsed from the request's date key; null if the key is invalid."""
    return requests.withColumn("op_date", clock.parse_date_key(col("date_key")))


def get_requested_modules(requests: DataFrame, battery: DataFrame) -> DataFrame:
    """Return the modules matching each request's site, day and selection, with their reading count and time range."""
    module_days = battery.groupBy(*MODULE_DAY_KEY).agg(
        count("*").alias("readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return apply_hardware_selections(
        with_requested_day(requests), module_days, ["request_id"]
    ).select(
        "request_id",
        "rack_id",
        "battery_module_id",
        *SITE_DAY_KEY,
        "global_module_id",
        "readings",
        "first_ts",
        "last_ts",
    )


def create_single_request(
    spark: SparkSession,
    site_id: int,
    day: date,
    racks: Sequence[str] | None = None,
    modules: Sequence[str] | None = None,
) -> DataFrame:
    """Create a single-row requests DataFrame. Passing ``None`` for ``racks`` or ``modules`` disables that filter."""
    filters = {"racks": racks, "modules": modules}
    return spark.range(1).select(
        col("id").alias("request_id"),
        lit(site_id).cast("long").alias("site_id"),
        lit(f"{day:%Y%m%d}").alias("date_key"),
        *(
            lit(None if ids is None else list(ids)).cast("array<string>").alias(name)
            for name, ids in filters.items()
        ),
    )


def _aggregate_module_days(battery: DataFrame) -> DataFrame:
    """Aggregate to one row per module and day, so that hardware selections filter whole rows.

    The ``readings`` array holds at most one reading per sampling interval. Each row also carries partial aggregates
    of its rack's battery metrics, so whole-rack metrics need no second pass over the readings.
    """
    rack_window = Window.partitionBy("ts", *RACK_DAY_KEY)
    temperature_spread = F.max(TEMPERATURE).over(rack_window) - F.min(TEMPERATURE).over(
        rack_window
    )
    return materialize(
        battery.withColumns(
            {"loaded": is_under_load(), "delta_t_c": temperature_spread}
        )
        .groupBy(*MODULE_DAY_KEY)
        .agg(
            collect_list(struct("ts", TEMPERATURE, "loaded")).alias("readings"),
            count("*").alias("battery_readings"),
            count_if("loaded").alias("under_load_readings"),
            F.max("delta_t_c").alias("max_delta_t_c"),
        )
    )


def get_selected_readings(requests: DataFrame, battery: DataFrame) -> DataFrame:
    """Return each request's selected readings, with the temperature spread among them per rack and timestamp.

    ``battery`` is scanned twice, the first time only for its IDs. The selections are then co-partitioned with the
    readings by rack and day, so each reading is shuffled once regardless of how many requests select it.
    """
    selected_df = apply_hardware_selections(
        with_requested_day(requests),
        battery.select(*MODULE_DAY_KEY).distinct(),
        ["request_id"],
    )
    global_id_map = map_from_entries(
        collect_set(struct("battery_module_id", "global_module_id"))
    )
    rack_selections_df = selected_df.groupBy("request_id", *RACK_DAY_KEY).agg(
        global_id_map.alias("labels")
    )
    candidates_df = repartition_by_keys(battery, RACK_DAY_KEY).join(
        rack_selections_df.hint("shuffle_hash"), list(RACK_DAY_KEY)
    )
    labeled_df = candidates_df.withColumn(
        "global_module_id", try_element_at("labels", "battery_module_id")
    )
    rack_window = Window.partitionBy("ts", "request_id", *RACK_DAY_KEY)
    return labeled_df.filter(col("global_module_id").isNotNull()).select(
        *(
            "request_id",
            "reading_id",
            *MODULE_KEY,
            "global_module_id",
            "ts",
            VOLTAGE,
            CURRENT,
            TEMPERATURE,
        ),
        is_under_load().eqNullSafe(True).alias("under_load"),
        (
            F.max(TEMPERATURE).over(rack_window) - F.min(TEMPERATURE).over(rack_window)
        ).alias("delta_t_c"),
    )


def _combined_battery_metrics() -> list[Column]:
    """Return the aggregate expressions that merge partial battery metrics across racks or timestamps."""
    return [agg_func(name).alias(name) for name, agg_func in BATTERY_FIGURES.items()]


def _battery_figures(module_days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute battery metrics grouped by ``keys``. Whole-rack metrics reuse the per-module partial aggregates."""
    if tuple(keys) == RACK_DAY_KEY:
        return module_days.groupBy(*keys).agg(*_combined_battery_metrics())
    rack_ts_keys = list(dict.fromkeys([*keys, "rack_id", "ts"]))
    return (
        module_days.select("*", inline("readings"))
        .groupBy(*rack_ts_keys)
        .agg(
            count("*").alias("battery_readings"),
            count_if("loaded").alias("under_load_readings"),
            value_range(TEMPERATURE).alias("max_delta_t_c"),
        )
        .groupBy(*keys)
        .agg(*_combined_battery_metrics())
    )


def _compute_metrics_by_racks(requests: DataFrame, module_days: DataFrame) -> DataFrame:
    """Compute metrics for requests without a module filter from rack-day aggregates and an all-racks daily rollup."""
    rack_metrics_df = _battery_figures(module_days, RACK_DAY_KEY)
    all_racks_key = struct(lit(True).alias("all"), lit("").alias("rack_id"))

    def build_rack_key(rack_id: Column) -> Column:
        return struct(lit(False).alias("all"), rack_id.alias("rack_id"))

    rollup_df = rack_metrics_df.withColumn(
        "part", explode(array(all_racks_key, build_rack_key(col("rack_id"))))
    )
    rollup_df = summary_to_join(
        rollup_df, [*SITE_DAY_KEY, "part"], *_combined_battery_metrics()
    )
    requested_keys = coalesce(
        transform(array_distinct("racks"), build_rack_key), array(all_racks_key)
    )
    request_keys_df = requests.select(
        "request_id", *SITE_DAY_KEY, explode(requested_keys).alias("part")
    )
    return (
        request_keys_df.join(rollup_df, [*SITE_DAY_KEY, "part"])
        .groupBy("request_id")
        .agg(*_combined_battery_metrics())
    )


def _compute_metrics_by_modules(
    requests: DataFrame, module_days: DataFrame
) -> DataFrame:
    """Compute metrics for requests with a module filter from those modules' readings, once per distinct selection.

    The selected module-day rows are repartitioned before their readings are exploded, which bounds the data per task.
    """
    requests = requests.withColumn("view", struct(*SITE_DAY_KEY, "racks", "modules"))
    selections_df = summary_to_join(
        requests, ["view"], F.min("request_id").alias("selection_id")
    )
    filters_df = selections_df.select("selection_id", "view.*")
    selected_keys_df = apply_hardware_selections(
        filters_df, module_days.select(*MODULE_DAY_KEY), ["selection_id"]
    )
    selected_keys_df = checkpoint(
        selected_keys_df.select("selection_id", *MODULE_DAY_KEY)
    )
    row_count = selected_keys_df.count()
    selected_df = module_days.join(
        broadcast_if_small(selected_keys_df, row_count), list(MODULE_DAY_KEY)
    )
    repartitioned_df = repartition_by_keys(
        selected_df, ["selection_id", "rack_id"], row_count // TASK_MODULE_DAYS + 1
    )
    metrics_df = _battery_figures(repartitioned_df, ["selection_id"])
    return (
        requests.join(selections_df, "view")
        .join(metrics_df, "selection_id")
        .select("request_id", *BATTERY_FIGURES)
    )


def compute_dashboard_metrics(
    requests: DataFrame, environment: DataFrame, inverter: DataFrame, battery: DataFrame
) -> DataFrame:
    """Compute each request's site headline metrics and the battery metrics of its selected hardware.

    ``status`` is ``no_data`` if the date is invalid or a feed has no data for it, ``no_assets`` if the selection
    matches nothing, and ``ok`` otherwise. Metrics are null unless the status is ``ok``. Each feed is scanned once, and
    battery readings already partitioned by rack and day are not shuffled again.
    """
    requests = with_requested_day(requests)
    has_module_filter = col("modules").isNotNull()
    module_days = _aggregate_module_days(battery)
    battery_metrics_df = union_by_name(
        _compute_metrics_by_racks(requests.filter(~has_module_filter), module_days),
        _compute_metrics_by_modules(requests.filter(has_module_filter), module_days),
    )
    site_days_df = union_by_name(
        compute_headline_metrics(environment, inverter),
        module_days.select(*SITE_DAY_KEY, lit(True).alias("has_battery")),
    )
    site_days_df = summary_to_join(
        site_days_df,
        SITE_DAY_KEY,
        *(F.max(name).alias(name) for name in (*HEADLINES, "has_battery")),
    )
    status = (
        when(col("has_battery").isNull() | col("rte_percent").isNull(), "no_data")
        .when(col("battery_readings").isNull(), "no_assets")
        .otherwise("ok")
    )
    metric_cols = (
        when(status == "ok", col(name)).alias(name)
        for name in (*HEADLINES, *BATTERY_FIGURES)
    )
    joined_df = requests.join(site_days_df, list(SITE_DAY_KEY), "left").join(
        battery_metrics_df, "request_id", "left"
    )
    return joined_df.select(
        "request_id", *SITE_KEY, status.alias("status"), *metric_cols
    )
