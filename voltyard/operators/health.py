"""Long-term site health: the monthly state of health of in-service units, alongside energy throughput."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    row_number,
    to_date,
    trunc,
    zeroifnull,
)

from voltyard.functions.numeric import total
from voltyard.keys import MODULE_KEY, SITE_KEY
from voltyard.operators.electrical import END_OF_LIFE_PERCENT
from voltyard.operators.energy import round_trip_efficiency
from voltyard.operators.joins import union_by_name
from voltyard.operators.upkeep import (
    DECIMALS,
    log_days,
    aggregate_log_by_month,
    with_state_of_health,
)
from voltyard.session import checkpoint

_COUNT_COLUMNS = ("units", "replacements", "measured_units", "worn_units")
_ENERGY_COLUMNS = ("charged_mwh", "discharged_mwh")


def with_service_period(installations: DataFrame) -> DataFrame:
    """Add ``[since, until)``, the range of months at whose end the unit is installed in its slot.

    ``until`` is null while the unit is still in service. If installation times tie, the highest unit ID stays in
    service. ``is_replacement`` is true for all but the first installation in a slot.
    """
    slot_window = Window.partitionBy(*MODULE_KEY).orderBy("installed_at", "unit_id")
    install_month = trunc(to_date("installed_at"), "month")
    replacement_cols = {
        "until": lead(install_month).over(slot_window),
        "is_replacement": row_number().over(slot_window) > 1,
    }
    return installations.withColumns({"since": install_month, **replacement_cols})


def compute_site_health(
    module_log: DataFrame,
    installations: DataFrame,
    site_log: DataFrame,
    worn_percent: float = END_OF_LIFE_PERCENT,
) -> DataFrame:
    """Compute health metrics for each site and calendar month that has a record in either log.

    ``units`` counts the units in service at month end, and ``replacements`` those replaced during the month. A unit's
    state of health (SOH) is forward-filled until it is measured again or replaced. ``measured_units`` counts units
    with an SOH, and ``worn_units`` those at or below ``worn_percent``. ``soh_percent`` is the mean SOH weighted by
    rated capacity, so it rises when worn units are replaced.

    To avoid cross joining units with months, each unit's metrics are assigned to month intervals. These are aggregated
    per site before the range join, so the cost of the join does not depend on the number of units at a site.
    """
    monthly_log_df = checkpoint(aggregate_log_by_month(module_log))
    service_df = with_service_period(installations)
    energy_df = log_days(site_log, SITE_KEY).select(
        *SITE_KEY, trunc("op_date", "month").alias("month_start"), *_ENERGY_COLUMNS
    )
    months_df = union_by_name(
        energy_df,
        monthly_log_df.select(explode("sites").alias("site_id"), "month_start"),
    )
    months_df = months_df.groupBy(*SITE_KEY, "month_start").agg(
        *(total(name).alias(name) for name in _ENERGY_COLUMNS)
    )

    replacement_month_cols = {"until": add_months("since", 1), "replacements": lit(1)}
    intervals_df = union_by_name(
        service_df.withColumn("units", lit(1)),
        service_df.filter("is_replacement").withColumns(replacement_month_cols),
        _build_health_intervals(
            with_state_of_health(monthly_log_df, service_df), worn_percent
        ),
    )
    sum_aggs = (
        F.sum(name).alias(name)
        for name in (*_COUNT_COLUMNS, "health_ah", "measured_ah")
    )
    intervals_df = intervals_df.groupBy(
        col("site_id").alias("of_site"), "since", "until"
    ).agg(*sum_aggs)
    join_condition = expr(
        "site_id = of_site AND month_start >= since AND (until IS NULL OR month_start < until)"
    )
    site_months = months_df.join(intervals_df, join_condition, "left").groupBy(
        *months_df.columns
    )
    count_aggs = (zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS)
    site_months = site_months.agg(
        *count_aggs, (F.sum("health_ah") / F.sum("measured_ah")).alias("soh_percent")
    )
    efficiency = round_trip_efficiency(col("discharged_mwh"), col("charged_mwh")).alias(
        "rte_percent"
    )
    return site_months.select(
        *SITE_KEY,
        "month_start",
        *_COUNT_COLUMNS,
        "soh_percent",
        *_ENERGY_COLUMNS,
        efficiency
    )


def _build_health_intervals(
    monthly_unit_health: DataFrame, worn_percent: float
) -> DataFrame:
    """Build each SOH measurement's validity interval: the unit's service months in which it is the latest."""
    soh = col("soh_percent")
    rated_capacity = col("rated_capacity_ah")
    next_measurement_month = lead("month_start").over(
        Window.partitionBy("unit_id").orderBy("month_start")
    )
    interval_cols = {
        "since": greatest("since", "month_start"),
        "until": least("until", next_measurement_month),
        "measured_units": lit(1),
        "worn_units": (F.round(soh, DECIMALS) <= worn_percent).cast("int"),
        "health_ah": soh * rated_capacity,
        "measured_ah": rated_capacity,
    }
    return monthly_unit_health.filter(soh.isNotNull()).withColumns(interval_cols)
