"""Catalog and filter the fleet's hardware, and process technicians' inspection reports."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    left,
    lit,
    to_date,
    transform,
    when,
)

from voltyard.functions import labels
from voltyard.keys import MODULE_KEY, RACK_KEY, SITE_KEY, SITE_DAY_KEY
from voltyard.operators.readings import filter_complete_module_ids
from voltyard.operators.sequences import with_row_number
from voltyard.session import checkpoint


def with_module_labels(df: DataFrame) -> DataFrame:
    """Add a module's short ``module_label`` and its site-wide ``global_module_id``."""
    return df.withColumns(
        {
            "module_label": labels.module_label("battery_module_id"),
            "global_module_id": labels.global_module_id("rack_id", "battery_module_id"),
        }
    )


def asset_catalog(battery: DataFrame) -> DataFrame:
    """Return all distinct modules, numbered by label within each site, with rack and module counts."""
    modules_df = checkpoint(
        filter_complete_module_ids(battery).select(*MODULE_KEY).distinct()
    )
    rack_counts_df = modules_df.groupBy(*SITE_KEY).agg(
        count_distinct("rack_id").alias("site_racks")
    )
    modules_df = modules_df.withColumn(
        "rack_modules", count("*").over(Window.partitionBy(*RACK_KEY))
    )
    # Labels with the same prefix sort together, so use the prefix ("Rack" and two digits) to split large sites into blocks.
    numbered_df = with_row_number(
        with_module_labels(modules_df),
        SITE_KEY,
        block=left("global_module_id", lit(len("Rack 01"))),
        order=["global_module_id", "rack_id", "battery_module_id"],
        name="seq",
    )
    return numbered_df.join(rack_counts_df, list(SITE_KEY)).select(
        *MODULE_KEY,
        "module_label",
        "global_module_id",
        "seq",
        "site_racks",
        "rack_modules",
    )


def filter_hardware(
    battery: DataFrame,
    racks: Collection[str] | None = None,
    modules: Collection[str] | None = None,
) -> DataFrame:
    """Filter rows by rack id and global module id. ``None`` disables a filter and an empty list matches no rows."""
    if racks is not None:
        battery = battery.filter(col("rack_id").isin(list(racks)))
    if modules is not None:
        battery = battery.filter(
            labels.global_module_id("rack_id", "battery_module_id").isin(list(modules))
        )
    return battery


def apply_hardware_selections(
    selections: DataFrame, module_days: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``module_days`` that match each selection, along with that selection's ``keys``.

    A selection has a site, an ``op_date`` and the lists ``racks`` and ``modules``, as in :func:`filter_hardware`.
    The lists are exploded and equi-joined to the matching modules, so cost scales with the output size rather than
    with the number of selections times the site size.
    """
    racks, modules = col("racks"), col("modules")
    wildcard = lit("all")

    def build_join_key(prefix: str, asset_id: Column | str) -> Column:
        return concat(lit(f"{prefix}:"), asset_id)

    def build_join_keys(prefix: str, asset_ids: Column) -> Column:
        return transform(
            array_distinct(asset_ids), lambda asset_id: build_join_key(prefix, asset_id)
        )

    selection_keys_df = selections.select(
        *keys,
        *SITE_DAY_KEY,
        racks.isNotNull().alias("_limits_racks"),
        explode(
            coalesce(
                build_join_keys("module", modules),
                build_join_keys("rack", racks),
                array(wildcard),
            )
        ).alias("_tag"),
    )
    allowed_racks_df = selections.select(
        *keys,
        explode(coalesce(build_join_keys("rack", racks), array(wildcard))).alias(
            "_tag"
        ),
    )
    candidates_df = with_module_labels(module_days).withColumn(
        "_tag",
        explode(
            array(
                wildcard,
                build_join_key("rack", "rack_id"),
                build_join_key("module", "global_module_id"),
            )
        ),
    )
    return (
        candidates_df.join(selection_keys_df, [*SITE_DAY_KEY, "_tag"])
        .withColumn(
            "_tag",
            when(col("_limits_racks"), build_join_key("rack", "rack_id")).otherwise(
                wildcard
            ),
        )
        .join(allowed_racks_df, [*keys, "_tag"], "left_semi")
        .drop("_tag", "_limits_racks")
    )


def with_asset_ids(inspections: DataFrame) -> DataFrame:
    """Add the telemetry rack and module ids, derived from the numbers recorded by the technician."""
    return inspections.withColumns(
        {
            "rack_id": labels.rack_id(col("rack_no")),
            "battery_module_id": labels.format_module_id(col("module_no")),
        }
    )


def grade_inspections(inspections: DataFrame) -> DataFrame:
    """Return each inspection's module key, advice severity and sequence number within its site."""
    graded_df = with_asset_ids(inspections).select(
        "inspection_id",
        *MODULE_KEY,
        labels.classify_advice_severity(col("advice")).alias("severity"),
        "inspected_at",
    )
    numbered_df = with_row_number(
        graded_df,
        SITE_KEY,
        to_date("inspected_at"),
        ["inspected_at", "inspection_id"],
        "action_no",
    )
    return numbered_df.drop("inspected_at")
