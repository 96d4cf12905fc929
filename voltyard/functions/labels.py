"""Column expressions for asset IDs, operator-facing labels and display text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    format_number,
    format_string,
    initcap,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    substring_index,
    when,
)

# Keywords that determine advice severity. Matched as case-sensitive substrings.
WARNING_WORDS = ("WARNING", "RISK")
SUCCESS_WORDS = ("CHARGE", "DISCHARGE", "ARBITRAGE")


def rack_id(number: Column) -> Column:
    """Format a rack number as an ID, e.g. ``rack_01`` for 1 and ``rack_104`` for 104."""
    return when(number.isNotNull(), format_string("rack_%02d", number))


def format_module_id(number: Column) -> Column:
    """Format a module number as an ID, e.g. ``battery_module_03`` for 3."""
    return when(number.isNotNull(), format_string("battery_module_%02d", number))


def extract_asset_number(asset_id: Column | str) -> Column:
    """Extract the numeric suffix of a rack or module ID as a double, or null if there is none."""
    suffix = substring_index(asset_id, "_", -1)
    return regexp_extract(suffix, r"(\d+)\z", 1).try_cast("double")


def ends_in_digit(asset_id: str) -> Column:
    """Check whether an ID has a numeric suffix. Much cheaper than :func:`extract_asset_number`."""
    return substring(col(asset_id).cast("binary"), -1, 1).between(b"0", b"9")


def module_label(battery_module_id: Column | str) -> Column:
    """Shorten a module ID, e.g. ``battery_module_03`` to ``bat3``. IDs of modules 10 and above are unchanged."""
    return replace(battery_module_id, lit("battery_module_0"), lit("bat"))


def title_case(text: Column) -> Column:
    """Capitalise every sequence of letters.

    ``initcap`` only treats spaces as word boundaries, so a temporary space is inserted before each sequence.
    """
    spaced_text = regexp_replace(text, r"\p{L}+", " $0")
    return regexp_replace(initcap(spaced_text), r" (?=\p{L})", "")


def global_module_id(rack: Column | str, battery_module_id: Column | str) -> Column:
    """Build the label that identifies a module within its site, e.g. ``Rack 01bat3`` or ``Rack 01bat10``."""
    return concat(
        title_case(replace(rack, lit("_"), lit(" "))),
        replace(module_label(battery_module_id), lit("battery_module_"), lit("bat")),
    )


def format_sensor_label(column_name: str) -> str:
    """Convert a column name to a label, e.g. ``ambient_temp_sensor_04_c_high_anomaly`` to ``S_04_HIGH_ANOMALY``."""
    return column_name.upper().replace("AMBIENT_TEMP_SENSOR_", "S_").replace("_C", "")


def classify_advice_severity(advice: Column) -> Column:
    """Classify free-text advice as ``warning``, ``success`` or ``info``."""
    return (
        when(advice.rlike("|".join(WARNING_WORDS)), "warning")
        .when(advice.rlike("|".join(SUCCESS_WORDS)), "success")
        .otherwise("info")
    )


def format_with_unit(value: Column | str, decimals: int, unit: str) -> Column:
    """Format a number with its unit, e.g. ``91.5 %``. Rounds half to even and returns null for null input."""
    return concat(replace(format_number(value, decimals), lit(",")), lit(f" {unit}"))
