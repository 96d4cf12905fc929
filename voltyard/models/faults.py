"""Predict from telemetry which modules a technician would find faulty.

Three symptom features are computed over the days before an inspection: temperature above the rack median, resistance
above the module's as-built value, and state-of-charge deviation from the rack median, which indicates lost capacity.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    exp,
    explode,
    greatest,
    hour,
    lit,
    median,
    sequence,
    sqrt,
    to_date,
    try_divide,
    when,
)

from voltyard.functions.numeric import strictly_between
from voltyard.functions.physics import (
    SOC_LIMITS_PERCENT,
    TEMPERATURE_LIMITS_C,
    ManufacturingVariation,
    VoltageModel,
)
from voltyard.keys import MODULE_DAY_KEY, RACK_DAY_KEY, SITE_KEY
from voltyard.operators.assets import with_asset_ids
from voltyard.operators.electrical import (
    CURRENT,
    SOC,
    VOLTAGE,
    is_valid_resistance_sample,
)
from voltyard.operators.thermal import TEMPERATURE
from voltyard.session import checkpoint

SYMPTOMS = ("excess_temp_c", "extra_resistance_percent", "soc_stray")
LOOKBACK_DAYS = 2


def _deviation_from_rack_median(column: str, limits: tuple[float, float]) -> Column:
    """Return an in-range value minus its rack's median at that tick. The median is robust to one faulty module."""
    value = when(strictly_between(col(column), *limits), col(column))
    return value - median(value).over(Window.partitionBy("tick", *RACK_DAY_KEY))


def _aggregate_hourly_stats(readings: DataFrame, model: VoltageModel) -> DataFrame:
    """Pre-aggregate sums and counts per module and hour, so symptoms can be computed for any range of hours."""
    current, voltage = col(CURRENT), col(VOLTAGE)
    is_valid_sample = is_valid_resistance_sample() & col(SOC).between(
        *SOC_LIMITS_PERCENT
    )
    voltage_drop = when(is_valid_sample, model.open_circuit_voltage(col(SOC)) - voltage)
    return (
        readings.withColumns(
            {
                "heat": _deviation_from_rack_median(TEMPERATURE, TEMPERATURE_LIMITS_C),
                "stray": _deviation_from_rack_median(SOC, SOC_LIMITS_PERCENT),
            }
        )
        .groupBy(*MODULE_DAY_KEY, hour("tick").alias("hour"))
        .agg(
            F.sum("heat").alias("heat_sum"),
            count("heat").alias("heat_count"),
            F.sum("stray").alias("stray_sum"),
            F.sum(col("stray") ** 2).alias("stray_squares"),
            count("stray").alias("stray_count"),
            F.sum(voltage_drop * current).alias("loss_sum"),
            F.sum(when(is_valid_sample, current**2)).alias("current_squares"),
        )
    )


def explode_lookback_days(
    inspections: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Explode each inspection into one row per ``op_date`` in its lookback window."""
    inspection_date = to_date("inspected_at")
    return inspections.withColumn(
        "op_date",
        explode(sequence(date_sub(inspection_date, lookback_days), inspection_date)),
    )


def with_symptoms(
    inspections: DataFrame,
    readings: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    model: VoltageModel = VoltageModel(),
) -> DataFrame:
    """Add the :data:`SYMPTOMS` columns for each inspected module, or nulls if it has no telemetry.

    Only hours that ended by the inspection time are used, from that day and the ``lookback_days`` before it.
    """

    def ratio_of_sums(numerator: str, denominator: str) -> Column:
        return try_divide(F.sum(numerator), F.sum(denominator))

    as_built_ohm = model.resistance(
        ManufacturingVariation().of(col("rack_no"), col("module_no"))
    )
    lookback_df = explode_lookback_days(
        with_asset_ids(inspections), lookback_days
    ).select(
        "inspection_id",
        "inspected_at",
        *MODULE_DAY_KEY,
        as_built_ohm.alias("built_ohm")
    )
    soc_deviation_variance = (
        ratio_of_sums("stray_squares", "stray_count")
        - ratio_of_sums("stray_sum", "stray_count") ** 2
    )
    relative_resistance = try_divide(
        ratio_of_sums("loss_sum", "current_squares"), "built_ohm"
    )
    symptoms_df = (
        lookback_df.join(_aggregate_hourly_stats(readings, model), list(MODULE_DAY_KEY))
        .filter(
            (col("op_date") < to_date("inspected_at"))
            | (col("hour") < hour("inspected_at"))
        )
        .groupBy("inspection_id", "built_ohm")
        .agg(
            ratio_of_sums("heat_sum", "heat_count").alias("excess_temp_c"),
            (100 * (relative_resistance - 1)).alias("extra_resistance_percent"),
            sqrt(F.abs(soc_deviation_variance)).alias("soc_stray"),
        )
    )
    return inspections.join(symptoms_df.drop("built_ohm"), "inspection_id", "left")


def predict_faults(train_df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``fault_probability`` to ``candidates``, using logistic regression on the symptoms in ``train_df``.

    Modules without telemetry get the smoothed base rate. So do all modules if the training data lacks either class.
    """
    has_features = coalesce(*SYMPTOMS).isNotNull()
    labelled_df = train_df.filter(col("faulty").isin(0, 1) & has_features)
    sample_count, fault_count = labelled_df.agg(
        count("*"), count_if(col("faulty") == 1)
    ).first()
    base_rate = lit((fault_count + 1) / (sample_count + 2))
    if fault_count in (0, sample_count):
        return candidates.withColumn("fault_probability", base_rate)

    # Clip features at zero, because a better-than-normal value is not evidence of health.
    features = [greatest(name, lit(0.0)) for name in SYMPTOMS]
    features_df = labelled_df.withColumn("features", array_to_vector(array(*features)))
    model = LogisticRegression(labelCol="faulty", regParam=1e-3).fit(features_df)
    # Score manually: the model references its session, which Spark cannot serialize after any DataFrame.observe call.
    log_odds = sum(
        weight * feature
        for weight, feature in zip(model.coefficients.toArray().tolist(), features)
    )
    probability = 1 / (1 + exp(-model.intercept - log_odds))
    return candidates.withColumn(
        "fault_probability", when(has_features, probability).otherwise(base_rate)
    )


def backtest_latest(
    inspections: DataFrame, readings: DataFrame, train_fraction: float = 0.75
) -> DataFrame:
    """Train on the first ``train_fraction`` of the inspection period and predict the remaining inspections."""
    start_ts = F.min("inspected_at")
    end_ts = F.max("inspected_at")
    cutoff_ts = inspections.agg(
        start_ts + (end_ts - start_ts) * train_fraction
    ).scalar()
    split_df = inspections.drop("advice").withColumn(
        "held_out", col("inspected_at") > cutoff_ts
    )
    samples_df = checkpoint(with_symptoms(split_df, readings))
    predictions_df = predict_faults(
        samples_df.filter("NOT held_out"), samples_df.filter("held_out")
    )
    return predictions_df.select(
        "inspection_id", *SITE_KEY, "faulty", "fault_probability"
    )
