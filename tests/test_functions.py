"""Tests for column expressions against hand-computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import explode, lit

from tests.landing import timestamp_at
from voltyard.functions import clock, labels, numeric, physics


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


@pytest.mark.parametrize(
    ("ts", "nearest"),
    [
        (timestamp_at(seconds=-5), timestamp_at()),
        (timestamp_at(minutes=-5), timestamp_at()),
        (timestamp_at(minutes=5, microseconds=-1), timestamp_at()),
        (timestamp_at(minutes=5), timestamp_at(minutes=10)),
        (datetime(2026, 3, 29, 2, 26), datetime(2026, 3, 29, 2, 30)),
        (datetime(1969, 12, 31, 23, 54, 59, 500_000), datetime(1969, 12, 31, 23, 50)),
    ],
)
def test_with_tick_rounds_half_up_to_nearest_interval(spark, ts, nearest):
    assert (
        clock.with_tick(
            spark.range(1).select(clock.timestamp_literal(ts).alias("ts"))
        ).first()["tick"]
        == nearest
    )


def test_run_id_round_trip_and_date_key_parsing(evaluate):
    dst_gap_ts = clock.timestamp_literal(datetime(2026, 3, 29, 2, 5, 59))
    assert evaluate(clock.run_id(dst_gap_ts)) == ["20260329_0205"]
    assert clock.run_start("20260329_0205") == datetime(2026, 3, 29, 2, 5)
    keys = ["20260601", "20260631", "2026-06-01", "20260601\n", "2026061", None]
    assert (
        evaluate(*(clock.parse_date_key(lit(key)) for key in keys))
        == [date(2026, 6, 1)] + [None] * 5
    )


def test_asset_ids_are_zero_padded_without_truncation(evaluate):
    numbers = [lit(number).cast("int") for number in (1, 104, None)]
    assert evaluate(*map(labels.rack_id, numbers)) == ["rack_01", "rack_104", None]
    assert evaluate(
        *(
            labels.extract_asset_number(lit(text))
            for text in ("rack_11", "rack_1 ", "r2d")
        )
    ) == [11, None, None]


def test_module_and_sensor_labels(evaluate):
    modules = [lit("battery_module_03"), lit("battery_module_10")]
    assert evaluate(*map(labels.module_label, modules)) == ["bat3", "battery_module_10"]
    assert evaluate(*(labels.global_module_id(lit("rack_01"), m) for m in modules)) == [
        "Rack 01bat3",
        "Rack 01bat10",
    ]
    assert (
        labels.format_sensor_label("ambient_temp_sensor_05_c_low_anomaly")
        == "S_05_LOW_ANOMALY"
    )


def test_title_case_matches_python_str_title(evaluate):
    texts = ["RACK 02 ", "a1b-c  d", " éa'ß", ""]
    assert evaluate(*(labels.title_case(lit(text)) for text in texts)) == [
        text.title() for text in texts
    ]


def test_format_with_unit_matches_python_rounding(spark):
    numbers = [n / 1000 for n in range(-1500, 1500, 5)] + [1234567.125, -0.0]
    df = spark.range(1).select(explode(lit(numbers)).alias("x"))
    formatted_rows = df.select(
        *(labels.format_with_unit("x", decimals, "kW") for decimals in range(3))
    ).collect()
    assert [tuple(row) for row in formatted_rows] == [
        (f"{x:.0f} kW", f"{x:.1f} kW", f"{x:.2f} kW") for x in numbers
    ]


def test_clamp_preserves_null(evaluate):
    voltages = [lit(value).cast("double") for value in (2.0, 3.7, 5.0, None)]
    assert evaluate(
        *(numeric.clamp(value, *physics.VOLTAGE_LIMITS_V) for value in voltages)
    ) == [2.5, 3.7, 4.2, None]


def test_physics_models_with_default_and_custom_parameters(evaluate):
    variation = physics.ManufacturingVariation().of(lit(1), lit(1))
    assert evaluate(
        variation, physics.VoltageModel().resistance(variation)
    ) == pytest.approx([0.758, 0.014548])
    assert evaluate(
        *(physics.SocProfile().soc(lit(hour)) for hour in (0, 7, 16, 22, 23))
    ) == pytest.approx([40, 40, 85, 30, 30])
    clear_sky_models = [
        physics.ClearSkyModel(),
        physics.ClearSkyModel(peak_w_m2=500),
        physics.ClearSkyModel(sunrise_hour=12),
    ]
    assert evaluate(
        *(model.irradiance(lit(12)) for model in clear_sky_models)
    ) == pytest.approx([900, 500, 0])
