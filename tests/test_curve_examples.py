"""Test the reference-curve and dashboard queries against hand-computed results, each covering a null and a boundary value."""

import math
from datetime import timedelta

from pytest import approx

from tests.landing import BASE_DATE, timestamp_at
from voltyard.sources.feeds import (
    AMBIENT_SENSORS,
    BATTERY,
    ENVIRONMENT,
    FORECASTS,
    INSPECTIONS,
    INVERTER,
    PRICES,
    WEATHER_MEASURES,
)

NEXT_DAY = BASE_DATE + timedelta(1)
SENSORS = ["S_01", "S_02", "S_03", "S_04_HIGH_ANOMALY", "S_05_LOW_ANOMALY"]


def approx_rows(rows, tolerance=1e-9):
    return [
        tuple(
            approx(value, abs=tolerance) if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    ]


def rows_of(columns, *rows):
    return [dict(zip(columns, row)) for row in rows]


def test_thermal_step_predicts_from_previous_reading_within_same_day(landing, answer):
    # Rack 1, module 1: v = 4.758 mod 1 = 0.758, so R = 0.014548 and k = 0.013032; a 10 A current adds 0.07274 C.
    # Ambient is 21.5 at 08:00 and 20:00, 28 at 14:00 and 15 at 02:00. Each day starts 1 + 1.5 v = 2.137 above ambient.
    readings = [
        (timestamp_at(hours=7, minutes=55), 10.0, 24.0),
        (timestamp_at(hours=14), 0.0, math.nan),
        (timestamp_at(hours=20), 10.0, 30.0),
    ]
    readings += [
        (timestamp_at(hours=26), -10.0, 17.0),
        (timestamp_at(hours=32), None, 20.0),
    ]
    rows = rows_of(("ts", "rack_total_current_a", "module_temperature_c"), *readings)
    landing.add(BATTERY, [*rows, rows[0] | {"rack_id": "spare"}])
    assert answer(
        "thermal_step_residual", "tick", "previous_c", "expected_c", "residual_c"
    ) == approx_rows(
        [
            (timestamp_at(hours=8), 23.637, 23.681890616, 0.318109384),
            (timestamp_at(hours=14), 24.0, 24.052128, None),
            (timestamp_at(hours=20), None, None, None),
            (timestamp_at(hours=26), 17.137, 17.181890616, -0.181890616),
            (timestamp_at(hours=32), 17.0, None, None),
        ]
    )


def test_dispatch_current_averages_modules_and_scales_schedule_except_for_rack_one(
    landing, answer
):
    # The scheduled current is -79.99997 A at 12:30 and 115 - 80 exp(-7.84) = 114.96851 A at 19:30.
    noon = timestamp_at(hours=12, minutes=25)
    evening = timestamp_at(hours=19, minutes=34, seconds=59)
    readings = [
        ("rack_01", "a", noon, -70.0),
        ("rack_01", "b", noon, -84.0),
        ("rack_01", "c", noon, None),
    ]
    readings += [
        ("rack_01", "a", evening, 110.96851),
        ("rack_01", "a", timestamp_at(), None),
        ("rack_11", "a", noon, -80.0),
    ]
    landing.add(
        BATTERY,
        rows_of(
            ("rack_id", "battery_module_id", "ts", "rack_total_current_a"), *readings
        ),
    )
    expected = [
        ("rack_01", BASE_DATE, 2, -0.5, math.sqrt(12.5), 4.0),
        ("rack_11", BASE_DATE, 1, -3.2, 3.2, 3.2),
    ]
    assert answer("dispatch_current_residual") == approx_rows(expected, 1e-4)


def test_scheduled_power_is_four_kilowatts_per_ampere(landing, answer):
    # At 10:00 the Gaussian charging curve is at 1 / e of its peak; fractional seconds are ignored.
    timestamps = [
        timestamp_at(),
        timestamp_at(hours=10, microseconds=999_999),
        timestamp_at(hours=12.5),
        timestamp_at(hours=19.5),
    ]
    landing.add(
        INVERTER,
        rows_of(
            ("ts", "active_power_output_mw"),
            *zip(timestamps, (0.1, 0.0, None, 0.5)),
            (None, 9.0),
        ),
    )
    expected = [
        (0.1, 0.0, 0.1),
        (0.0, -0.117721, 0.117721),
        (None, -0.32, None),
        (0.5, 0.459874, 0.040126),
    ]
    assert answer("dispatch_power_residual") == approx_rows(
        [(ts, *metrics) for ts, metrics in zip(timestamps, expected)], 1e-6
    )


def test_offset_sensor_has_bias_and_stuck_sensor_has_zero_stddev(landing, answer):
    # The expected ambient temperature is 22 at 03:30, 24.5 at 09:30 and 27 at 15:30.
    readings = [
        (timestamp_at(hours=3.5), 22.0, None, None, 30.0, -6.5),
        (timestamp_at(hours=9.5), 24.5, 25.0, math.nan, 32.5, -6.5),
    ]
    readings += [
        (timestamp_at(hours=15.5), *[99.0] * 5),
        (timestamp_at(hours=15.5), 27.0, None, None, 35.0, -6.5),
    ]
    landing.add(ENVIRONMENT, rows_of(("ts", *AMBIENT_SENSORS), *readings))
    expected = [
        (3, 0.0, 2.5),
        (1, 0.5, None),
        (0, None, None),
        (3, 8.0, 2.5),
        (3, -31.0, 0.0),
    ]
    assert answer("ambient_sensor_bias") == approx_rows(
        [(sensor, *stats) for sensor, stats in zip(SENSORS, expected)]
    )


def test_clamps_expected_efficiency_but_not_measured_efficiency(landing, answer):
    # The expected efficiency is 99.2 at 0 MW and 97.2 at 5 MW; at 10 MW, 91.2 is clamped to the lower bound of 95.
    readings = [
        (timestamp_at(), 0.0, 101.2),
        (timestamp_at(hours=1), -5.0, 96.2),
        (timestamp_at(days=1, microseconds=-1), 10.0, 91.0),
    ]
    readings += [
        (timestamp_at(hours=2), None, 50.0),
        (timestamp_at(hours=3), 1.0, math.nan),
        (timestamp_at(days=1), 2.5, 98.7),
    ]
    landing.add(
        INVERTER,
        rows_of(
            ("ts", "active_power_output_mw", "inverter_efficiency_percent"), *readings
        ),
    )
    expected = [
        (BASE_DATE, 3, 291.4 / 3, -1.0, -4.0, 2.0),
        (NEXT_DAY, 1, 98.7, 0.0, 0.0, 0.0),
    ]
    assert answer("inverter_efficiency_residual") == approx_rows(expected)


def test_irradiance_truncates_timestamps_and_expects_daylight_strictly_between_6_and_18(
    landing, answer
):
    end_of_day = timestamp_at(days=1, microseconds=-1)
    readings = [
        (timestamp_at(hours=6, microseconds=9), -1.0),
        (timestamp_at(hours=8), None),
        (timestamp_at(hours=12), 800.0),
        (timestamp_at(hours=18), 5.0),
    ]
    landing.add(
        ENVIRONMENT,
        rows_of(
            ("ts", "max_solar_radiation_w_m2"),
            *readings,
            (end_of_day, 0.0),
            (None, 1.0),
        ),
    )
    columns = (
        "op_date",
        "hour_start",
        "minute_start",
        "decimal_hour",
        "expected_w_m2",
        "residual_w_m2",
    )
    assert answer("irradiance_residual", *columns) == approx_rows(
        [
            (BASE_DATE, timestamp_at(hours=6), timestamp_at(hours=6), 6.0, 0.0, -1.0),
            (BASE_DATE, timestamp_at(hours=8), timestamp_at(hours=8), 8.0, 450.0, None),
            (
                BASE_DATE,
                timestamp_at(hours=12),
                timestamp_at(hours=12),
                12.0,
                900.0,
                -100.0,
            ),
            (BASE_DATE, timestamp_at(hours=18), timestamp_at(hours=18), 18.0, 0.0, 5.0),
            (
                BASE_DATE,
                timestamp_at(hours=23),
                timestamp_at(hours=23, minutes=59),
                24 - 1 / 3600,
                0.0,
                0.0,
            ),
        ]
    )


def test_quality_report_counts_nulls_before_imputation_and_out_of_range_values_after(
    landing, answer
):
    # After imputation the temperatures are 50, 50, 52, 54, -40, -40, of which two are out of range.
    hourly_forecasts = [
        (timestamp_at(hours=n), temperature, None, 1.0, 1.0)
        for n, temperature in enumerate([None, 50, math.nan, 54, -40, None])
    ]
    rows_with_nulls = rows_of(
        ("ts", *WEATHER_MEASURES), *hourly_forecasts, hourly_forecasts[0]
    )
    landing.add(
        FORECASTS,
        [
            *rows_with_nulls,
            dict.fromkeys(WEATHER_MEASURES, 50.0)
            | {"ts": timestamp_at(), "pulled_at": timestamp_at(hours=1)},
        ],
    )
    assert answer("forecast_quality_report") == [
        (timestamp_at(minutes=15), 6, 3, 6, 0, 0, True, 1, 2, True),
        (timestamp_at(hours=1), 1, 0, 0, 0, 0, False, 0, 0, False),
    ]


def test_asset_catalog_sorts_labels_lexicographically_and_keeps_ids_with_same_label(
    landing, answer
):
    module_03 = "battery_module_03"
    module_10 = "battery_module_10"
    ids = [
        ("rack_01", module_03),
        ("rack_01", module_03),
        ("rack_01", module_10),
        ("RACK_01", module_03),
        (None, module_10),
        ("rack_09", None),
    ]
    landing.add(BATTERY, rows_of(("rack_id", "battery_module_id"), *ids))
    columns = (
        "seq",
        "rack_id",
        "module_label",
        "global_module_id",
        "site_racks",
        "rack_modules",
    )
    assert answer("asset_catalog", *columns) == [
        (1, "rack_01", module_10, "Rack 01bat10", 2, 2),
        (2, "RACK_01", "bat3", "Rack 01bat3", 2, 1),
        (3, "rack_01", "bat3", "Rack 01bat3", 2, 2),
    ]


def test_advice_severity_is_case_sensitive_and_prioritizes_warning_over_success(
    landing, answer
):
    inspections = [
        (timestamp_at(hours=2), 1, 10, "DISCHARGE at RISK"),
        (timestamp_at(), 104, 0, "reCHARGE"),
        (timestamp_at(), None, 9, "risk of charge"),
    ]
    inspections += [
        (timestamp_at(hours=1), 2, None, None),
        (timestamp_at(hours=3), 99, 100, "ARBITRAGE"),
    ]
    landing.add(
        INSPECTIONS,
        rows_of(("inspected_at", "rack_no", "module_no", "advice"), *inspections),
    )
    assert answer(
        "inspection_advice_severity",
        "action_no",
        "rack_id",
        "battery_module_id",
        "severity",
    ) == [
        (1, "rack_104", "battery_module_00", "success"),
        (2, None, "battery_module_09", "info"),
        (3, "rack_02", None, "info"),
        (4, "rack_01", "battery_module_10", "warning"),
        (5, "rack_99", "battery_module_100", "success"),
    ]


def test_metric_series_preserves_timestamps_and_nulls_and_uses_latest_pulls(
    landing, answer
):
    readings = [
        (timestamp_at(minutes=-5), 9.0, 99.0),
        (timestamp_at(seconds=299), 3.5, math.nan),
        (timestamp_at(minutes=5), 3.6, 25.0),
    ]
    landing.add(
        BATTERY, rows_of(("ts", "module_voltage_v", "module_temperature_c"), *readings)
    )
    prices = [
        (timestamp_at(), timestamp_at(hours=1), 70.0),
        *[(timestamp_at(hours=1), timestamp_at(), -5.0)] * 2,
    ]
    landing.add(PRICES, rows_of(("pulled_at", "ts", "price_eur_mwh"), *prices))
    hourly_forecasts = [
        (timestamp_at(), 10.0, 25.0, 600.0, 200.0),
        (timestamp_at(hours=1), None, None, 600.0, 200.0),
    ]
    landing.add(FORECASTS, rows_of(("ts", *WEATHER_MEASURES), *hourly_forecasts))
    assert answer("metric_series", "metric", "ts", "rack_id", "metric_value") == [
        ("estimated_power_kw", timestamp_at(), "", 60.0),
        ("estimated_power_kw", timestamp_at(hours=1), "", None),
        ("module_temperature_c", timestamp_at(seconds=299), "rack_01", None),
        ("module_temperature_c", timestamp_at(minutes=5), "rack_01", 25.0),
        ("module_voltage_v", timestamp_at(seconds=299), "rack_01", 3.5),
        ("module_voltage_v", timestamp_at(minutes=5), "rack_01", 3.6),
        ("price_eur_mwh", timestamp_at(), "", -5.0),
        ("temperature_2m", timestamp_at(), "", 10.0),
        ("temperature_2m", timestamp_at(hours=1), "", None),
    ]


def test_unpivot_emits_five_rows_per_reading_including_duplicates_and_null_timestamps(
    landing, answer
):
    duplicate_reading = (1, timestamp_at(), 21.0, None, math.nan, 29.2, -6.5)
    landing.add(
        ENVIRONMENT,
        rows_of(
            ("reading_id", "ts", *AMBIENT_SENSORS),
            duplicate_reading,
            duplicate_reading,
            (2, None, 0.0),
        ),
    )
    expected_duplicates = [
        (1, timestamp_at(), *sensor_value)
        for sensor_value in zip(SENSORS, (21.0, None, None, 29.2, -6.5))
        for _ in range(2)
    ]
    assert answer("unpivot_sensors") == expected_duplicates + [
        (2, None, *sensor_value) for sensor_value in zip(SENSORS, (0.0, *[None] * 4))
    ]
