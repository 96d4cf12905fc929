"""Tests for queries on small inputs against hand-computed expected values."""

import math

import pytest
from pyspark.sql.functions import col
from pytest import approx

from tests.landing import BASE_DATE, timestamp_at, make_forecast_body, tick, values
from tests.odd_fleet import INVALID_BODIES
from tests.plan_record import recorded_plans
from voltyard.operators import anomalies, assets, energy, market, weather
from voltyard.plans import dashboard, inputs
from voltyard.plans.catalog import QUERIES
from voltyard.sources.feeds import (
    BATTERY,
    ENVIRONMENT,
    FORECASTS,
    INVERTER,
    PAYLOADS,
    PRICES,
    SCANS,
)
from voltyard.sources.schema import InvalidInputError


@pytest.fixture
def run(spark, landing):
    return lambda name, **options: QUERIES[name](spark, landing.path, **options)


def make_series(column, numbers, step=tick, **common_fields):
    return [
        {"ts": step(index), column: number, **common_fields}
        for index, number in enumerate(numbers)
    ]


def hour(number):
    return timestamp_at(hours=number)


@pytest.mark.parametrize(
    ("powers", "figures"),
    [
        ([-2.0, 1.8], (1.8, 2.0, 90.0)),
        ([1.0, None, math.nan], (1.0, 0.0, 0.0)),
        ([-1.0, 2.0], (2.0, 1.0, 200.0)),
    ],
)
def test_energy_and_round_trip_efficiency(landing, run, powers, figures):
    landing.add(INVERTER, make_series("active_power_output_mw", powers))
    result_df = run("energy_and_rte", interval_minutes=60)
    assert values(
        result_df, "total_discharged_mwh", "total_charged_mwh", "rte_percent"
    ) == [approx(figures)]


def test_energy_is_zero_for_empty_input_without_grouping_keys(spark, landing):
    landing.add(INVERTER, [])
    assert tuple(
        energy.energy_and_rte(inputs.inverter(spark, landing.path), keys=()).first()
    ) == (0, 0.0, 0.0, 0.0)


def test_correction_replaces_entire_reading(landing, run):
    landing.add(INVERTER, make_series("active_power_output_mw", [-6.0, 6.0, 3.0]))
    landing.add(INVERTER, make_series("active_power_output_mw", [-12.0, None]))
    assert values(run("state_of_energy"), "soe_mwh", by=["ts"]) == approx(
        [2.0, 2.0, 1.5]
    )


def test_inverter_curve_fit_recovers_default_coefficients(landing, run):
    landing.add(
        INVERTER,
        [
            {
                "ts": tick(n),
                "active_power_output_mw": n / 3,
                "inverter_efficiency_percent": 99.2 - 2 * (n / 15) ** 2,
            }
            for n in range(-9, 12)
        ],
    )
    assert values(
        run("inverter_curve_fit"), "peak_percent", "load_loss", "rmse_percent"
    ) == [approx((99.2, 2, 0))]


def test_jitter_splits_temperature_delta_by_timestamp_but_not_by_tick(landing, run):
    samples = [
        (timestamp_at(), 25.0),
        (timestamp_at(), 28.5),
        (timestamp_at(), 24.0),
        (timestamp_at(seconds=-5), 18.5),
    ]
    landing.add(
        BATTERY,
        [
            {
                "ts": ts,
                "battery_module_id": f"m{temp_c}",
                "module_temperature_c": temp_c,
            }
            for ts, temp_c in samples
        ],
    )
    assert values(run("temperature_delta"), "delta_t_c") == [0.0, 4.5]
    assert values(run("thermal_risk_bands"), "op_date", "delta_t_c", "risk_band") == [
        (BASE_DATE, 10.0, "concern")
    ]


def test_thermal_anomalies_flags_only_outlier_battery(landing, run):
    normal_rows = [{"battery_id": f"bat_{n}", "temperature": 25.0} for n in range(20)]
    landing.add(
        SCANS,
        [
            row | {"ts": timestamp_at()}
            for row in [*normal_rows, {"battery_id": "bat_99", "temperature": 42.0}]
        ],
    )
    landing.add(
        SCANS,
        [{"ts": timestamp_at(minutes=1), "battery_id": "alone", "temperature": 90.0}],
    )
    scored_df = run("thermal_anomalies")
    assert values(
        scored_df.filter("is_thermal_anomaly"), "battery_id", anomalies.Z_SCORE_COLUMN
    ) == [("bat_99", approx(21**0.5))]
    assert values(
        scored_df.filter("battery_id = 'alone'"),
        anomalies.Z_SCORE_COLUMN,
        "is_thermal_anomaly",
    ) == [(None, False)]
    assert (
        run("thermal_anomalies", threshold_sigma=5)
        .filter("is_thermal_anomaly")
        .isEmpty()
    )


def test_thermal_anomalies_flags_nothing_without_temperature_column(spark):
    assert tuple(anomalies.thermal_anomalies(spark.range(1)).first()) == (0, 0.0, False)


def test_fitted_resistance_overrides_default(landing, run):
    points = [(-20.0, 3.8), (10.0, 3.5), (40.0, 3.2), (5.0, 3.55), (200.0, 2.5)]
    landing.add(
        BATTERY,
        [
            {
                "ts": tick(n),
                "rack_total_current_a": amps,
                "module_voltage_v": volts,
                "soc_percent": 50.0,
            }
            for n, (amps, volts) in enumerate(points)
        ],
    )
    landing.add(BATTERY, [{"ts": timestamp_at(), "site_id": 2}])
    fit_df = run("internal_resistance_fit")
    assert values(
        fit_df, "samples", "resistance_ohm", "open_circuit_v", "r_squared"
    ) == [approx((3, 0.01, 3.6, 1))]
    residuals_df = run("voltage_residual", resistances=fit_df)
    assert values(residuals_df.filter("site_id = 1"), "residual_v") == approx([0] * 5)
    assert values(residuals_df.filter("site_id = 2"), "resistance_ohm") == approx(
        [0.014548]
    )


def test_thermal_model_fit_recovers_coefficients_across_midnight(landing, run):
    temperature, rows = 30.0, []
    for n in range(-20, 20):
        current = 60 * math.sin(n)
        temperature += 0.0005 * current**2 - 0.1 * (temperature - 22) + 0.3
        rows.append(
            {
                "ts": tick(n),
                "rack_total_current_a": current,
                "module_temperature_c": temperature,
            }
        )
    landing.add(BATTERY, rows)
    landing.add(
        ENVIRONMENT,
        [{"ts": tick(n), "ambient_temp_sensor_01_c": 22.0} for n in range(-20, 20)],
    )
    fit_rows = values(
        run("thermal_model_fit"), "samples", "heating", "cooling", "offset_c", "rmse_c"
    )
    assert fit_rows == [approx((39, 0.0005, 0.1, 0.3, 0))]


@pytest.mark.parametrize(
    ("prices", "thresholds", "signals"),
    [
        ([-10.0, 50.0, 350.0], (14, 230), ["CHARGE", "HOLD", "DISCHARGE"]),
        ([40.0, 40.0, 40.0, None], (40, 40), ["CHARGE", "CHARGE", "CHARGE", "HOLD"]),
    ],
)
def test_price_thresholds_and_signals(spark, landing, run, prices, thresholds, signals):
    landing.add(PRICES, make_series("price_eur_mwh", prices, hour))
    assert values(run("price_thresholds"), "low_threshold", "high_threshold") == [
        approx(thresholds)
    ]
    assert (
        values(
            market.with_price_signals(inputs.load_price_pulls(spark, landing.path)),
            "recommendation",
            by=["ts"],
        )
        == signals
    )


def test_fill_gaps_interpolates_by_row_position_and_is_idempotent(landing, run):
    landing.add(
        FORECASTS,
        make_series(
            "temperature_2m",
            [None, 10.0, math.nan, None, 16.0, None],
            lambda n: hour(n * n),
        ),
    )
    filled_df = run("fill_forecast_gaps")
    assert values(filled_df, "temperature_2m", "filled_values", by=["ts"]) == [
        *[(10, 1), (10, 0), (12, 1)],
        *[(14, 1), (16, 0), (16, 1)],
    ]
    assert values(
        weather.fill_gaps(filled_df),
        "temperature_2m",
        "cloudcover_percent",
        "filled_values",
    ) == [(temperature, None, 0) for temperature in (10, 10, 12, 14, 16, 16)]


def test_weather_outlook_requires_solar_estimate_columns(spark, landing, run):
    solar_fields = {
        "direct_radiation_w_m2": 600.0,
        "diffuse_radiation_w_m2": 200.0,
        "cloudcover_percent": 25.0,
    }
    landing.add(FORECASTS, make_series("temperature_2m", [20.25], hour, **solar_fields))
    outlook_rows = values(
        run("weather_outlook"), "temp_text", "solar_text", "power_text"
    )
    assert outlook_rows == [("20.2 °C", "800 W/m²", "60.0 kW")]
    with pytest.raises(InvalidInputError, match="global_radiation, estimated_power_kw"):
        weather.outlook(FORECASTS.read(spark, landing.path))


@pytest.mark.parametrize(
    ("prices", "temperature", "radiation", "fired", "hidden"),
    [
        (
            [-10.0, 50.0, 350.0],
            35.0,
            800.0,
            ["REC_01", "REC_02", "REC_03", "REC_06", "REC_08"],
            True,
        ),
        ([0.0, 200.0], 30.0, 700.0, ["REC_05"], False),
        ([None], 30.1, 900.0, ["REC_06"], False),
    ],
)
def test_strategy_rules_fire_in_priority_order(
    landing, run, prices, temperature, radiation, fired, hidden
):
    landing.add(PRICES, make_series("price_eur_mwh", prices, hour))
    solar_fields = {"direct_radiation_w_m2": radiation, "diffuse_radiation_w_m2": 0.0}
    landing.add(
        FORECASTS,
        make_series("temperature_2m", [15.0, temperature], hour, **solar_fields),
    )
    assert (
        values(run("strategy_recommendations"), "code", by=["action_no"]) == fired[:2]
    )
    assert values(run("strategy_rule_history"), "fired_codes", "warning_hidden") == [
        (",".join(fired), hidden)
    ]


def test_payload_validation_classifies_each_error_type(landing, run):
    cases = [
        (verdict, 200, body)
        for verdict, bodies in INVALID_BODIES.items()
        for body in bodies
    ]
    valid_body = make_forecast_body([None])
    cases += [
        ("http_error", 400, valid_body),
        ("http_error", None, valid_body),
        ("ok", 399, valid_body),
    ]
    cases += [
        ("bad_json", 200, body)
        for body in (
            valid_body.replace('"', "'"),
            valid_body.replace("null", "NaN"),
            valid_body + ",1]",
        )
    ]
    landing.add(
        PAYLOADS, [{"http_status": status, "body": body} for _, status, body in cases]
    )
    assert values(run("check_forecast_payloads"), "verdict", by=["payload_id"]) == [
        verdict for verdict, _, _ in cases
    ]


@pytest.mark.parametrize("duplicates_allowed", ["false", "true"])
def test_decode_handles_duplicate_json_keys_and_large_offset_regardless_of_session_config(
    spark, landing, duplicates_allowed
):
    valid_body = make_forecast_body([1.0], other="here")
    bodies = [
        valid_body.replace('"here"', '{"a":1,"a":2},"other":3'),
        '{"meta":{"a":1,"a":2},"meta":0,' + valid_body[1:],
    ]
    landing.add(
        PAYLOADS,
        [{"body": body} for body in (*bodies, valid_body.replace("7200", str(2**32)))],
    )
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", duplicates_allowed)
    decoded_df = QUERIES["decode_forecast"](session, landing.path)
    assert values(decoded_df, "ts_utc", by=["payload_id"]) == [
        timestamp_at(hours=-2),
        timestamp_at(hours=-2),
        timestamp_at(seconds=-(2**32)),
    ]


def test_site_dashboard_applies_site_and_asset_filters(spark, landing):
    landing.add(
        ENVIRONMENT,
        [
            {
                "ts": timestamp_at(),
                "ambient_temp_sensor_01_c": 21.0,
                "ambient_temp_sensor_02_c": 99.0,
            }
        ],
    )
    landing.add(INVERTER, make_series("active_power_output_mw", [-6.0, 3.0]))
    landing.add(
        BATTERY,
        [
            {"ts": timestamp_at(seconds=-5), "rack_id": rack}
            for rack in ("rack_01", "rack_02")
        ],
    )

    def get_metrics(site=1, **selection):
        dashboard_df = dashboard.site_dashboard(
            spark, landing.path, site, BASE_DATE, **selection
        )
        return values(
            dashboard_df, "status", "max_ambient_c", "rte_percent", "battery_readings"
        )

    assert get_metrics() == [("ok", 21.0, 50.0, 2)]
    assert get_metrics(
        racks=["rack_02", "rack_02"], modules=["Rack 01bat1", "Rack 02bat1"]
    ) == [("ok", 21.0, 50.0, 1)]
    assert get_metrics(racks=[]) == [("no_assets", None, None, None)]
    assert get_metrics(site=2) == [("no_data", None, None, None)]


def test_hardware_filter_keeps_all_by_default_and_nothing_for_an_empty_list(
    spark, landing
):
    landing.add(BATTERY, [{"rack_id": rack} for rack in ("rack_01", "rack_02")])
    df = BATTERY.read(spark, landing.path)
    selections = [
        {},
        {"racks": []},
        {"racks": ["rack_02"]},
        {"modules": ["Rack 01bat1"]},
    ]
    filtered_rack_ids = [
        values(assets.filter_hardware(df, **selection), "rack_id")
        for selection in selections
    ]
    assert filtered_rack_ids == [["rack_01", "rack_02"], [], ["rack_02"], ["rack_01"]]


def test_available_dates_is_empty_without_landed_files(run):
    assert run("available_dates").collect() == []


def test_daily_load_fails_if_any_feed_is_missing(landing, run):
    landing.add(ENVIRONMENT, [{"ts": timestamp_at()}])
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run("load_daily_telemetry")


def test_date_and_site_filters_are_pushed_down_to_parquet_scan(
    spark, small_fleet, capsys
):
    with recorded_plans() as plans:
        dashboard.site_dashboard(spark, small_fleet, 7, BASE_DATE)
    assert any("GreaterThanOrEqual(ts,2026-05-31T23:55)" in plan for _, plan in plans)
    QUERIES["energy_and_rte"](spark, small_fleet).filter(col("site_id") == 7).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(site_id,7)" in plan
    assert "reactive_power_mvar" not in plan
