"""Check market, energy, weather and maintenance queries against hand-computed results: ties, gaps, midnight and nulls."""

import math
from datetime import date, timedelta

from pytest import approx

from tests.landing import BASE_DATE, timestamp_at, tick
from voltyard.sources.feeds import (
    BATTERY,
    ENVIRONMENT,
    FORECASTS,
    INSPECTIONS,
    INSTALLATIONS,
    INVERTER,
    MODULE_LOG,
    PRICES,
    SITE_LOG,
)

NEXT_DAY = BASE_DATE + timedelta(days=1)


def hour(offset):
    return timestamp_at(hours=offset)


def make_power_rows(power_by_tick, **common_fields):
    return [
        {"ts": tick(offset), "active_power_output_mw": power, **common_fields}
        for offset, power in power_by_tick.items()
    ]


def prices(price_by_hour, **common_fields):
    return [
        {"ts": hour(offset), "price_eur_mwh": price, **common_fields}
        for offset, price in price_by_hour.items()
    ]


def make_radiation_forecast(pulled_hour, radiation_by_hour):
    """Build direct radiation forecast rows with 50% cloud cover, which yield 1 kW per 20 W/m^2."""
    common_fields = {
        "pulled_at": hour(pulled_hour),
        "diffuse_radiation_w_m2": 0.0,
        "cloudcover_percent": 50.0,
    }
    return [
        {"ts": hour(offset), "direct_radiation_w_m2": radiation, **common_fields}
        for offset, radiation in radiation_by_hour.items()
    ]


def make_irradiance_rows(irradiance_by_tick):
    return [
        {"ts": tick(offset), "max_solar_radiation_w_m2": irradiance}
        for offset, irradiance in irradiance_by_tick.items()
    ]


def test_signal_compliance_uses_signal_as_of_reading_time(landing, answer):
    landing.add(PRICES, prices({0: 10.0, 1: 20.0, 2: 90.0}, pulled_at=tick(1)))
    landing.add(PRICES, prices({1: 99.0, 2: None, 3: 5.0}, pulled_at=tick(7)))
    landing.add(
        INVERTER,
        make_power_rows(
            {0: -1.0, 1: -1.0, 2: 1.0, 3: None, 6: 0.0, 7: 1.0, 12: -1.0, 24: 1.0}
        ),
    )
    assert answer("signal_compliance") == [
        (BASE_DATE, "CHARGE", 1, 1, 0, 0.5),
        (BASE_DATE, "DISCHARGE", 0, 1, 0, 1.0),
        (BASE_DATE, "HOLD", 1, 0, 1, 0.5),
        (BASE_DATE, "NONE", 1, 1, 0, None),
    ]


def test_backtest_carries_state_of_charge_across_days_months_and_gaps(landing, answer):
    flat_prices = {day * 24 + offset: 10.0 for day in (-1, 0) for offset in range(3)}
    landing.add(
        PRICES,
        prices(flat_prices | {2400: 100.0, 2401: math.nan, 2402: 100.0, 2403: 20.0}),
    )
    assert answer("signal_backtest") == [
        (date(2026, 5, 31), 3, 0, 0, -30.0, 3),
        (BASE_DATE, 1, 0, 2, -10.0, 4),
        (date(2026, 9, 9), 1, 2, 0, 160.0, 3),
    ]


def test_best_trade_sells_later_on_same_day_and_breaks_ties_by_earliest_hour(
    landing, answer
):
    landing.add(
        PRICES, prices({0: 500.0, 1: 10.0, 2: 10.0, 3: None, 4: 100.0, 5: 100.0})
    )
    landing.add(PRICES, prices({24: 900.0, 25: 100.0, 48: 1.0}))
    assert answer("best_arbitrage_trade") == [
        (BASE_DATE, hour(1), hour(4), 10.0, 100.0, 80.0, True),
        (NEXT_DAY, hour(24), hour(25), 900.0, 100.0, -810.0, False),
    ]


def test_revenue_and_spread_capture_use_last_known_price(landing, answer):
    landing.add(PRICES, prices({0: 50.0, 1: 100.0, 2: 200.0}))
    landing.add(PRICES, prices({0: -10.0, 1: math.nan}, pulled_at=hour(9)))
    landing.add(
        INVERTER,
        make_power_rows(
            {0: -6.0, 5: -6.0, 6: 18.0, 7: None, 18: 6.0, 19: -12.0, 144: 0.0}
        ),
    )
    assert answer("arbitrage_revenue") == [
        (BASE_DATE, 3.0, 2.0, 300.0, -20.0, 320.0, 3.0),
        (NEXT_DAY, *[0.0] * 6),
    ]
    assert answer("spread_capture") == [
        (BASE_DATE, -10.0, 100.0, 100.0, 190.0, approx(100 * 100 / 190))
    ]


def test_price_history_creates_version_for_reverted_price_and_ignores_nulls(
    landing, answer
):
    for pulled_hour, price in enumerate([5.0, None, 5.0, 7.0, 5.0]):
        landing.add(PRICES, prices({20: price}, pulled_at=hour(pulled_hour)) * 2)
    assert answer("price_revision_history") == [
        (hour(20), 1, 5.0, hour(0), hour(3), False, 2),
        (hour(20), 2, 7.0, hour(3), hour(4), False, 1),
        (hour(20), 3, 5.0, hour(4), None, True, 1),
    ]


def test_outage_spans_midnight_but_ends_at_gap_or_null(landing, answer):
    grid_ok_by_tick = {143: 0, 144: 0, 145: None, 146: 0, 148: 0, 149: 1, 150: 0}
    landing.add(
        ENVIRONMENT,
        [
            {"ts": tick(offset), "grid_condition_ok": flag}
            for offset, flag in grid_ok_by_tick.items()
        ],
    )
    landing.add(
        INVERTER,
        make_power_rows({142: 60.0, 143: 6.0, 144: -12.0, 144.5: 6.0, 145: 60.0}),
    )
    assert answer("grid_outages") == [
        (tick(143), tick(144), 20, tick(149), 2.0, 2.0),
        (tick(146), tick(146), 10, tick(149), 0.0, 0.0),
        (tick(148), tick(148), 10, tick(149), 0.0, 0.0),
        (tick(150), tick(150), 10, None, 0.0, 0.0),
    ]


def test_completeness_counts_gaps_duplicates_late_ticks_and_days_without_data(
    landing, answer
):
    rows = [
        {"ts": timestamp_at(seconds=-5)},
        {"ts": timestamp_at(), "received_at": hour(5)},
        {"ts": tick(100), "received_at": hour(23)},
    ]
    landing.add(
        BATTERY,
        [
            *rows,
            {"ts": timestamp_at(days=3)},
            {"ts": timestamp_at(days=1), "battery_module_id": "other"},
        ],
    )
    assert [row[1:] for row in answer("telemetry_completeness")] == [
        ("battery_module_01", BASE_DATE, 2, 142, 99, 1, 1),
        ("battery_module_01", NEXT_DAY, 0, 144, 144, 0, 0),
        ("battery_module_01", BASE_DATE + timedelta(days=3), 1, 143, 143, 0, 0),
        ("other", NEXT_DAY, 1, 143, 143, 0, 0),
    ]


def test_power_irradiance_correlation_uses_only_matching_timestamps(landing, answer):
    landing.add(
        INVERTER, make_power_rows({0: 1.0, 1: 2.0, 2: 3.0, 3: 9.0, 144: 1.0, 145: 1.0})
    )
    landing.add(
        ENVIRONMENT,
        make_irradiance_rows({0: 10.0, 1: 30.0, 2: 20.0, 4: 5.0, 144: 1.0, 145: 2.0}),
    )
    actual = answer("power_vs_irradiance", "ts", "day_pairs", "day_correlation")
    assert actual == [
        *((tick(n), 3, approx(0.5)) for n in range(5)),
        (tick(144), 2, None),
        (tick(145), 2, None),
    ]


def test_single_hot_module_among_n_has_z_score_of_sqrt_n(landing, answer):
    for offset, module_count in {0: 16, 1: 9, 2: 10, 3: 1}.items():
        normal_rows = [
            {"ts": tick(offset), "rack_id": f"r{n}", "module_temperature_c": 25.0}
            for n in range(module_count - 1)
        ]
        landing.add(
            BATTERY,
            [
                *normal_rows,
                {
                    "ts": tick(offset) - timedelta(seconds=4),
                    "module_temperature_c": 45.0,
                },
            ],
        )
    assert answer("module_thermal_anomalies") == [
        (
            "rack_01",
            "battery_module_01",
            BASE_DATE,
            3,
            2,
            timestamp_at(),
            tick(2),
            approx(4),
        )
    ]


def test_risk_episode_uses_inclusive_threshold_and_reports_first_peak(landing, answer):
    for offset, spread in {142: 4.5, 143: 5.0, 144: 11.0, 145: 11.0, 147: 10.0}.items():
        for module_id, temperature in {
            "cool": 20.0,
            "warm": 20.0 + spread,
            "mute": None,
        }.items():
            landing.add(
                BATTERY,
                [
                    {
                        "ts": tick(offset),
                        "battery_module_id": module_id,
                        "module_temperature_c": temperature,
                    }
                ],
            )
    assert answer("thermal_risk_episodes") == [
        ("rack_01", tick(143), tick(145), 3, 11.0, tick(144), 2),
        ("rack_01", tick(147), tick(147), 1, 10.0, tick(147), 0),
    ]


def test_rte_rolling_window_spans_seven_calendar_days_despite_gaps(landing, answer):
    landing.add(
        INVERTER, make_power_rows({0: -600.0, 144: 510.0, 6 * 144: 90.0, 7 * 144: None})
    )
    assert [row[1:] for row in answer("rte_trend")] == [
        (1, 100.0, 0.0, 0.0, "below"),
        (2, 100.0, 85.0, 85.0, "on_target"),
        (3, 100.0, 100.0, 100.0, "above"),
        (3, 0.0, 100.0, 0.0, "no_charge"),
    ]


def test_cumulative_and_fleet_efficiencies_are_ratios_of_sums(landing, answer):
    landing.add(
        INVERTER,
        [
            *make_power_rows({-1: -60.0, 0: -180.0, 1: 90.0}),
            *make_power_rows({0: -60.0, 1: 90.0}, site_id=2),
        ],
    )
    assert answer("accumulated_energy") == [
        (date(2026, 5, 1), 10.0, 0.0, 0.0, 10.0, 0.0, 0.0, 0.0),
        (BASE_DATE, 10.0, 15.0, 150.0, 10.0, 15.0, 150.0, 75.0),
        (BASE_DATE, 30.0, 15.0, 50.0, 40.0, 15.0, 37.5, 75.0),
    ]


def test_pv_yield_fills_gaps_and_reports_previous_pull_for_same_day(landing, answer):
    landing.add(
        FORECASTS, make_radiation_forecast(1, {22: 200.0, 23: None, 24: 600.0}) * 2
    )
    landing.add(
        FORECASTS,
        [
            *make_radiation_forecast(2, {22: None}),
            *make_radiation_forecast(3, {22: 20.0, 24: 100.0}),
        ],
    )
    assert answer("pv_yield_history") == [
        (hour(1), BASE_DATE, 2, 30.0, 20.0, None),
        (hour(1), NEXT_DAY, 1, 30.0, 30.0, None),
        (hour(2), BASE_DATE, 0, None, None, 30.0),
        (hour(3), BASE_DATE, 1, 1.0, 1.0, None),
        (hour(3), NEXT_DAY, 1, 5.0, 5.0, 30.0),
    ]


def test_forecast_errors_are_bucketed_by_lead_time(landing, answer):
    landing.add(
        FORECASTS,
        make_radiation_forecast(
            0, {0: 999.0, 1: 110.0, 2: math.nan, 3: 999.0, 5: 30.0, 6: 105.0}
        )
        * 2,
    )
    landing.add(
        ENVIRONMENT,
        make_irradiance_rows(
            {6 * offset: None if offset == 3 else 100.0 for offset in range(7)}
        ),
    )
    assert answer("forecast_accuracy") == [
        (0, 2, -30.0, 40.0, 50.0),
        (6, 1, 5.0, 5.0, 5.0),
    ]


def test_power_balance_uses_latest_complete_forecast(landing, answer):
    landing.add(
        INVERTER, make_power_rows({0: -1.0, 1: None, 5: -2.0, 6: 1.0, 12: math.nan})
    )
    landing.add(
        FORECASTS,
        [
            *make_radiation_forecast(-1, {0: 200.0}),
            *make_radiation_forecast(4, {0: 400.0}),
            *make_radiation_forecast(5, {0: None}),
        ],
    )
    assert answer("site_power_balance") == [
        (hour(0), -1500.0, 20.0, -1480.0),
        (hour(1), 1000.0, None, None),
    ]


def test_metering_reconciliation_skips_ticks_with_missing_racks(landing, answer):
    currents = [
        (offset, rack_id, 100.0 * offset) for offset in (1, 2, 3) for rack_id in "ab"
    ] + [(4, "a", 400.0)]
    rows = [
        {"ts": tick(offset), "rack_id": rack_id, "rack_total_current_a": amps}
        for offset, rack_id, amps in currents
    ]
    landing.add(
        BATTERY,
        [row | {"battery_module_id": module_id} for row in rows for module_id in "xyz"],
    )
    landing.add(
        INVERTER,
        make_power_rows({offset: 0.01 + 0.16 * offset for offset in range(1, 5)}),
    )
    assert answer("metering_reconciliation") == [
        (BASE_DATE, 2, 3, approx(800), approx(0.01), approx(1))
    ]


def test_latency_counts_two_year_delay_as_late_and_clock_reset_as_invalid_timestamp(
    landing, answer
):
    timestamps = [
        timestamp_at(days=-730),
        timestamp_at(seconds=-60),
        None,
        timestamp_at().replace(year=2000),
        timestamp_at().replace(year=2001),
    ]
    landing.add(
        INVERTER, [{"ts": ts, "received_at": timestamp_at()} for ts in timestamps]
    )
    landing.add(
        BATTERY,
        [
            {
                "ts": timestamp_at().replace(year=2000),
                "received_at": hour(1).replace(year=2000),
            }
        ],
    )
    landing.add(ENVIRONMENT, [])
    assert answer("delivery_latency") == [
        ("battery", date(2000, 6, 1), 1, 0, 0, 3600.0, 3600, 0),
        ("inverter", BASE_DATE, 5, 3, 1, 365 * 86400 + 30, 730 * 86400, 730),
    ]


def test_warranty_claim_reports_first_capacity_drop_with_five_estimates_in_both_months(
    landing, answer
):
    def make_month_rows(unit_id, month, capacities):
        common_fields = {
            "unit_id": unit_id,
            "discharged_ah": 100.0,
            "mean_temperature_c": 24.0 + month,
        }
        timestamps = (
            timestamp_at().replace(month=month, day=day) for day in range(1, 28)
        )
        return [
            common_fields | {"ts": ts, "capacity_ah": capacity}
            for ts, capacity in zip(timestamps, capacities)
        ]

    install_times = {
        1: timestamp_at(days=-900),
        2: timestamp_at(days=-900),
        3: timestamp_at(days=-10),
        4: timestamp_at(),
    }
    for unit_id, installed_at in install_times.items():
        landing.add(
            INSTALLATIONS,
            [
                {
                    "unit_id": unit_id,
                    "installed_at": installed_at,
                    "rated_capacity_ah": 200.0,
                }
            ],
        )
    landing.add(
        MODULE_LOG,
        make_month_rows(1, 2, [1.0])
        + make_month_rows(1, 1, [200.0] * 5)
        + make_month_rows(1, 3, [100.0] * 5),
    )
    landing.add(
        MODULE_LOG, make_month_rows(1, 2, [194.0, 194.0, 194.0, 900.0, 10.0, 0.0, None])
    )
    landing.add(
        MODULE_LOG,
        make_month_rows(2, 1, [200.0] * 5)
        + make_month_rows(2, 2, [150.0] * 4)
        + make_month_rows(2, 3, [100.0] * 5),
    )
    assert answer("warranty_claim_candidates") == [
        (
            1,
            "rack_01",
            "battery_module_01",
            install_times[1],
            date(2026, 2, 1),
            97.0,
            3.0,
            6.0,
            7,
            install_times[3],
        )
    ]


def test_repair_is_scheduled_on_first_mild_day_after_forecast_pull_and_fault_detection(
    landing, answer
):
    inspections_by_module = {
        1: [(-9, 1), (-8, 0), (-8, 1), (-7, None), (-6, 1)],
        2: [(-2, 1), (-2, 0)],
        3: [(3, 1)],
        4: [(4, 1)],
    }
    for module_no, inspections in inspections_by_module.items():
        module_key = {"rack_no": 1, "module_no": module_no}
        landing.add(
            INSPECTIONS,
            [
                module_key | {"inspected_at": timestamp_at(days=day), "faulty": faulty}
                for day, faulty in inspections
            ],
        )
    temperatures = {12: 20.0, 24: 32.0, 48: None, 60: 28.0, 72: 30.5}
    landing.add(
        FORECASTS,
        [
            {"ts": hour(offset), "temperature_2m": value}
            for offset, value in temperatures.items()
        ],
    )
    assert answer("maintenance_day_plan") == [
        (
            1,
            1,
            timestamp_at(days=-8),
            2,
            "planned",
            BASE_DATE + timedelta(days=2),
            30.0,
        ),
        (1, 3, timestamp_at(days=3), 1, "too_hot", None, None),
        (1, 4, timestamp_at(days=4), 1, "no_forecast", None, None),
    ]


def test_site_health_forward_fills_unmeasured_months_and_recovers_after_replacement(
    landing, answer
):
    def make_timestamp(month, day=1):
        return timestamp_at().replace(month=month, day=day)

    installations = [
        ("a", make_timestamp(1), 100.0),
        ("b", make_timestamp(1), 300.0),
        ("a", make_timestamp(4), 100.0),
        ("a", make_timestamp(4), 100.0),
        ("c", make_timestamp(2, 28), 0.0),
    ]
    columns = ("unit_id", "rack_id", "installed_at", "rated_capacity_ah")
    landing.add(
        INSTALLATIONS,
        [
            dict(zip(columns, (unit_id, *installation)))
            for unit_id, installation in enumerate(installations, 1)
        ],
    )
    # (unit ID, month, capacity, number of days with an estimate). Unit 3 was immediately replaced by unit 4.
    monthly_estimates = [
        (1, 1, 80.0, 5),
        (2, 1, 300.0, 5),
        (2, 2, 30.0, 4),
        (3, 4, 10.0, 5),
        (4, 5, 100.0, 5),
        (2, 5, 288.0, 5),
    ]
    capacity_records = [
        (unit_id, make_timestamp(month, day + 1), capacity)
        for unit_id, month, capacity, num_days in monthly_estimates
        for day in range(num_days)
    ]
    landing.add(
        MODULE_LOG,
        [
            dict(zip(("unit_id", "ts", "capacity_ah"), record))
            for record in capacity_records
        ],
    )
    energy_records = [
        (make_timestamp(1), 99.0, 99.0),
        (make_timestamp(1), 4.0, None),
        (make_timestamp(1, 31), 4.0, 10.0),
        (make_timestamp(7), math.nan, 1.0),
        (None, 5, 5),
    ]
    landing.add(
        SITE_LOG,
        [
            dict(zip(("ts", "charged_mwh", "discharged_mwh"), record))
            for record in energy_records
        ],
    )
    assert answer("site_health_history") == [
        (date(2026, 1, 1), 2, 0, 2, 1, 95.0, 8.0, 10.0, 125.0),
        (date(2026, 2, 1), 3, 0, 2, 1, 95.0, 0.0, 0.0, 0.0),
        (date(2026, 4, 1), 3, 2, 1, 0, 100.0, 0.0, 0.0, 0.0),
        (date(2026, 5, 1), 3, 0, 2, 0, 97.0, 0.0, 0.0, 0.0),
        (date(2026, 7, 1), 3, 0, 2, 0, 97.0, 0.0, 1.0, 0.0),
    ]
