"""Test the trained models for holdout accuracy, absence of data leakage and recovery of simulated effects."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, to_date, when

from tests.comparison import run_duckdb_query
from tests.landing import timestamp_at, tick, values
from voltyard.keys import MODULE_KEY
from voltyard.models import ageing, faults, irradiance, lifetime, prices
from voltyard.operators.electrical import capacity_fade
from voltyard.operators.readings import (
    battery_readings,
    build_battery_steps,
    nullify_reset_timestamps,
)
from voltyard.operators.upkeep import compute_monthly_unit_health
from voltyard.operators.weather import join_forecasts_with_actuals
from voltyard.plans import inputs, predictions
from voltyard.plans.fragments import INVERTER_SQL, SETTLED_SQL
from voltyard.session import checkpoint, run_with_observed_metrics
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

DAYS_SINCE_2000 = (timestamp_at() - datetime(2000, 1, 1)).days


def test_price_forecast_beats_median_baseline(spark, medium_fleet):
    latest_prices = run_duckdb_query(f"FROM {SETTLED_SQL}", medium_fleet).to_pandas()
    is_holdout = latest_prices.op_date == latest_prices.op_date.max()
    result = predictions.day_ahead_price_forecast(spark, medium_fleet).toPandas()
    assert sorted(result.actual_eur_mwh) == sorted(
        latest_prices.price_eur_mwh[is_holdout]
    )
    baseline_mae = (
        (result.actual_eur_mwh - latest_prices.price_eur_mwh[~is_holdout].median())
        .abs()
        .mean()
    )
    assert (result.actual_eur_mwh - result.predicted_eur_mwh).abs().mean(
        skipna=False
    ) <= 0.8 * baseline_mae


def test_price_forecast_ignores_holdout_prices(spark, odd_fleet):
    prices_df = inputs.load_last_known_prices(spark, odd_fleet)
    price = col("price_eur_mwh")
    perturbed_df = prices_df.withColumn(
        "price_eur_mwh",
        when(col("op_date") == timestamp_at().date(), -9 * price).otherwise(price),
    )
    before, after = (
        values(prices.backtest_last_day(df), "site_id", "ts", "predicted_eur_mwh")
        for df in (prices_df, perturbed_df.repartition(5))
    )
    assert before == after
    assert all(math.isfinite(predicted) for *_, predicted in before)


def test_shifting_all_prices_shifts_predictions_equally(spark, odd_fleet):
    prices_df = inputs.load_last_known_prices(spark, odd_fleet)
    before, after = (
        np.array(
            values(
                prices.backtest_last_day(df), "predicted_eur_mwh", by=["site_id", "ts"]
            )
        )
        for df in (
            prices_df,
            prices_df.withColumn("price_eur_mwh", col("price_eur_mwh") + 30_000.03),
        )
    )
    assert after - before == pytest.approx(30_000.03, abs=1e-6)


def test_new_site_falls_back_to_fleet_price_or_null_without_history(spark, landing):
    landing.add(
        PRICES, [{"site_id": 2, "ts": timestamp_at(hours=5), "price_eur_mwh": 90.0}]
    )
    assert values(
        predictions.day_ahead_price_forecast(spark, landing.path), "predicted_eur_mwh"
    ) == [None]
    landing.add(
        PRICES, [{"site_id": 1, "ts": timestamp_at(days=-1), "price_eur_mwh": 40.0}]
    )
    assert values(
        predictions.day_ahead_price_forecast(spark, landing.path), "predicted_eur_mwh"
    ) == [40.0]


def test_corrected_irradiance_beats_raw_forecast(spark, medium_fleet):
    result = predictions.irradiance_forecast_correction(spark, medium_fleet).toPandas()
    corrected_error, raw_error = (
        np.linalg.norm(result[name] - result.measured_w_m2)
        for name in ("corrected_w_m2", "forecast_w_m2")
    )
    assert len(result) >= 200
    assert result.ts.dt.date.nunique() == 1
    assert (result.corrected_w_m2 >= 0).all()
    assert corrected_error <= 0.7 * raw_error


def test_irradiance_correction_ignores_holdout_measurements(spark, odd_fleet):
    outcomes_df = join_forecasts_with_actuals(
        FORECASTS.read(spark, odd_fleet), inputs.environment(spark, odd_fleet)
    )
    before_df = irradiance.backtest_last_day(outcomes_df)
    is_holdout = to_date("ts") == before_df.first().ts.date()
    perturbed_df = outcomes_df.withColumn(
        "measured_w_m2", when(is_holdout, 0.0).otherwise(col("measured_w_m2"))
    )
    after_df = irradiance.backtest_last_day(perturbed_df)
    assert values(after_df, "corrected_w_m2") == pytest.approx(
        values(before_df, "corrected_w_m2")
    )
    untrained_df = irradiance.backtest_last_day(outcomes_df.where(is_holdout))
    assert values(untrained_df, "corrected_w_m2") == values(before_df, "forecast_w_m2")


def test_faulty_modules_rank_above_healthy_modules(spark, medium_fleet):
    # An earlier job in the same session must not prevent the model from being shipped to the executors.
    run_with_observed_metrics(spark.range(1), checkpoint, count("*"))
    result = predictions.module_fault_prediction(spark, medium_fleet).toPandas()
    faulty_scores, healthy_scores = (
        result.fault_probability[result.faulty == label].to_numpy() for label in (1, 0)
    )
    assert (1 + np.sign(faulty_scores[:, None] - healthy_scores).mean()) / 2 >= 0.75


def test_all_holdout_inspections_are_scored_without_label_leakage(spark, odd_fleet):
    holdout_ids = run_duckdb_query(
        """SELECT inspection_id FROM module_inspections
        QUALIFY 4 * epoch(inspected_at) > epoch(min(inspected_at) OVER ()) + 3 * epoch(max(inspected_at) OVER ())""",
        odd_fleet,
    )["inspection_id"].to_pylist()
    inspections_df = INSPECTIONS.read(spark, odd_fleet)
    readings_df = inputs.battery(spark, odd_fleet)
    is_holdout = col("inspection_id").isin(holdout_ids)
    relabelled_df = inspections_df.withColumn(
        "faulty", when(is_holdout, 1).otherwise(col("faulty"))
    )
    before, after = (
        dict(
            values(
                faults.backtest_latest(df, readings_df),
                "inspection_id",
                "fault_probability",
            )
        )
        for df in (inspections_df, relabelled_df)
    )
    assert sorted(before) == sorted(holdout_ids)
    assert all(0 <= probability <= 1 for probability in before.values())
    assert after == pytest.approx(before)


def test_fault_features_use_only_readings_before_inspection(spark, odd_fleet, landing):
    inspected_at = timestamp_at(hours=2, seconds=2)
    landing.add(
        INSPECTIONS, [{"inspected_at": inspected_at, "rack_no": 1, "module_no": 3}]
    )
    raw_df = BATTERY.read(spark, odd_fleet)
    with_future, without_future = (
        values(
            faults.with_symptoms(
                INSPECTIONS.read(spark, landing.path), battery_readings(df)
            ),
            *faults.SYMPTOMS,
        )[0]
        for df in (raw_df, raw_df.where(f"ts < TIMESTAMP_NTZ '{inspected_at}'"))
    )
    assert None not in without_future
    assert with_future == pytest.approx(without_future)


@pytest.mark.parametrize("fleet", ["odd_fleet", "medium_fleet"])
def test_profiles_are_assigned_to_nearest_centroid(spark, request, fleet):
    landing_path = request.getfixturevalue(fleet)
    sql = f"""SELECT site_id, op_date, hour(ts) AS h, avg(active_power_output_mw) AS mw
        FROM {INVERTER_SQL} GROUP BY ALL"""
    hourly_means = (
        run_duckdb_query(sql, landing_path)
        .to_pandas()
        .pivot(index=["site_id", "op_date"], columns="h", values="mw")
        .fillna(0)
    )
    peaks = hourly_means.abs().max(axis=1)
    profiles = hourly_means.div(peaks, axis=0)[peaks > 1e-9]
    result = predictions.dispatch_profile_clusters(spark, landing_path).toPandas()
    result = result.set_index(["site_id", "op_date"]).sort_index()
    assert list(result.index) == list(profiles.index)
    assert set(result.cluster_id) <= {0, 1, 2, 3}
    centroids = profiles.groupby(result.cluster_id).mean().to_numpy()
    min_distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids, axis=2
    ).min(axis=1)
    assert result.distance.to_numpy() == pytest.approx(min_distances)
    if fleet == "medium_fleet":
        assert (min_distances**2).sum() <= 0.45 * (
            (profiles - profiles.mean()) ** 2
        ).to_numpy().sum()


def test_identical_profiles_share_a_cluster(spark, landing):
    landing.add(
        INVERTER,
        [
            {"site_id": n, "ts": timestamp_at(), "active_power_output_mw": float(n)}
            for n in range(6)
        ],
    )
    assert (
        values(
            predictions.dispatch_profile_clusters(spark, landing.path),
            "cluster_id",
            "distance",
        )
        == [(0, 0)] * 5
    )


def discharge(day, capacity_ah, **overrides):
    """Build readings for a one-hour, 60 A discharge of a module with the given capacity."""
    base_row = {"rack_total_current_a": 60.0, **overrides}
    return [
        base_row
        | {"ts": tick(144 * day + n), "soc_percent": 90 - 1000 * n / capacity_ah}
        for n in range(7)
    ]


def test_remaining_life_forecast_recovers_simulated_end_of_life(spark, landing):
    rng = random.Random(6)
    temperature_by_module = {
        f"m{temperature}": temperature for temperature in range(26, 46)
    }
    histories = [
        (module, temperature, (temperature - 20) / 100, 30)
        for module, temperature in temperature_by_module.items()
    ]
    histories += [
        ("new", 40, 0.2, 1),
        ("improving", 15, -0.05, 30),
        ("worn", 45, 0.25, 100),
    ]
    landing.add(
        BATTERY,
        [
            row
            for module, temperature, fade_rate, days in histories
            for day in range(days)
            for row in discharge(
                day,
                200 - 2 * fade_rate * day + rng.gauss(0, 0.1),
                battery_module_id=module,
                module_temperature_c=temperature,
            )
        ],
    )
    landing.add(BATTERY, [{"ts": timestamp_at(), "battery_module_id": "idle"}])
    capacities = enumerate([200] * 26 + [150] * 4)
    landing.add(
        BATTERY,
        [
            row
            for day, ah in capacities
            for row in discharge(day, ah, battery_module_id="broken")
        ],
    )
    landing.add(
        BATTERY,
        discharge(
            -DAYS_SINCE_2000, 500, battery_module_id="m30", received_at=timestamp_at()
        ),
    )
    landing.add(INSPECTIONS, [])
    forecasts = {
        row.battery_module_id: row
        for row in predictions.remaining_life_forecast(spark, landing.path).collect()
    }

    for module, temperature in {**temperature_by_module, "new": 40}.items():
        lifetime_days = (
            forecasts[module].end_of_life_date - timestamp_at().date()
        ).days
        assert lifetime_days == pytest.approx(2000 / (temperature - 20), rel=0.1)
        assert forecasts[module].earliest_date <= forecasts[module].end_of_life_date
    outlooks = [
        forecasts[module].outlook
        for module in ("m30", "improving", "worn", "broken", "idle")
    ]
    assert outlooks == ["fading", "stable", "replace", "replace", "unknown"]


def test_remaining_life_forecast_handles_backfilled_history_and_slow_fade(
    spark, landing
):
    for module, daily_loss_ah in {
        "live": 0.07,
        "backfilled": 0.07,
        "slow": 0.002,
    }.items():
        overrides = {"received_at": timestamp_at()} if module == "backfilled" else {}
        discharges = (
            discharge(day - 730, 200 - daily_loss_ah * day, battery_module_id=module)
            for day in range(730)
        )
        landing.add(BATTERY, [row | overrides for rows in discharges for row in rows])
    landing.add(
        BATTERY,
        discharge(
            -DAYS_SINCE_2000,
            500,
            battery_module_id="backfilled",
            received_at=timestamp_at(),
        ),
    )
    landing.add(INSPECTIONS, [])
    result_df = predictions.remaining_life_forecast(spark, landing.path)
    backfilled, live, slow = values(
        result_df,
        "measured_days",
        "soh_percent",
        "remaining_days",
        "outlook",
        by=MODULE_KEY,
    )
    assert backfilled == pytest.approx(live)
    # The initial capacity is the mean of the first three days, 199.93 Ah.
    assert live == pytest.approx((730, 100 - 100 * 0.07 * 729 / 199.93, 0, "replace"))
    assert slow[2:] == (pytest.approx(20_000 - 729, abs=2), "fading")


def test_fade_forecast_beats_persistence_baseline_on_last_day(spark, large_fleet):
    steps_df = build_battery_steps(
        nullify_reset_timestamps(BATTERY.read(spark, large_fleet))
    )
    measured = capacity_fade(steps_df).toPandas()
    last_day = measured.op_date.max()
    train_df = steps_df.where(col("op_date") <= last_day - timedelta(days=7))
    forecast = lifetime.estimate_remaining_life(
        train_df, INSPECTIONS.read(spark, large_fleet).limit(0)
    ).toPandas()
    joined = measured[measured.op_date == last_day].merge(
        forecast.dropna(subset="soh_percent"), on=list(MODULE_KEY)
    )
    days_ahead = joined.as_of.map(lambda day: (last_day - day).days)
    baseline_errors = joined.soh_percent_y - joined.soh_percent_x
    model_errors = baseline_errors - joined.fade_percent_per_day * days_ahead
    assert model_errors.abs().mean() < 0.8 * baseline_errors.abs().mean()


def test_attribution_separates_heat_degradation_from_calendar_ageing(spark, landing):
    rng = random.Random(8)
    battery_rows = []
    inverter_rows = []
    environment_rows = []
    for site in range(8):
        capacity_loss = 0.0
        for day in range(25):
            ambient_temp = 25 + 2 * site * (0.5 + day / 24) + rng.random() * site
            capacity_loss += 0.02 + 0.01 * (ambient_temp - 25)
            base_row = {"site_id": site, "ts": timestamp_at(days=day)}
            battery_rows += discharge(day, 200 - 2 * capacity_loss, site_id=site)
            efficiency = 100 - 0.05 * ambient_temp
            inverter_rows.append(
                base_row
                | {
                    "inverter_efficiency_percent": efficiency,
                    "active_power_output_mw": 1.0,
                }
            )
            environment_rows.append(
                base_row | {"ambient_temp_sensor_01_c": ambient_temp}
            )
    for feed, rows in (
        (BATTERY, battery_rows),
        (INVERTER, inverter_rows),
        (ENVIRONMENT, environment_rows),
        (FORECASTS, []),
    ):
        landing.add(feed, rows)
    result = (
        predictions.weather_degradation_attribution(spark, landing.path)
        .toPandas()
        .set_index(["metric", "site_id"])
    )

    contributions = result[
        ["weather_points", "cycling_points", "calendar_points", "unexplained_points"]
    ]
    assert contributions.sum(axis=1).to_numpy() == pytest.approx(
        result.loss_points.to_numpy()
    )
    mild_site = result.loc["capacity", 0]
    hot_site = result.loc["capacity", 7]
    assert (mild_site.weather_points, mild_site.loss_points) == pytest.approx(
        (0, 0.48), abs=0.01
    )
    assert hot_site.weather_points == pytest.approx(
        hot_site.loss_points - 0.48, rel=0.1
    )
    assert result.loc["efficiency", 7].min_weather_share > 0.85
    assert (
        result[["season_points", "age_points", "weather_share"]].isna().all(axis=None)
    )


@pytest.mark.parametrize("days", [300, 365, 366])
def test_attribution_detects_seasonality_across_history_lengths(spark, landing, days):
    rows = [
        {"site_id": site, "ts": timestamp_at(days=day)}
        for site in range(3)
        for day in range(days)
    ]
    for row in rows:
        row["inverter_efficiency_percent"] = 98 + math.sin(
            2 * math.pi * (row["ts"] - timestamp_at()).days / 365.25
        )
    for feed, feed_rows in (
        (INVERTER, rows),
        (BATTERY, []),
        (ENVIRONMENT, []),
        (FORECASTS, []),
    ):
        landing.add(feed, feed_rows)
    result = predictions.weather_degradation_attribution(spark, landing.path).first()
    assert result.season_points == pytest.approx(result.loss_points, rel=0.02)
    assert result.weather_share > 0.98


def test_attribution_separates_cycle_ageing_from_calendar_ageing(spark, landing):
    battery_rows = []
    for site in range(6):
        capacity_loss = 0.0
        for day in range(30):
            capacity_loss += 0.02 + 0.05 * (site + 1)
            discharge_rows = discharge(day, 200 - 2 * capacity_loss, site_id=site)
            battery_rows += [
                row | {"ts": row["ts"] + timedelta(hours=2 * n)}
                for n in range(site + 1)
                for row in discharge_rows
            ]
    for feed, rows in (
        (BATTERY, battery_rows),
        (INVERTER, []),
        (ENVIRONMENT, []),
        (FORECASTS, []),
    ):
        landing.add(feed, rows)
    result = (
        predictions.weather_degradation_attribution(spark, landing.path)
        .sort("site_id")
        .toPandas()
    )
    assert list(result.cycling_points) == pytest.approx(
        [29 * 0.05 * (site + 1) for site in range(6)], rel=0.1
    )
    assert (result.weather_points == 0).all()


def test_year_ahead_end_of_life_forecast_matches_actuals(spark, large_fleet):
    installations_df = INSTALLATIONS.read(spark, large_fleet)
    monthly_df = compute_monthly_unit_health(
        MODULE_LOG.read(spark, large_fleet), installations_df
    )
    cutoff = lit(date(2025, 6, 1))
    train_dfs = monthly_df.where(col("month_start") < cutoff), installations_df.where(
        to_date("installed_at") < cutoff
    )
    actual_eol_df = (
        monthly_df.where("soh_percent <= 80")
        .groupBy("unit_id")
        .agg(F.min("month_start").alias("worn_in"))
    )
    joined_df = ageing.forecast_replacements(*train_dfs).join(
        actual_eol_df.where(col("worn_in") >= cutoff), "unit_id"
    )
    errors = values(
        joined_df.select(F.abs(datediff("end_of_life_date", "worn_in")).alias("days")),
        "days",
    )
    assert len(errors) > 50
    assert np.median([math.inf if days is None else days for days in errors]) < 45


def test_sudden_capacity_drop_lowers_soh_without_changing_fade_rate(spark, landing):
    capacities_by_unit = {
        1: [100 - month - 6 * (month > 4) for month in range(9)],
        2: [90] * 3,
        3: [100],
        4: [79],
        5: [70],
    }
    for unit, monthly_capacities in capacities_by_unit.items():
        installation = {
            "unit_id": unit,
            "rack_id": str(min(unit, 4)),
            "rated_capacity_ah": 100.0,
        }
        landing.add(
            INSTALLATIONS,
            [installation | {"installed_at": timestamp_at(days=-400 - unit)}],
        )
        measurements = (
            (timestamp_at().replace(month=n, day=day), ah)
            for n, ah in enumerate(monthly_capacities, 1)
            for day in range(1, 6)
        )
        landing.add(
            MODULE_LOG,
            [{"unit_id": unit, "ts": ts, "capacity_ah": ah} for ts, ah in measurements],
        )
    unmeasured_installation = {
        "installed_at": timestamp_at(),
        "rack_id": "new",
        "rated_capacity_ah": 100.0,
    }
    landing.add(
        INSTALLATIONS, [unmeasured_installation | {"unit_id": unit} for unit in (6, 7)]
    )
    result_df = predictions.unit_replacement_forecast(spark, landing.path)
    assert values(
        result_df,
        "unit_id",
        "soh_percent",
        "fade_points_per_year",
        "remaining_days",
        "outlook",
    ) == [
        (1, 86, 12, 183, "fading"),
        (2, 90, 0, None, "stable"),
        (3, 100, None, None, "unknown"),
        (4, 79, None, 0, "replace"),
        (7, None, None, None, "unknown"),
    ]


def test_efficiency_loss_model_recovers_simulated_coefficients(spark, landing):
    rng, rows = random.Random(9), []
    for site, days in ((1, 1100), (2, 40)):
        for day in range(days):
            seasonality = math.sin(2 * math.pi * day / 365.25)
            outdoor_temp = 14 + 10 * seasonality + rng.gauss(0, 5)
            rte = (
                92
                - 0.1 * max(10 - outdoor_temp, 0)
                - 0.3 * max(outdoor_temp - 25, 0)
                + 0.5 * seasonality
                - 0.8 * day / 365.25
            )
            metrics = {
                "charged_mwh": 100.0,
                "discharged_mwh": rte * (day % 9 > 0),
                "outdoor_temperature_c": outdoor_temp,
            }
            rows.append({"site_id": site, "ts": timestamp_at(days=day), **metrics})
    landing.add(SITE_LOG, rows)
    effect_cols = (
        "points_per_cold_degree",
        "points_per_hot_degree",
        "season_points",
        "age_points_per_year",
    )
    long_history, short_history = values(
        predictions.efficiency_loss_causes(spark, landing.path),
        *effect_cols,
        by=["site_id"],
    )
    assert long_history == pytest.approx((0.1, 0.3, 1.0, 0.8), rel=0.02)
    assert short_history[2:] == (None, None)


def test_efficiency_loss_model_reports_every_site_and_is_robust_to_outliers(
    spark, landing
):
    rte_fn_by_site = {
        1: lambda day: 44.0,
        2: lambda day: 88.0 if day < 900 else 44.0,
        3: lambda day: 90 - day / 365.25 + 500 * (day > 1000 and day % 20 == 0),
        4: lambda day: 104.0,
        5: lambda day: 0.0,
    }
    defaults = {"charged_mwh": 100.0, "outdoor_temperature_c": 15.0}
    for site, rte_fn in rte_fn_by_site.items():
        rows = (
            {
                "site_id": site,
                "ts": timestamp_at(days=day),
                "discharged_mwh": rte_fn(day),
            }
            for day in range(1100)
        )
        landing.add(SITE_LOG, [defaults | row for row in rows])
    low, halved, with_outliers, high, idle = (
        predictions.efficiency_loss_causes(spark, landing.path)
        .sort("site_id")
        .collect()
    )
    assert [(row.days, row.mean_rte_percent) for row in (low, halved, high)] == [
        (1100, 44),
        (1100, 80),
        (1100, 104),
    ]
    assert halved.age_points_per_year > 1 and halved.unexplained_points > 3
    assert with_outliers.age_points_per_year == pytest.approx(1, abs=0.05)
    assert (idle.days, idle.mean_rte_percent, idle.weather_points) == (0, None, None)


def test_multi_year_attribution_separates_weather_from_ageing_across_unit_replacement(
    spark, landing
):
    rng = random.Random(10)
    site_log_rows = []
    module_log_rows = []
    installations = []
    for site in range(5):
        for day in range(1096):
            ts = timestamp_at(days=day - 1096)
            unit = 2 * site + (day >= 549)
            if day in (0, 549):
                installations.append(
                    {
                        "unit_id": unit,
                        "site_id": site,
                        "installed_at": ts,
                        "rated_capacity_ah": 100.0,
                    }
                )
                capacity = 100.0
            # Capacity drops by 0.005 points per day, plus another 0.005 for each degree above 25.
            capacity -= 0.005 * (1 + site)
            base_row = {"site_id": site, "ts": ts}
            outdoor_temp = rng.gauss(15, 5) + site * day / 1095
            module_log_rows.append(
                base_row
                | {
                    "unit_id": unit,
                    "capacity_ah": capacity,
                    "mean_temperature_c": 25.0 + site,
                }
            )
            energy_totals = {
                "charged_mwh": 100.0,
                "discharged_mwh": 95 - 0.2 * outdoor_temp - day / 365,
            }
            site_log_rows.append(
                base_row | energy_totals | {"outdoor_temperature_c": outdoor_temp}
            )
    for feed, rows in (
        (SITE_LOG, site_log_rows),
        (MODULE_LOG, module_log_rows),
        (INSTALLATIONS, installations),
    ):
        landing.add(feed, rows)
    for feed in (BATTERY, INVERTER, ENVIRONMENT, FORECASTS):
        landing.add(feed, [])
    result = predictions.weather_degradation_attribution(spark, landing.path).toPandas()
    result = result.set_index(["metric", "site_id"]).sort_index()
    assert set(result.source) == {"logs"} and result.season_points.abs().max() < 0.1
    assert list(result.loc["efficiency"].age_points) == pytest.approx([3] * 5, rel=0.02)
    assert result.loc["efficiency"].unexplained_points.abs().max() < 0.02
    assert list(result.loc["capacity"].age_points) == pytest.approx(
        [5.475] * 5, rel=0.06
    )
    expected_heat_loss = [5.475 * site for site in range(5)]
    assert list(result.loc["capacity"].weather_points) == pytest.approx(
        expected_heat_loss, rel=0.06, abs=0.01
    )


@pytest.mark.parametrize(
    "query",
    [
        predictions.remaining_life_forecast,
        predictions.weather_degradation_attribution,
        predictions.unit_replacement_forecast,
        predictions.efficiency_loss_causes,
    ],
)
def test_edge_case_input_produces_finite_values(spark, odd_fleet, query):
    rows = query(spark, odd_fleet).collect()
    assert rows
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
