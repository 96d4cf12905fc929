"""Test the iterative and recursive queries against brute-force reference implementations."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, run_duckdb_query
from tests.landing import timestamp_at, values
from voltyard.keys import MODULE_KEY
from voltyard.operators import anomalies, joins
from voltyard.operators.cycles import extract_rainflow_cycles
from voltyard.operators.robust_fit import (
    huber_loss,
    fit_huber_regression,
    fit_robust_resistance,
)
from voltyard.operators.trading import BatteryStorage
from voltyard.plans import electrical, inputs, market, thermal
from voltyard.plans.fragments import BATTERY_SQL, landed_sql
from voltyard.sources.feeds import BATTERY, BATTERY_MEASURES, PRICES, SCANS


def group_query_rows(sql, landing_path, *keys):
    groups = defaultdict(list)
    for row in run_duckdb_query(sql, landing_path).to_pylist():
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def three_point_rainflow(levels):
    """Count cycles by depth using the standard three-point rainflow method with a moving starting point."""
    deduplicated = [level for level, _ in itertools.groupby(levels)]
    reversals = [
        level
        for i, level in enumerate(deduplicated)
        if i in (0, len(deduplicated) - 1)
        or (level > deduplicated[i - 1]) == (level > deduplicated[i + 1])
    ]
    counts, stack = Counter(), []
    for level in reversals:
        stack.append(level)
        while len(stack) >= 3 and abs(stack[-1] - stack[-2]) >= (
            depth := abs(stack[-2] - stack[-3])
        ):
            if len(stack) == 3:
                counts[depth] += 0.5
                del stack[0]
            else:
                counts[depth] += 1
                del stack[-3:-1]
    for start, end in itertools.pairwise(stack):
        counts[abs(end - start)] += 0.5
    return counts


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(0, 8), min_size=1, max_size=15), min_size=1, max_size=5
    )
)
def test_segmented_rainflow_with_merged_residues_matches_single_pass(segments):
    partial_results = [
        extract_rainflow_cycles(np.array(segment)) for segment in segments
    ]
    depths, residue = extract_rainflow_cycles(
        np.array(
            [
                level
                for _, segment_residue in partial_results
                for level in segment_residue
            ]
        )
    )
    counts = Counter(
        depths
        + [depth for closed_depths, _ in partial_results for depth in closed_depths]
    )
    for start, end in itertools.pairwise(residue):
        counts[abs(end - start)] += 0.5
    assert counts == three_point_rainflow(itertools.chain(*segments))


def assert_rainflow_counts(spark, landing_path):
    expected = defaultdict(lambda: np.zeros(2))
    sql = f"FROM {BATTERY_SQL} WHERE soc_percent BETWEEN 0 AND 100 ORDER BY tick"
    for module_key, rows in group_query_rows(sql, landing_path, *MODULE_KEY).items():
        for depth, count in three_point_rainflow(
            math.floor(row["soc_percent"] * 10 + 0.5) for row in rows
        ).items():
            expected[(*module_key, depth // 100 * 10)] += count, count * depth / 1000
    actual = {
        row[:4]: row[4:]
        for row in electrical.cycle_depth_counts(spark, landing_path).collect()
    }
    assert actual == {
        key: pytest.approx(tuple(totals)) for key, totals in expected.items()
    }


def test_cycle_counts_on_edge_case_data(spark, odd_fleet):
    assert_rainflow_counts(spark, odd_fleet)


def test_cycle_counts_over_a_year(spark, landing):
    rng = random.Random(4)
    landing.add(
        BATTERY,
        [
            {
                "ts": timestamp_at(hours=9 * n),
                "soc_percent": float(rng.randrange(0, 101, 5)),
            }
            for n in range(999)
        ],
    )
    assert_rainflow_counts(spark, landing.path)


@pytest.mark.parametrize(
    "max_task_rows", [20_000, 25], ids=["within tasks", "large groups across tasks"]
)
def test_iterative_detection_finds_masked_outliers(spark, odd_fleet, max_task_rows):
    expected = []
    sql = f"FROM {landed_sql(SCANS)} WHERE ts IS NOT NULL AND temperature IS NOT NULL"
    for rows in group_query_rows(sql, odd_fleet, "site_id", "ts").values():
        for iteration in range(1, len(rows)):
            temperatures = [row["temperature"] for row in rows]
            median, stddev = (
                statistics.median(temperatures),
                statistics.stdev(temperatures) or 1e-6,
            )
            scored = [(row, (row["temperature"] - median) / stddev) for row in rows]
            expected += [
                (*row.values(), iteration, round(z, 6))
                for row, z in scored
                if round(abs(z), 9) > 3
            ]
            rows = [row for row, z in scored if round(abs(z), 9) <= 3]
    assert max(row[-2] for row in expected) >= 3
    outliers_df = anomalies.detect_anomalies_iteratively(
        SCANS.read(spark, odd_fleet), max_task_rows=max_task_rows
    )
    assert Counter(
        (*row[:-1], round(row[-1], 6)) for row in outliers_df.collect()
    ) == Counter(expected)


@pytest.mark.parametrize(
    "max_broadcast_rows", [1_000, 0], ids=["broadcast", "too many to broadcast"]
)
def test_large_group_statistics_and_scores_match_reference_sql(
    spark, odd_fleet, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    scans_df = SCANS.read(spark, odd_fleet)
    for operator, sql in [
        (anomalies.spatial_stats, thermal.SPATIAL_TEMPERATURE_STATS_SQL),
        (anomalies.thermal_anomalies, thermal.THERMAL_ANOMALIES_SQL),
    ]:
        assert_same_rows(
            operator(scans_df, max_task_rows=5).toArrow(),
            run_duckdb_query(sql, odd_fleet),
        )
    module_anomalies_df = anomalies.detect_module_anomalies(
        inputs.battery(spark, odd_fleet), max_task_rows=10
    )
    assert_same_rows(
        module_anomalies_df.toArrow(),
        run_duckdb_query(thermal.MODULE_THERMAL_ANOMALIES_SQL, odd_fleet),
    )


def reweighted_least_squares(design, target, delta=0.01):
    weights = np.ones(len(target))
    for _ in range(1_000):
        coefficients = np.linalg.solve(
            (design.T * weights) @ design, (design.T * weights) @ target
        )
        weights = delta / np.maximum(np.abs(target - design @ coefficients), delta)
    return coefficients


@pytest.mark.parametrize("noise", [0, 0.002, 0.05, 3])
def test_huber_regression_converges_to_zero_gradient(noise):
    for seed in range(50):
        rng = np.random.default_rng(seed)
        num_samples = int(rng.integers(20, 300))
        design = np.column_stack(
            [
                rng.uniform(-90, 90, num_samples),
                np.ones(num_samples),
                rng.uniform(0.3, 0.9, num_samples),
            ]
        )
        target = design @ [0.012, 3.2, 0.8] + noise * rng.standard_t(2, num_samples)
        coefficients, loss = fit_huber_regression(design, target, 0.01)
        residuals = target - design @ coefficients
        assert design.T @ np.clip(residuals, -0.01, 0.01) == pytest.approx(
            [0, 0, 0], abs=1e-7
        )
        assert loss == pytest.approx(huber_loss(residuals, 0.01))


@pytest.mark.parametrize(
    "max_task_days", [2_000, 6], ids=["within tasks", "long histories across tasks"]
)
def test_robust_resistance_on_edge_case_data(spark, odd_fleet, max_task_days):
    sql = f"""FROM {BATTERY_SQL} WHERE abs(rack_total_current_a) > 5 AND soc_percent BETWEEN 0 AND 100
        AND module_voltage_v > 2.5 AND module_voltage_v < 4.2"""
    expected = {}
    for module_key, rows in group_query_rows(sql, odd_fleet, *MODULE_KEY).items():
        voltage, current, _, soc = (
            np.array([row[name] for row in rows]) for name in BATTERY_MEASURES
        )
        if (
            len(rows) >= 20
            and np.ptp(current)
            and np.ptp(soc)
            and abs(np.corrcoef(current, soc)[0, 1]) < 0.99
        ):
            design = np.column_stack([-current, np.ones(len(rows)), soc / 100])
            coefficients = reweighted_least_squares(design, voltage)
            abs_residuals = np.abs(voltage - design @ coefficients)
            losses = np.where(
                abs_residuals <= 0.01,
                abs_residuals**2 / 2,
                0.01 * (abs_residuals - 0.005),
            )
            expected[module_key] = pytest.approx(
                (len(rows), *coefficients, losses.mean()), rel=1e-7, abs=1e-10
            )
    assert len(expected) > 10
    actual_df = fit_robust_resistance(
        inputs.battery(spark, odd_fleet), max_task_days=max_task_days
    )
    assert {row[:3]: row[3:] for row in actual_df.collect()} == expected


@pytest.mark.parametrize(
    "store", [BatteryStorage(), BatteryStorage(capacity_mwh=1, efficiency=0.5)]
)
def test_optimal_schedule_profit_matches_exhaustive_search(spark, landing, store):
    rng = random.Random(5)
    daily_prices = [
        [float(rng.randrange(-60, 200)) for _ in range(num_hours)]
        for num_hours in (1, 2, 5, 8, 9, 9, 9)
    ]
    daily_prices += [[40.0] * 6, [-40.0] * 6, [0.0] * 3, [1.0] * 5 + [90.0] * 5]
    rows = [
        {"ts": timestamp_at(days=day, hours=2 * i), "price_eur_mwh": price}
        for day, prices in enumerate(daily_prices)
        for i, price in enumerate(prices)
    ]
    landing.add(
        PRICES,
        [
            *rows,
            *rows,
            {"ts": timestamp_at(hours=1), "price_eur_mwh": math.nan},
            {"ts": timestamp_at(days=30)},
        ],
    )

    def compute_cash_flow(action, price):
        return {1: -price, 0: 0.0, -1: store.efficiency * price}[action]

    def is_feasible(actions):
        return sum(actions) == 0 and all(
            0 <= level <= store.capacity_mwh for level in itertools.accumulate(actions)
        )

    schedule_df = market.optimal_dispatch_schedule(spark, landing.path, store)
    hourly_rows = iter(
        values(
            schedule_df,
            "dispatch",
            "stored_mwh",
            "cash_eur",
            "day_profit_eur",
            by=["ts"],
        )
    )
    for prices in daily_prices:
        candidates = filter(
            is_feasible, itertools.product((-1, 0, 1), repeat=len(prices))
        )
        max_profit = max(
            sum(map(compute_cash_flow, actions, prices)) for actions in candidates
        )
        dispatches, levels, cash_flows, profits = zip(
            *itertools.islice(hourly_rows, len(prices))
        )
        actions = [
            {"CHARGE": 1, "HOLD": 0, "DISCHARGE": -1}[dispatch]
            for dispatch in dispatches
        ]
        assert is_feasible(actions)
        assert list(levels) == list(itertools.accumulate(actions))
        assert cash_flows == pytest.approx(
            list(map(compute_cash_flow, actions, prices))
        )
        assert [sum(cash_flows), *profits] == pytest.approx(
            [max_profit] * (len(prices) + 1)
        )
    assert next(hourly_rows, None) is None
