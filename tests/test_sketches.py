"""Compare the approximate queries with exact results."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.comparison import assert_same_rows, run_duckdb_query
from voltyard.operators import sketches as operators
from voltyard.plans import sketches
from voltyard.plans.fragments import (
    BATTERY_ROWS_SQL,
    MODULE_SQL,
    PRICE_PULLS_SQL,
    landed_sql,
)
from voltyard.sources.feeds import BATTERY


@pytest.fixture(params=["odd_fleet", "medium_fleet"])
def fleet(request):
    return request.getfixturevalue(request.param)


def assert_rank_error_within(estimates, quantiles, population, max_error):
    population = np.array(population)
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        assert (population < estimate).sum() <= (quantile + max_error) * len(
            population
        ) + 1
        assert (population <= estimate).sum() >= (quantile - max_error) * len(
            population
        ) - 1


def get_values_by_key(key_expr, value_col, source_sql, landing_path):
    table = run_duckdb_query(
        f"SELECT {key_expr}, list({value_col}) FROM {source_sql} WHERE {value_col} IS NOT NULL GROUP BY ALL",
        landing_path,
    )
    return dict(zip(*table.to_pydict().values()))


def test_temperature_quantiles_are_within_rank_error_bound(spark, fleet):
    temps_by_site = get_values_by_key(
        "site_id", "module_temperature_c", landed_sql(BATTERY), fleet
    )
    result = sketches.approx_temperature_quantiles(spark, fleet).collect()
    assert {row[0]: row[1:4] for row in result} == {
        site: (len(t), min(t), max(t)) for site, t in temps_by_site.items()
    }
    for row in result:
        assert_rank_error_within(
            row[4:], (0.5, 0.95, 0.99), temps_by_site[row.site_id], 0.002
        )


def test_price_thresholds_are_within_rank_error_bound(spark, fleet):
    prices_by_hour = get_values_by_key(
        "hour(ts)", "price_eur_mwh", PRICE_PULLS_SQL, fleet
    )
    result = sketches.approx_fleet_price_thresholds(spark, fleet).collect()
    assert {row.hour_of_day: row.samples for row in result} == {
        hour: len(prices) for hour, prices in prices_by_hour.items()
    }
    for row in result:
        assert_rank_error_within(
            row[2:], (0.2, 0.5, 0.8), prices_by_hour[row.hour_of_day], 0.005
        )


def test_approx_coverage_is_close_to_exact_counts(spark, fleet):
    sql = f"""
        WITH landed AS (SELECT op_date, tick, ({MODULE_SQL}) AS module FROM {BATTERY_ROWS_SQL})
        SELECT op_date, count(*), count(DISTINCT module), count(DISTINCT (module, tick)),
            (SELECT count(DISTINCT module) FROM landed week WHERE day.op_date - week.op_date BETWEEN 0 AND 6)
        FROM landed day GROUP BY op_date"""
    expected = {
        row[:2]: pytest.approx(row[2:], rel=0.05)
        for row in zip(*run_duckdb_query(sql, fleet).to_pydict().values())
    }
    assert {
        row[:2]: row[2:]
        for row in sketches.approx_fleet_coverage(spark, fleet).collect()
    } == expected


def test_estimates_and_sample_are_invariant_to_duplicates_and_row_order(
    spark, medium_fleet
):
    raw_df = BATTERY.read(spark, medium_fleet)
    duplicated_df = raw_df.union(raw_df).repartition(7)
    for operator in (operators.fleet_coverage, operators.sample_readings):
        assert_same_rows(
            *(
                operator(df).drop("rows_landed").toArrow()
                for df in (duplicated_df, raw_df)
            )
        )


@pytest.mark.parametrize("fraction", [0.1, 0.5])
def test_each_module_is_sampled_at_requested_fraction(spark, fleet, fraction):
    table = run_duckdb_query(
        f"SELECT DISTINCT * EXCLUDE (received_at) FROM {landed_sql(BATTERY)}", fleet
    )
    readings = set(zip(*table.to_pydict().values()))
    sample = [
        tuple(row)
        for row in sketches.sample_battery_readings(spark, fleet, fraction).collect()
    ]
    assert len(sample) == len(readings.intersection(sample))
    total_counts, sample_counts = (
        Counter((row[1], row[3], row[4]) for row in rows) for rows in (readings, sample)
    )
    for module, total in total_counts.items():
        assert abs(sample_counts[module] - fraction * total) <= 2 * math.sqrt(total)
