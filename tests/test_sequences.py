"""Compare the blockwise operators with reference implementations that process all rows of a key at once."""

import itertools
import random
import statistics
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, floor

from tests.landing import timestamp_at, tick, values
from voltyard.operators.readings import build_battery_steps
from voltyard.operators.sequences import asof_join, with_row_number, runs
from voltyard.operators.statistics import fit_least_squares, median_and_deviation
from voltyard.sources.feeds import BATTERY


def test_row_numbers_continue_across_blocks(spark):
    df = spark.range(100).select((col("id") % 3).alias("key"), "id")
    numbered_df = with_row_number(df, ["key"], floor(col("id") / 7), ["id"], "place")
    assert values(numbered_df, "id", "place") == [(n, n // 3 + 1) for n in range(100)]


@pytest.mark.parametrize(
    ("forward", "inclusive"), list(itertools.product([False, True], repeat=2))
)
def test_asof_join_matches_across_empty_days(spark, forward, inclusive):
    left_rows = [
        (key, timestamp_at(hours=hours)) for key in (1, 2) for hours in range(0, 240, 6)
    ]
    right_times = [timestamp_at(hours=hours) for hours in (24, 30, 31, 200)]
    joined_df = asof_join(
        spark.createDataFrame(left_rows, "key int, asked timestamp_ntz"),
        spark.createDataFrame(
            [(1, ts, None) for ts in right_times],
            "key int, marked timestamp_ntz, note string",
        ),
        ["key"],
        "asked",
        "marked",
        forward=forward,
        inclusive=inclusive,
    )

    def find_expected_match(key, left_ts):
        candidates = [
            ts
            for ts in right_times
            if key == 1 and (inclusive if ts == left_ts else (ts > left_ts) == forward)
        ]
        return (min if forward else max)(candidates, default=None)

    assert values(joined_df, "key", "asked", "marked") == [
        (key, ts, find_expected_match(key, ts)) for key, ts in left_rows
    ]


def test_battery_steps_span_midnight_break_at_gaps_and_use_corrected_readings(
    spark, landing
):
    ticks = [-2, -1, 0, 2, 143, 145, 287]
    landing.add(BATTERY, [{"ts": tick(n), "soc_percent": 50.0} for n in ticks])
    landing.add(BATTERY, [{"ts": tick(n), "soc_percent": float(n)} for n in ticks])
    steps_df = build_battery_steps(BATTERY.read(spark, landing.path))
    expected = [(n, n - 1 if n - 1 in ticks else None) for n in ticks]
    assert values(steps_df, "soc_percent", "previous_soc_percent") == expected


def test_runs_are_merged_across_day_boundaries(spark):
    rng, rows, expected = random.Random(1), [], []
    for key, change_probability in enumerate((0, 0.05, 0.3, 1)):
        ts, state, run = timestamp_at(), "a", None
        for _ in range(200):
            gap_hours = (
                rng.choice([1, 7, 30]) if rng.random() < change_probability else 6
            )
            previous_state = state
            state = (
                rng.choice(["a", "b", None])
                if rng.random() < change_probability
                else state
            )
            ts += timedelta(hours=gap_hours)
            rows.append((key, ts, state))
            if state and run and state == previous_state and gap_hours <= 6:
                run[2:4] = ts, run[3] + 1
            elif state:
                run = [key, ts, ts, 1, state]
                expected.append(run)
    df = spark.createDataFrame(rows, "key int, ts timestamp_ntz, state string")
    result_df = runs(df, ["key"], "ts", "state", max_gap_minutes=360)
    assert values(result_df, "key", "run_start", "run_end", "run_rows", "state") == [
        tuple(run) for run in expected
    ]


@pytest.mark.parametrize("accuracy", [7, 50, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(2)
    groups = [
        [rng.gauss(0, 1) for _ in range(size)]
        for size in (*range(2, 40), 5_000, 12_001)
    ]
    groups += [
        [float(rng.randrange(cardinality)) for _ in range(1_000)]
        for cardinality in (1, 2, 9)
    ] + [[1.0, 2.0] * 300]
    rows = [
        (key, value) for key, group in enumerate(groups) for value in [*group, None]
    ]
    repartitioned_df = spark.createDataFrame(rows, "key int, x double").repartition(5)
    result_df = median_and_deviation(repartitioned_df, ["key"], "x", accuracy)
    summaries = values(result_df, "readings", "median", "deviation", by=["key"])
    assert summaries == [
        (len(g), statistics.median(g), pytest.approx(statistics.stdev(g)))
        for g in groups
    ]


def fit(spark, points, **options):
    df = spark.createDataFrame(
        np.asarray(points, dtype=float).tolist(),
        "a double, b double, c double, y double",
    )
    return fit_least_squares(
        df, [], col("y"), {name: col(name) for name in "abc"}, **options
    ).first()


def test_least_squares_matches_numpy(spark):
    points = np.random.default_rng(3).normal(size=(200, 4)) * [1, 1000, 0.01, 1] + [
        0,
        20_000,
        5,
        0,
    ]
    design_matrix = np.column_stack([points[:, :3], np.ones(200)])
    coefficients, rss, *_ = np.linalg.lstsq(design_matrix, points[:, 3])
    assert fit(spark, points)[1:] == pytest.approx(
        [*coefficients, (rss[0] / 200) ** 0.5, 1 - rss[0] / 200 / points[:, 3].var()]
    )


@pytest.mark.parametrize(
    "third",
    [lambda a, b: 0.1, lambda a, b: 0.3 * a - 7 * b],
    ids=["constant", "collinear"],
)
def test_rank_deficient_least_squares_is_null_unless_regularised(spark, third):
    points = [(a, b, third(a, b), 2 * a) for a in range(7) for b in range(5)]
    assert tuple(fit(spark, points)) == (35, *[None] * 6)
    assert fit(spark, points, ridge=1e-3)["a"] == pytest.approx(2, rel=0.01)
