"""Test serving the dashboard from warehouse tables after the landing data has been deleted."""

import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import explode

from tests.comparison import assert_same_rows, run_duckdb_query
from tests.landing import BASE_DATE, timestamp_at, list_data_files, tick, values
from tests.plan_record import recorded_plans
from voltyard import cli, serving
from voltyard.jobs import market, telemetry, weather
from voltyard.operators import dashboard
from voltyard.plans.catalog import QUERIES, get_query_sql
from voltyard.sources.feeds import (
    BATTERY,
    ENVIRONMENT,
    FORECASTS,
    INVERTER,
    PRICES,
    REQUESTS,
    TELEMETRY,
)
from voltyard.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def stored(spark, odd_fleet, tmp_path_factory):
    root = tmp_path_factory.mktemp("serving")
    landing_path = str(shutil.copytree(odd_fleet, root / "landing"))
    warehouse = Warehouse(spark, str(root / "warehouse"))
    telemetry.ingest(landing_path, warehouse)
    market.publish_signals(PRICES.read(spark, landing_path), warehouse)
    weather.publish_estimates(FORECASTS.read(spark, landing_path), warehouse)
    shutil.rmtree(landing_path)
    return warehouse


def test_served_pages_panels_and_recommendations_match_reference_sql(
    spark, odd_fleet, stored
):
    files_before = list_data_files(stored.root)
    for served_df, name in [
        (
            serving.build_dashboard_pages(
                stored, REQUESTS.read_checked(spark, odd_fleet)
            ),
            "serve_stored_dashboard",
        ),
        (serving.weather_panels(stored), "weather_outlook"),
        (serving.recommendations(stored), "strategy_recommendations"),
    ]:
        expected = run_duckdb_query(get_query_sql(name), odd_fleet)
        assert_same_rows(served_df.select(expected.column_names).toArrow(), expected)
    assert list_data_files(stored.root) == files_before


def test_dashboard_prunes_date_partitions_and_pushes_down_site_filter(
    spark, stored, tmp_path
):
    warehouse_copy = Warehouse(
        spark, str(shutil.copytree(stored.root, tmp_path / "copy"))
    )
    for path in list_data_files(Path(warehouse_copy.root, "telemetry")):
        if f"op_date={BASE_DATE}" not in str(path):
            path.write_text("spoilt on purpose, so that reading it fails")
    with recorded_plans() as plans:
        assert values(
            serving.build_dashboard_pages(
                warehouse_copy, dashboard.create_single_request(spark, 1, BASE_DATE)
            ),
            "status",
        ) == ["ok"]
    pushed_filters = re.findall(
        r"Location: .*telemetry.*\n(?:.+\n)*?PushedFilters: (.*)",
        "".join(plan for _, plan in plans),
    )
    assert len(pushed_filters) == 3 and all(
        "(site_id,1)" in filters for filters in pushed_filters
    ), pushed_filters


def test_missing_processed_table_only_empties_dependent_panels(
    spark, landing, warehouse, capsys
):
    for feed in (*TELEMETRY, PRICES):
        landing.add(feed, [{"ts": timestamp_at(), "price_eur_mwh": 5.0}])
    request_df = dashboard.create_single_request(spark, 1, BASE_DATE)
    assert values(
        serving.build_dashboard_pages(warehouse, request_df), "status", "market_run_id"
    ) == [("no_data", None)]
    telemetry.ingest(landing.path, warehouse)
    market.publish_signals(PRICES.read(spark, landing.path), warehouse)
    cli.main(
        [
            "dashboard",
            "--warehouse",
            warehouse.root,
            "--site",
            "1",
            "--day",
            str(BASE_DATE),
        ],
        spark,
    )
    output = " ".join(capsys.readouterr().out.split())
    assert all(
        line in output
        for line in (
            "status | ok",
            "charge_hours | 1",
            "max_temp | NULL",
            "first_action | NULL",
        )
    )


def test_charts_show_temperature_spread_and_load_for_selected_modules(
    spark, landing, warehouse, tmp_path
):
    modules = {
        "battery_module_01": (20.0, 5.0),
        "battery_module_02": (23.0, -6.0),
        "battery_module_03": (40.0, 9.0),
    }
    measure_cols = ("module_temperature_c", "rack_total_current_a")
    landing.add(
        BATTERY,
        [
            {
                "ts": timestamp_at(),
                "battery_module_id": m,
                **dict(zip(measure_cols, modules[m])),
            }
            for m in modules
        ],
    )
    landing.add(
        BATTERY, [{"ts": timestamp_at(days=1)}, {"ts": timestamp_at(), "site_id": 2}]
    )
    telemetry.load_feed(BATTERY.read(spark, landing.path), BATTERY, warehouse)
    charts = serving.get_site_charts(
        warehouse, 1, BASE_DATE, modules=["Rack 01bat1", "Rack 01bat2"]
    )
    assert values(charts.spread, "rack_id", "ts", "delta_t_c") == [
        ("rack_01", timestamp_at(), 3.0)
    ]
    assert values(charts.under_load, "global_module_id") == ["Rack 01bat2"]
    cli_args = ["--warehouse", warehouse.root, "--site", "1", "--day", str(BASE_DATE)]
    cli.main(["charts", *cli_args, "--output", str(tmp_path / "charts")], spark)
    assert values(spark.read.parquet(str(tmp_path / "charts/spread")), "delta_t_c") == [
        20.0
    ]


def test_many_rack_selections_do_not_fan_out_site_readings(spark, landing, monkeypatch):
    racks = [f"rack_{number:02}" for number in range(30)]
    landing.add(
        BATTERY,
        [{"ts": tick(n), "rack_id": rack} for rack in racks for n in range(100)],
    )
    selections = [racks[start:end] for end in range(31) for start in range(end)]
    landing.add(
        REQUESTS,
        [{"date_key": "20260601", "racks": selection} for selection in selections],
    )
    for feed in (ENVIRONMENT, INVERTER):
        landing.add(feed, [{"ts": timestamp_at()}])
    captured_dfs = []
    original_fn = dashboard._battery_figures
    monkeypatch.setattr(
        dashboard,
        "_battery_figures",
        lambda df, keys: captured_dfs.append(df) or original_fn(df, keys),
    )
    report_df = QUERIES["dashboard_report"](spark, landing.path)
    assert values(report_df, "battery_readings", by=["request_id"]) == [
        100 * len(selection) for selection in selections
    ]
    assert sum(df.select(explode("readings")).count() for df in captured_dfs) == 3000
