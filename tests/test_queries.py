"""Check each named query against its reference SQL on sample and edge-case data, and inspect its physical plans."""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, run_duckdb_query
from tests.landing import LandingBuilder
from tests.plan_record import LABEL_PROPERTY, recorded_plans
from voltyard.plans.catalog import QUERIES, get_query_sql
from voltyard.sources import feeds
from voltyard.sources.schema import InvalidInputError

STATED_IN_SQL = [name for name in QUERIES if get_query_sql(name)]
PYTHON_WORKER_QUERIES = {
    "cycle_depth_counts",
    "peeled_thermal_anomalies",
    "robust_resistance_fit",
    "efficiency_loss_causes",
}


def run_selected_queries(request, spark, landing_path):
    """Run the queries of the tests that use the calling fixture, concurrently because none saturates Spark alone."""

    def run_query(name):
        spark.sparkContext.setLocalProperty(LABEL_PROPERTY, name)
        return QUERIES[name](spark, landing_path).toArrow()

    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in dict.fromkeys(names)}


@pytest.fixture(scope="module")
def on_odd_fleet(request, spark, odd_fleet):
    return run_selected_queries(request, spark, odd_fleet)


@pytest.fixture(scope="module")
def plans_by_query():
    return defaultdict(str)


@pytest.fixture(scope="module")
def on_small_fleet(request, spark, small_fleet, plans_by_query):
    with recorded_plans() as plans:
        futures = run_selected_queries(request, spark, small_fleet)
    for name, plan in plans:
        plans_by_query[name] += plan
    return futures


@pytest.fixture(scope="module")
def on_empty_feeds(request, spark, tmp_path_factory):
    landing = LandingBuilder(tmp_path_factory.mktemp("empty_feeds"))
    for feed in vars(feeds).values():
        if isinstance(feed, feeds.Feed):
            landing.add(feed, [])
    return run_selected_queries(request, spark, landing.path)


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_query_matches_reference_sql_on_edge_case_data(on_odd_fleet, odd_fleet, name):
    actual = on_odd_fleet[name].result()
    assert actual.num_rows > 0
    assert_same_rows(actual, run_duckdb_query(get_query_sql(name), odd_fleet))


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_query_matches_reference_sql_on_sample_data(on_small_fleet, small_fleet, name):
    actual = on_small_fleet[name].result()
    assert_same_rows(actual, run_duckdb_query(get_query_sql(name), small_fleet))


@pytest.mark.parametrize("name", QUERIES)
def test_plans_have_no_cross_join_unpartitioned_window_or_row_wise_udf(
    on_small_fleet, plans_by_query, name
):
    plans = plans_by_query[name]
    assert plans and None not in plans_by_query
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plans
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plans)
    assert ("ArrowEvalPython" in plans) == (name in PYTHON_WORKER_QUERIES)


@pytest.mark.parametrize(
    ("name", "feed", "scans"),
    [
        ("ingest_telemetry", feeds.BATTERY, 2),
        ("load_daily_telemetry", feeds.BATTERY, 1),
        ("refresh_market_signals", feeds.PRICES, 2),
        ("refresh_weather_estimates", feeds.FORECASTS, 2),
        ("dashboard_report", feeds.BATTERY, 1),
        ("telemetry_completeness", feeds.BATTERY, 1),
        ("module_thermal_anomalies", feeds.BATTERY, 1),
        ("robust_resistance_fit", feeds.BATTERY, 1),
        ("signal_backtest", feeds.PRICES, 1),
        ("strategy_recommendations", feeds.PRICES, 2),
    ],
)
def test_large_feeds_have_no_redundant_scans(
    on_small_fleet, plans_by_query, name, feed, scans
):
    assert (
        len(
            re.findall(
                rf"^Location: .*/{feed.location}", plans_by_query[name], re.MULTILINE
            )
        )
        == scans
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_feeds_produce_no_rows(on_empty_feeds, name):
    if name == "refresh_weather_estimates":
        assert isinstance(on_empty_feeds[name].exception(), InvalidInputError)
    else:
        actual = on_empty_feeds[name].result()
        assert actual.num_rows == 0
