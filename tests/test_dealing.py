"""Test repartitioning of large tables: results are unchanged and sample deduplication needs no extra shuffle."""

import re

import pytest

from tests.comparison import assert_same_rows, run_duckdb_query
from tests.landing import list_data_files, tick, values
from tests.plan_record import get_physical_plan, recorded_plans
from voltyard.jobs import telemetry
from voltyard.keys import SITE_KEY
from voltyard.operators import dashboard, dealing
from voltyard.operators.readings import operating_date
from voltyard.plans.catalog import QUERIES, get_query_sql
from voltyard.sources.feeds import BATTERY, ENVIRONMENT, INVERTER

SHUFFLE_BY_SAMPLE = re.compile(r"Exchange hashpartitioning\([^)]*\b(tick|reading_id)#")
FULL_SCAN_QUERIES = [
    "selection_chart_series",
    "serve_stored_dashboard",
    "ingest_telemetry",
    "ingest_battery_readings",
    "export_battery_csv",
    "remaining_life_forecast",
    "module_fault_prediction",
    "thermal_risk_bands",
    "thermal_model_fit",
    "rack_daily_summary",
    "weather_degradation_attribution",
    "dashboard_report",
    "metric_series",
    "voltage_residual",
    "thermal_step_residual",
    "capacity_fade",
    "robust_resistance_fit",
]


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the target bytes per task so that small test datasets are treated as large tables."""
    monkeypatch.setattr(dealing, "TASK_BYTES", 8_000)


def test_partition_count_scales_with_input_size(spark, landing, monkeypatch):
    input_bytes = landing.add(BATTERY, [{"ts": tick(0)}]).stat().st_size
    monkeypatch.setattr(dealing, "TASK_BYTES", 100)
    assert dealing.repartition_by_keys(
        BATTERY.read(spark, landing.path), SITE_KEY
    ).rdd.getNumPartitions() == -(-input_bytes // 100)


def test_merge_into_large_partitions_copies_unmatched_rows_via_anti_join(
    spark, landing, warehouse, monkeypatch
):
    def create_batch(*rows):
        path = landing.add(
            BATTERY,
            [
                {"reading_id": reading_id, "ts": tick(tick_index)}
                for reading_id, tick_index in rows
            ],
        )
        return BATTERY.read_files(spark, [str(path)])

    telemetry.load_feed(
        create_batch((10, 0), (11, 1), (12, 144), (13, 288)), BATTERY, warehouse
    )
    late_df = create_batch((20, 1), (21, 2), (1, 144), (22, 432))
    monkeypatch.setattr(dealing, "TASK_BYTES", 500)
    for _ in range(2):
        with recorded_plans() as plans:
            telemetry.merge_readings(late_df, BATTERY, warehouse)
        assert any("LeftAnti" in plan for _, plan in plans)
        stored_rows = values(
            warehouse.readings(BATTERY).read(), "reading_id", "merge_action"
        )
        assert stored_rows == [
            (10, "kept"),
            (12, "kept"),
            (13, "kept"),
            (20, "updated"),
            (21, "inserted"),
            (22, "inserted"),
        ]


def test_compaction_deduplicates_and_writes_with_one_shuffle(
    spark, landing, warehouse, small_tasks
):
    landing.add(
        BATTERY,
        [
            {"reading_id": reading_id, "ts": tick(reading_id // 2)}
            for reading_id in range(4)
        ],
    )
    df = BATTERY.read(spark, landing.path).withColumn(
        "op_date", operating_date(BATTERY)
    )
    warehouse.deliveries(BATTERY).append_batch(df, 0)
    with recorded_plans() as plans:
        telemetry.compact_deliveries(BATTERY, warehouse, tick(144).date())
    (write_plan,) = (plan for _, plan in plans if "max_by" in plan)
    assert len(
        re.findall(r"Exchange \w+partitioning", write_plan)
    ) == 1 and not SHUFFLE_BY_SAMPLE.search(write_plan)
    assert values(warehouse.deliveries(BATTERY).read(), "reading_id") == [1, 3]


@pytest.mark.parametrize("name", FULL_SCAN_QUERIES)
def test_repartitioned_query_does_not_shuffle_by_sample_key(
    spark, odd_fleet, small_tasks, name
):
    with recorded_plans() as plans:
        result = QUERIES[name](spark, odd_fleet).toArrow()
    assert result.num_rows > 0
    assert not any(SHUFFLE_BY_SAMPLE.search(plan) for _, plan in plans)
    if sql := get_query_sql(name):
        assert_same_rows(result, run_duckdb_query(sql, odd_fleet))


def test_ingest_deduplicates_and_writes_with_one_sort(spark, landing, warehouse):
    readings = [
        (1, tick(1), 50.0),
        (3, tick(1), None),
        (3, tick(1), None),
        (2, tick(0), 40.0),
    ]
    landing.add(
        BATTERY,
        [dict(zip(("reading_id", "ts", "soc_percent"), row)) for row in readings],
    )
    for feed in (ENVIRONMENT, INVERTER):
        landing.add(feed, [{"ts": tick(0)}])
    with recorded_plans() as plans:
        telemetry.ingest(landing.path, warehouse)
    write_plans = [plan for _, plan in plans if "max_by" in plan]
    assert [
        (plan.count("Sort ["), plan.count("HashAggregate")) for plan in write_plans
    ] == [(1, 0)] * 3
    stored_df = warehouse.readings(BATTERY).read()
    assert values(stored_df, "reading_id", "soc_percent", "deliveries") == [
        (2, 40.0, 1),
        (3, None, 3),
    ]


@pytest.mark.parametrize(
    ("tasks", "chosen", "split"),
    [(200, "1g", 2**30), (201, "1g", 2000), (201, "2001b", 2000), (201, "1KB", 1024)],
)
def test_split_size_is_capped_only_for_sort_based_shuffles(
    spark, landing, monkeypatch, tasks, chosen, split
):
    input_bytes = (
        landing.add(BATTERY, [{"ts": tick(i)} for i in range(500)]).stat().st_size
    )
    monkeypatch.setattr(dealing, "SPLIT_BYTES", 2000)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", chosen)
    raw_df = BATTERY.read(session, landing.path)
    dealing.repartition_by_keys(raw_df, SITE_KEY, tasks)
    assert raw_df.rdd.getNumPartitions() == -(-input_bytes // split)


@pytest.mark.parametrize(
    "name",
    [
        "ingest_battery_readings",
        "metric_series",
        "voltage_residual",
        "thermal_step_residual",
        "capacity_fade",
    ],
)
def test_query_with_sort_based_shuffle_scans_small_splits(
    spark, odd_fleet, small_tasks, monkeypatch, name
):
    monkeypatch.setattr(dealing, "SPLIT_BYTES", 4_000)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.shuffle.sort.bypassMergeThreshold", "1")
    assert_same_rows(
        QUERIES[name](session, odd_fleet).toArrow(),
        run_duckdb_query(get_query_sql(name), odd_fleet),
    )
    input_bytes = sum(
        path.stat().st_size for path in list_data_files(BATTERY.path(odd_fleet))
    )
    assert (
        BATTERY.read(session, odd_fleet).rdd.getNumPartitions() >= input_bytes / 4_000
    )


def test_dashboard_report_shuffles_by_selection_and_rack_not_timestamp(
    spark, odd_fleet, monkeypatch
):
    monkeypatch.setattr(dashboard, "TASK_MODULE_DAYS", 1)
    report_df = QUERIES["dashboard_report"](spark, odd_fleet)
    assert re.search(
        r"Exchange hashpartitioning\(selection_id#\w+, rack_id#\w+, \d+\)",
        get_physical_plan(report_df),
    )
    assert not re.search(
        r"Exchange hashpartitioning\([^)]*\bts#", get_physical_plan(report_df)
    )
    assert_same_rows(
        report_df.toArrow(),
        run_duckdb_query(get_query_sql("dashboard_report"), odd_fleet),
    )
