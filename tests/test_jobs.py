"""Tests for batch job output: idempotent reruns, failure recovery and partition isolation."""

import logging
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error

from tests.comparison import assert_same_rows, run_duckdb_query
from tests.landing import (
    BASE_DATE,
    timestamp_at,
    list_data_files,
    make_forecast_body,
    values,
)
from voltyard.jobs import export, market, reports, sync, telemetry, weather
from voltyard.operators.weather import best_forecast
from voltyard.plans.catalog import get_query_sql
from voltyard.sources import tables
from voltyard.sources.feeds import (
    BATTERY,
    ENVIRONMENT,
    FORECASTS,
    INVERTER,
    PAYLOADS,
    PRICES,
    TELEMETRY,
)
from voltyard.sources.schema import InvalidInputError
from voltyard.sources.tables import Table

NEXT_DAY = BASE_DATE + timedelta(days=1)


@pytest.fixture
def landed(spark, landing):
    """Return a function that writes rows to a new landing file and reads only that file as a DataFrame."""

    def write_and_read(feed, rows):
        existing_files = list_data_files(landing.path)
        landing.add(feed, rows)
        (new_file,) = list_data_files(landing.path) - existing_files
        return spark.read.parquet(str(new_file))

    return write_and_read


def list_partition_files(table, day):
    return list_data_files(f"{table.path}/{table.partition_by[0]}={day}")


def test_ingest_quarantines_reports_and_overwrites_only_target_partition(
    landing, warehouse
):
    for feed in TELEMETRY:
        landing.add(
            feed,
            [
                {"ts": timestamp_at()},
                {"ts": timestamp_at()},
                {"ts": timestamp_at(days=1)},
                {"ts": None},
            ],
        )
    landing.add(BATTERY, [{"ts": timestamp_at(), "rack_id": None}])
    loads = telemetry.ingest(landing.path, warehouse)
    assert [(load.path, load.rows) for load in loads] == [
        (warehouse.readings(feed).path, 2) for feed in TELEMETRY
    ]
    table = warehouse.readings(BATTERY)
    quarantine = warehouse.rejected_readings(BATTERY)
    next_day_files = list_partition_files(table, NEXT_DAY)

    landing.add(
        BATTERY, [{"ts": timestamp_at(hours=1)}, {"ts": timestamp_at(days=1, hours=1)}]
    )
    loads = telemetry.ingest(landing.path, warehouse, BASE_DATE)
    assert values(table.read(), "ts") == [
        timestamp_at(),
        timestamp_at(hours=1),
        timestamp_at(days=1),
    ]
    assert values(quarantine.read(), "reason") == ["missing_rack_id", "missing_ts"]
    assert list_partition_files(table, NEXT_DAY) == next_day_files != set()
    landing.add(BATTERY, [{"ts": timestamp_at(hours=2)}])
    report = telemetry.build_ingest_report(loads).filter("feed = 'battery'")
    assert [tuple(row) for row in report.collect()] == [
        ("battery", 1, BASE_DATE, 5, 2, 1, 2)
    ]


def test_ingest_writes_nothing_if_feed_is_missing_columns(landing, warehouse):
    landing.add(ENVIRONMENT, [{"ts": timestamp_at()}])
    landing.add(INVERTER, [{"ts": timestamp_at()}])
    landing.add_table(BATTERY, pa.table({"reading_id": [1], "site_id": [1]}))
    with pytest.raises(
        InvalidInputError, match="battery feed lacks the columns ts, rack_id"
    ):
        telemetry.ingest(landing.path, warehouse)
    assert not Path(warehouse.root).exists()


@pytest.mark.parametrize("column", ["active_power_output_mw", "ts", "site_id"])
def test_ingest_writes_nothing_if_any_file_is_missing_a_column(
    landing, warehouse, column
):
    for feed in TELEMETRY:
        landing.add(feed, [{"ts": timestamp_at(), "active_power_output_mw": 6.0}])
    landing.add_table(
        INVERTER, pq.read_table(INVERTER.path(landing.path)).drop_columns(column)
    )
    landing.add(INVERTER, [{"ts": timestamp_at()}])
    with pytest.raises(
        InvalidInputError, match=f"inverter feed lacks the columns {column} in .*part-"
    ):
        telemetry.ingest(landing.path, warehouse)
    assert not Path(warehouse.root).exists()


def test_failed_load_preserves_existing_partition(landed, warehouse):
    df = landed(INVERTER, [{"ts": timestamp_at(), "active_power_output_mw": 1.0}])
    telemetry.load_feed(df, INVERTER, warehouse)
    failing_df = df.withColumn(
        "active_power_output_mw", raise_error(lit("disk gone")).cast("double")
    )
    with pytest.raises(Exception, match="disk gone"):
        telemetry.load_feed(failing_df, INVERTER, warehouse)
    assert telemetry.load_feed(df, INVERTER, warehouse, NEXT_DAY).rows == 0
    assert values(warehouse.readings(INVERTER).read(), "active_power_output_mw") == [
        1.0
    ]


def test_reloading_day_clears_previously_rejected_rows(landed, warehouse):
    telemetry.load_feed(landed(INVERTER, [{"ts": None}]), INVERTER, warehouse)
    assert warehouse.rejected_readings(INVERTER).read().count() == 1
    telemetry.load_feed(landed(INVERTER, [{"ts": timestamp_at()}]), INVERTER, warehouse)
    assert warehouse.rejected_readings(INVERTER).read().count() == 0


def test_merge_is_idempotent_and_preserves_other_partitions(landed, warehouse):
    existing_rows = [
        {
            "ts": timestamp_at(hours=hours),
            "reading_id": 50 + hours,
            "grid_condition_ok": 1,
        }
        for hours in (0, 1, 30)
    ]
    telemetry.load_feed(landed(ENVIRONMENT, existing_rows), ENVIRONMENT, warehouse)
    table = warehouse.readings(ENVIRONMENT)
    next_day_files = list_partition_files(table, NEXT_DAY)
    late_df = landed(
        ENVIRONMENT,
        [
            {"ts": timestamp_at(hours=hours), "reading_id": n}
            for hours, n in ((0, 1), (1, 99), (2, 2))
        ],
    )
    for _ in range(2):
        telemetry.merge_readings(late_df, ENVIRONMENT, warehouse)
        merged_rows = values(
            table.read(), "reading_id", "merge_action", "grid_condition_ok", by=["ts"]
        )
        assert merged_rows == [
            (50, "kept", 1),
            (99, "updated", None),
            (2, "inserted", None),
            (80, "kept", 1),
        ]
    assert list_partition_files(table, NEXT_DAY) == next_day_files != set()
    assert not list_data_files(f"{table.path}.staging")


def test_merge_interrupted_during_file_swap_loses_no_data(
    landed, warehouse, monkeypatch
):
    telemetry.load_feed(
        landed(ENVIRONMENT, [{"ts": timestamp_at()}]), ENVIRONMENT, warehouse
    )
    late_df = landed(ENVIRONMENT, [{"ts": timestamp_at(hours=1)}])
    table = warehouse.readings(ENVIRONMENT)

    def delete_old_files_and_fail(*_):
        for path in list_partition_files(table, BASE_DATE):
            path.unlink()
        raise OSError("stopped")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(Table, "_publish", delete_old_files_and_fail)
        telemetry.merge_readings(late_df, ENVIRONMENT, warehouse)
    telemetry.merge_readings(late_df, ENVIRONMENT, warehouse)
    telemetry.merge_readings(
        landed(ENVIRONMENT, [{"ts": timestamp_at(hours=2)}]), ENVIRONMENT, warehouse
    )
    telemetry.merge_readings(late_df, ENVIRONMENT, warehouse)
    assert values(table.read(), "merge_action", by=["ts"]) == [
        "kept",
        "inserted",
        "inserted",
    ]


def test_read_returns_complete_partitions_after_interrupted_file_swap(
    landed, warehouse, monkeypatch
):
    telemetry.load_feed(
        landed(ENVIRONMENT, [{"ts": timestamp_at()}, {"ts": timestamp_at(days=1)}]),
        ENVIRONMENT,
        warehouse,
    )
    table = warehouse.readings(ENVIRONMENT)
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(Table, "_publish", lambda *_: 1 / 0)
        telemetry.merge_readings(
            landed(ENVIRONMENT, [{"ts": timestamp_at(hours=1)}]), ENVIRONMENT, warehouse
        )
    assert values(table.read(), "ts") == [
        timestamp_at(),
        timestamp_at(hours=1),
        timestamp_at(days=1),
    ]
    for path in list_partition_files(table, BASE_DATE):
        path.unlink()
    assert values(table.read([BASE_DATE]), "ts") == [
        timestamp_at(),
        timestamp_at(hours=1),
    ]
    assert values(table.read([NEXT_DAY]), "ts") == [timestamp_at(days=1)]
    assert table.read().columns == list(table.schema)


def test_daily_reports_from_warehouse_match_reference_sql(odd_fleet, warehouse):
    telemetry.ingest(odd_fleet, warehouse)
    for name, table in reports.publish_daily_reports(warehouse, [BASE_DATE]).items():
        expected = run_duckdb_query(
            f"FROM ({get_query_sql(name)}) WHERE op_date = DATE '{BASE_DATE}'",
            odd_fleet,
        )
        assert_same_rows(table.read().toArrow(), expected)


def test_later_pull_in_same_minute_replaces_only_its_own_snapshot(landed, warehouse):
    initial_df = landed(
        PRICES,
        [
            {"site_id": s, "ts": timestamp_at(hours=h), "price_eur_mwh": 5.0}
            for s in (1, 2)
            for h in (0, 1)
        ],
    )
    retry_df = landed(
        PRICES,
        [{"ts": timestamp_at(), "pulled_at": timestamp_at(minutes=15, seconds=30)}],
    )
    for pulls_df in (initial_df, retry_df, initial_df, retry_df):
        market.archive_pulls(pulls_df, warehouse)
    archived_rows = values(
        warehouse.market_archive.read(), "site_id", "run_id", "price_eur_mwh"
    )
    assert archived_rows == [
        (1, "20260601_0015", None),
        (2, "20260601_0015", 5.0),
        (2, "20260601_0015", 5.0),
    ]


@pytest.mark.parametrize(
    ("feed", "archive", "table"),
    [
        (PRICES, market.archive_pulls, "market_archive"),
        (PAYLOADS, weather.extract_forecasts, "weather_archive"),
    ],
)
def test_new_pull_appends_and_retry_rewrites_only_its_hour_partition(
    landed, warehouse, feed, archive, table
):
    def make_pulls(*pull_keys):
        common_fields = {"ts": timestamp_at(), "body": make_forecast_body([1.0])}
        return landed(
            feed,
            [
                {"site_id": site, "pulled_at": pulled_at} | common_fields
                for site, pulled_at in pull_keys
            ],
        )

    table = getattr(warehouse, table)
    archive(
        make_pulls(
            *(
                (site, timestamp_at(hours=hour))
                for site in range(20)
                for hour in (0, 8, 16)
            )
        ),
        warehouse,
    )
    files = list_data_files(table.path)
    assert archive(
        make_pulls(
            (3, timestamp_at(hours=8, minutes=5)),
            (99, timestamp_at(hours=8)),
            (3, timestamp_at(hours=9)),
        ),
        warehouse,
    ) == [BASE_DATE]
    assert files < list_data_files(table.path)
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(table.path) - files
        )
        == 3
    )

    files = list_data_files(table.path)
    archive(
        make_pulls(
            (3, timestamp_at(hours=16, seconds=30)),
            (4, timestamp_at(hours=8, minutes=5)),
        ),
        warehouse,
    )
    assert {file.parent.name for file in files - list_data_files(table.path)} == {
        "run_hour=16"
    }
    assert table.read().count() == 64
    assert values(
        table.read().filter("site_id = 3 AND run_hour = 16"), "pulled_at"
    ) == [timestamp_at(hours=16, seconds=30)]


def test_archive_completes_partial_pull_and_compacts_after_max_appends(
    landed, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_APPENDS", 2)
    for site, hours in ((1, 1), (1, 3), (2, 1), (3, 1)):
        market.archive_pulls(
            landed(
                PRICES,
                [{"site_id": site, "ts": timestamp_at(hours=n)} for n in range(hours)],
            ),
            warehouse,
        )
    assert values(warehouse.market_archive.read(), "site_id") == [1, 1, 1, 2, 3]
    assert len(list_data_files(warehouse.market_archive.path)) == 1


def test_publish_overwrites_table_with_selected_run(landed, warehouse):
    assert warehouse.processed_market.read().collect() == []
    pulls_df = landed(
        PRICES,
        [
            {"site_id": s, "ts": timestamp_at(), "pulled_at": timestamp_at(hours=h)}
            for s, h in ((1, 1), (1, 2), (2, 3))
        ],
    )
    market.publish_signals(pulls_df, warehouse)
    assert values(warehouse.processed_market.read(), "run_id") == [
        "20260601_0200",
        "20260601_0300",
    ]
    market.publish_signals(pulls_df, warehouse, "20260601_0100")
    assert values(warehouse.processed_market.read(), "site_id", "run_id") == [
        (1, "20260601_0100")
    ]
    market.publish_signals(pulls_df, warehouse, "20260601_0900")
    assert warehouse.processed_market.read().collect() == []


def test_invalid_forecasts_do_not_overwrite_published_estimates(landed, warehouse):
    pulls_df = landed(FORECASTS, [{"ts": timestamp_at(), "temperature_2m": 20.0}])
    weather.publish_estimates(pulls_df, warehouse)
    for input_df, run_id in (
        (pulls_df.limit(0), None),
        (pulls_df.drop("temperature_2m"), None),
        (pulls_df, "20260601_0900"),
    ):
        with pytest.raises(InvalidInputError):
            weather.publish_estimates(input_df, warehouse, run_id)
    assert values(warehouse.processed_weather.read(), "temperature_2m") == [20.0]


def test_extract_forecasts_warns_quarantines_and_replaces_entire_run(
    landed, warehouse, caplog
):
    initial_df = landed(
        PAYLOADS, [{"body": make_forecast_body([60.0, None, 20.0])}, {"body": "{}"}]
    )
    with caplog.at_level(logging.WARNING):
        weather.extract_forecasts(initial_df, warehouse)
    assert all(
        message in caplog.text
        for message in ("'empty_section': 1", "missing values", "temperatures outside")
    )
    archive = warehouse.weather_archive
    hourly_rows = values(archive.read(), "temperature_2m", "temperature_out_of_range")
    assert hourly_rows == [(20, False), (40, False), (60, True)]

    weather.extract_forecasts(
        landed(PAYLOADS, [{"body": make_forecast_body([5.0])}]), warehouse, strict=True
    )
    weather.extract_forecasts(initial_df, warehouse)
    with pytest.raises(InvalidInputError, match="empty_section"):
        weather.extract_forecasts(initial_df, warehouse, strict=True)
    assert values(archive.read(), "temperature_2m") == [5.0]
    assert values(warehouse.rejected_payloads.read(), "body", "verdict") == [
        ("{}", "empty_section")
    ]


def test_merge_forecasts_is_order_independent_and_idempotent(landed, warehouse):
    older_df, newer_df = (
        landed(
            FORECASTS,
            [
                {
                    "ts": timestamp_at(hours=9),
                    "pulled_at": timestamp_at(hours=hours),
                    **measures,
                }
            ],
        )
        for hours, measures in (
            (1, {"temperature_2m": 10.0, "cloudcover_percent": 5.0}),
            (2, {"temperature_2m": 12.0}),
        )
    )
    for pulls_df in (newer_df, older_df, newer_df):
        weather.merge_forecasts(pulls_df, warehouse)
    (merged_row,) = best_forecast(warehouse.best_forecast.read()).collect()
    assert tuple(merged_row) == (
        1,
        timestamp_at(hours=9),
        12.0,
        5.0,
        None,
        None,
        2,
        timestamp_at(hours=1),
        timestamp_at(hours=2),
    )


def test_failing_sync_branch_is_retried_twice_without_blocking_other_branch(
    landing, warehouse, monkeypatch
):
    landing.add(PRICES, [{"ts": timestamp_at(), "price_eur_mwh": 5.0}])
    landing.add(
        PAYLOADS,
        [
            {"body": make_forecast_body([1.0, 2.0])},
            {"body": None, "pulled_at": timestamp_at(hours=3)},
        ],
    )
    failures = [OSError("storage is down")] * 5
    original_archive_pulls = market.archive_pulls

    def flaky_archive_pulls(*args):
        if failures:
            raise failures.pop()
        return original_archive_pulls(*args)

    monkeypatch.setattr(market, "archive_pulls", flaky_archive_pulls)
    with pytest.raises(OSError, match="storage is down"):
        sync.sync(landing.path, warehouse, delay_seconds=0)
    assert len(failures) == 2
    assert values(warehouse.processed_weather.read(), "estimated_power_kw") == [
        60.0,
        60.0,
    ]
    assert values(
        sync.build_sync_report(landing.path, warehouse), "status", by=["branch"]
    ) == ["missing", "stale"]

    sync.sync(landing.path, warehouse, delay_seconds=0)
    report = values(
        sync.build_sync_report(landing.path, warehouse),
        "branch",
        "pulls",
        "published_rows",
        "status",
    )
    assert report == [("market", 1, 1, "fresh"), ("weather", 2, 2, "stale")]


def test_sync_writes_only_partitions_with_new_pulls(landing, warehouse):
    def add_pull(site, day):
        pull = {
            "site_id": site,
            "pulled_at": timestamp_at(days=day),
            "ts": timestamp_at(days=day),
        }
        landing.add(PRICES, [pull | {"price_eur_mwh": 5.0}])
        landing.add(PAYLOADS, [pull | {"body": make_forecast_body([1.0], pull["ts"])}])

    for site, day in ((1, 0), (1, 2), (2, 0), (3, 0)):
        add_pull(site, day)
    sync.sync(landing.path, warehouse)
    files = list_data_files(warehouse.root)
    sync.sync(landing.path, warehouse)
    assert list_data_files(warehouse.root) == files

    add_pull(1, 1)
    add_pull(2, 1)
    sync.sync(landing.path, warehouse)
    for archive in (warehouse.market_archive, warehouse.weather_archive):
        assert (
            list_data_files(archive.path) - files
            == list_partition_files(archive, NEXT_DAY)
            != set()
        )
    for published_table in (warehouse.processed_market, warehouse.processed_weather):
        assert values(published_table.read(), "site_id", "pulled_at") == [
            (1, timestamp_at(days=2)),
            (2, timestamp_at(days=1)),
            (3, timestamp_at()),
        ]


def test_sync_reprocesses_files_after_failure_before_publish(
    landing, warehouse, monkeypatch
):
    landing.add(PAYLOADS, [])
    landing.add(PRICES, [{"ts": timestamp_at()}])
    sync.sync(landing.path, warehouse)
    landing.add(PRICES, [{"ts": timestamp_at(hours=1)}])
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(market, "publish_archived_signals", lambda *_: 1 / 0)
        sync.sync(landing.path, warehouse, retries=0)
    sync.sync(landing.path, warehouse)
    assert values(warehouse.processed_market.read(), "ts") == [
        timestamp_at(),
        timestamp_at(hours=1),
    ]


def test_both_weather_publishers_use_utc(landed, warehouse):
    weather.publish_estimates(
        landed(FORECASTS, [{"site_id": 1, "ts": timestamp_at(hours=-2)}]), warehouse
    )
    bodies = {
        2: make_forecast_body([1.0], start=timestamp_at()),
        3: make_forecast_body([1.0]).replace("7200", "null"),
    }
    weather.extract_forecasts(
        landed(PAYLOADS, [{"site_id": site, "body": bodies[site]} for site in bodies]),
        warehouse,
    )
    weather.publish_archived_estimates(warehouse)
    assert values(warehouse.processed_weather.read(), "ts", by=["site_id"]) == [
        timestamp_at(hours=-2),
        timestamp_at(hours=-2),
        None,
    ]
    assert values(warehouse.weather_archive.read(), "ts") == [
        timestamp_at(),
        timestamp_at(),
    ]


def test_reexport_drops_partitions_missing_from_new_data(spark, landed, tmp_path):
    path = str(tmp_path / "export")
    export.export_battery_csv(
        landed(BATTERY, [{"ts": timestamp_at()}, {"ts": timestamp_at(days=1)}]), path
    )
    export.export_battery_csv(landed(BATTERY, [{"ts": timestamp_at(hours=1)}]), path)
    assert values(export.read_battery_csv(spark, path), "ts") == [timestamp_at(hours=1)]


def test_reexport_overwrites_partition_files(spark, landed, tmp_path):
    path = str(tmp_path / "export")
    export.export_battery_csv(
        landed(BATTERY, [{"ts": timestamp_at(), "rack_id": "old"}]), path
    )
    racks = ["", " padded ", "#1", "NULL", "\\N", 'a,"b"\\', "two\r\nlines"]
    export.export_battery_csv(
        landed(
            BATTERY,
            [{"ts": timestamp_at(seconds=-1), "rack_id": r} for r in (None, *racks)],
        ),
        path,
    )
    assert values(export.read_battery_csv(spark, path), "rack_id") == [None, *racks]
    (file,) = list_data_files(path)
    assert file.parent.name == f"op_date={BASE_DATE}"
    assert file.read_text().splitlines()[0] == ",".join(BATTERY.schema)
