"""Each stream must match the batch result when input arrives incrementally across runs and a micro-batch is replayed."""

import os
from dataclasses import replace
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, run_duckdb_query
from tests.landing import (
    timestamp_at,
    list_data_files,
    delete_last_commit,
    copy_landing_part,
    corrupt_data_pages,
    values,
)
from voltyard.plans import inputs
from voltyard.plans.catalog import QUERIES, get_query_sql
from voltyard.sources.feeds import BATTERY, ENVIRONMENT, INVERTER, PRICES, SCANS
from voltyard.sources.schema import InvalidInputError
from voltyard.sources.tables import Table
from voltyard.streaming import battery, outlook, telemetry
from voltyard.streaming.runner import StreamRunner, await_all


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, odd_fleet, landing, warehouse, monkeypatch, name
):
    monkeypatch.setattr(inputs, "scratch_warehouse", lambda _: warehouse)
    for part in range(3):
        if part == 2:
            delete_last_commit(warehouse)
        copy_landing_part(odd_fleet, landing.path, part)
        result_df = QUERIES[name](spark, landing.path)
    assert_same_rows(
        result_df.toArrow(), run_duckdb_query(get_query_sql(name), odd_fleet)
    )


def test_late_readings_retract_only_alert_of_day(landing, warehouse):
    runner = StreamRunner(landing.path, warehouse)
    landing.add(
        SCANS,
        [
            {"ts": timestamp_at(), "temperature": temperature}
            for temperature in [25.0] * 12 + [42.0]
        ],
    )
    await_all(battery.thermal_alerts(runner))
    assert values(battery.read_active_alerts(warehouse), "temperature") == [42.0]
    landing.add(SCANS, [{"ts": timestamp_at(), "temperature": 42.0}] * 8)
    await_all(battery.thermal_alerts(runner))
    assert battery.read_active_alerts(warehouse).collect() == []


def test_stream_recovers_from_failure_between_table_write_and_state_commit(
    landing, warehouse, monkeypatch
):
    runner = StreamRunner(landing.path, warehouse, files_per_batch=1)
    landing.add(
        INVERTER,
        [{"ts": timestamp_at(), "reading_id": 2, "active_power_output_mw": -6.0}],
    )
    landing.add(
        INVERTER,
        [{"ts": timestamp_at(), "reading_id": 1, "active_power_output_mw": -60.0}],
    )

    def append_then_fail(table, df, original_append=Table.append):
        original_append(table, df)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(Table, "append", append_then_fail)
        await_all(telemetry.daily_energy(runner))
    await_all(telemetry.daily_energy(runner))
    assert values(warehouse.live_energy.read(), "samples", "total_charged_mwh") == [
        (1, 1.0)
    ]


def test_late_correction_is_applied_from_state_without_reading_stored_rows(
    landing, warehouse
):
    def ingest_readings(*readings):
        columns = ("reading_id", "ts", "active_power_output_mw")
        path = landing.add(
            INVERTER, [dict(zip(columns, reading)) for reading in readings]
        )
        await_all(telemetry.daily_energy(StreamRunner(landing.path, warehouse)))
        return path

    landing_files = ingest_readings(
        (5, timestamp_at(), -6.0),
        (6, timestamp_at(hours=1), -6.0),
        (7, timestamp_at(hours=2), 3.0),
    ), ingest_readings((8, timestamp_at(days=900), 1.0))
    table_files = list_data_files(warehouse.live_energy.entries.path)
    corrupt_data_pages(*landing_files, *table_files)
    ingest_readings(
        (4, timestamp_at(), -60.0),
        (9, timestamp_at(hours=1), None),
        (7, timestamp_at(hours=2), 3.0),
    )
    (new_file,) = list_data_files(warehouse.live_energy.entries.path) - table_files
    (updated_row,) = pq.ParquetFile(new_file).read().to_pylist()
    assert [
        updated_row[column]
        for column in ("samples", "total_charged_mwh", "rte_percent")
    ] == [3, 1.0, 50.0]


@pytest.mark.parametrize(
    ("stream", "feed"),
    [
        (telemetry.daily_energy, INVERTER),
        (telemetry.power_irradiance, INVERTER),
        (telemetry.heartbeats, INVERTER),
        (battery.rack_spreads, BATTERY),
        (battery.thermal_alerts, SCANS),
        (outlook.market_signals, PRICES),
    ],
)
def test_late_row_appends_only_affected_keys_without_rewriting_files(
    landing, warehouse, stream, feed
):
    def make_row(site_id, hour):
        return {
            "site_id": site_id,
            "ts": timestamp_at(hours=hour),
            "pulled_at": timestamp_at(hours=hour),
        } | dict.fromkeys(
            ("temperature", "module_temperature_c", "price_eur_mwh"), 20.0
        )

    for input_feed in (feed, ENVIRONMENT):
        landing.add(
            input_feed,
            [make_row(site_id, hour) for site_id in range(20) for hour in range(24)],
        )
    await_all(stream(StreamRunner(landing.path, warehouse)))
    files_before = list_data_files(warehouse.root)
    landing.add(feed, [make_row(3, 5)])
    await_all(stream(StreamRunner(landing.path, warehouse)))
    assert files_before < list_data_files(warehouse.root)
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in list_data_files(warehouse.root) - files_before
        )
        <= 2
    )


@pytest.mark.parametrize(
    "stream", [telemetry.daily_energy, partial(telemetry.deliveries, feed=INVERTER)]
)
def test_small_batch_writes_one_file_per_day_regardless_of_task_count(
    landing, warehouse, stream
):
    for site_id in range(12):
        landing.add(
            INVERTER,
            [{"site_id": site_id, "ts": timestamp_at(days=day)} for day in range(2)],
        )
    await_all(stream(StreamRunner(landing.path, warehouse)))
    assert len(list_data_files(warehouse.root)) == 2


def test_day_partition_is_compacted_after_max_appends(landing, warehouse):
    warehouse.live_energy = replace(warehouse.live_energy, max_appends=2)
    for power in (6.0, 12.0, 18.0):
        landing.add(INVERTER, [{"ts": timestamp_at(), "active_power_output_mw": power}])
    await_all(
        telemetry.daily_energy(StreamRunner(landing.path, warehouse, files_per_batch=1))
    )
    assert values(
        warehouse.live_energy.entries.read(), "samples", "total_discharged_mwh"
    ) == [(1, 3.0)]


def test_new_file_with_missing_column_fails_stream_before_write(landing, warehouse):
    runner = StreamRunner(landing.path, warehouse)
    landing.add(INVERTER, [{"ts": timestamp_at(), "active_power_output_mw": 6.0}])
    await_all(telemetry.daily_energy(runner))
    files_before = list_data_files(warehouse.root)
    landing.add_table(
        INVERTER,
        pq.read_table(INVERTER.path(landing.path)).drop_columns("reactive_power_mvar"),
    )
    with pytest.raises(Exception, match="lacks the columns reactive_power_mvar"):
        await_all(telemetry.daily_energy(runner))
    assert list_data_files(warehouse.root) == files_before


def test_new_file_with_old_modification_time_is_ingested(landing, warehouse):
    runner = StreamRunner(landing.path, warehouse)
    landing.add(INVERTER, [{"ts": timestamp_at()}])
    await_all(telemetry.deliveries(runner, INVERTER))
    landing.add(INVERTER, [{"ts": timestamp_at(days=-400)}])
    os.utime(max(list_data_files(landing.path)), (1e9, 1e9))
    await_all(telemetry.deliveries(runner, INVERTER))
    assert values(warehouse.deliveries(INVERTER).read(), "ts") == [
        timestamp_at(days=-400),
        timestamp_at(),
    ]


def test_stream_rejects_missing_landing_directory_or_column(landing, warehouse):
    with pytest.raises(InvalidInputError, match="no landing folder"):
        telemetry.daily_energy(StreamRunner(f"{landing.path}/mistyped", warehouse))
    landing.add_table(INVERTER, pa.table({"reading_id": [1], "site_id": [1]}))
    with pytest.raises(InvalidInputError, match="lacks the columns ts"):
        telemetry.daily_energy(StreamRunner(landing.path, warehouse))


def test_running_stream_processes_new_files(landing, warehouse):
    query = telemetry.daily_energy(
        StreamRunner(landing.path, warehouse, every="200 milliseconds")
    )
    try:
        for hour in (1, 2):
            landing.add(
                INVERTER,
                [{"ts": timestamp_at(hours=hour), "active_power_output_mw": 6.0}],
            )
            query.processAllAvailable()
            assert values(warehouse.live_energy.read(), "total_discharged_mwh") == [
                hour
            ]
    finally:
        query.stop()
