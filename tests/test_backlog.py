"""Tests for incremental ingestion from a landing folder. Processed files are corrupted to verify they are not reread."""

from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows
from tests.landing import (
    BASE_DATE,
    timestamp_at,
    list_data_files,
    copy_landing_part,
    corrupt_files_preserving_stat,
    tick,
    values,
)
from voltyard import cli
from voltyard.jobs import backlog, telemetry
from voltyard.sources.feeds import BATTERY, INVERTER, INVERTER_MEASURES, TELEMETRY
from voltyard.sources.folders import Folder
from voltyard.sources.schema import InvalidInputError
from voltyard.sources.warehouse import Warehouse

LAST_DAY = BASE_DATE - timedelta(1)
NEXT_DAY = BASE_DATE + timedelta(1)
RESET_DAY = date(2000, 1, 1)


@pytest.fixture
def land(landing):
    """Return a function that writes (reading_id, ts) rows to one inverter landing file."""
    return lambda *rows: landing.add(
        INVERTER, [{"reading_id": reading_id, "ts": ts} for reading_id, ts in rows]
    )


@pytest.fixture
def catch_up(landing, warehouse, monkeypatch):
    """Return a function that ingests only the inverter feed and returns (new or changed file count, loaded days, merged days)."""
    monkeypatch.setattr(backlog, "TELEMETRY", [INVERTER])

    def run():
        (result,) = backlog.catch_up(landing.path, warehouse)
        return result.files, result.loaded, result.merged

    return run


def get_stored_ids(warehouse):
    return values(warehouse.readings(INVERTER).read(), "reading_id")


def get_rejected_ids(warehouse):
    return values(warehouse.rejected_readings(INVERTER).read(), "reading_id")


def truncate_file(path, num_rows):
    pq.write_table(pq.read_table(path).slice(0, num_rows), path)


def write_site_file(site_dir, num_samples):
    (site_dir / "inverter").mkdir(parents=True, exist_ok=True)
    columns = {
        "timestamp": [tick(n) for n in range(num_samples)],
        **dict.fromkeys(INVERTER_MEASURES, [1.0] * num_samples),
    }
    pq.write_table(
        pa.table(columns), site_dir / f"inverter/inv_{BASE_DATE:%Y%m%d}.parquet"
    )


def test_merges_late_and_clock_reset_rows_without_rereading_processed_files(
    land, catch_up, warehouse
):
    first_file = land(
        (1, timestamp_at(days=-1)),
        (2, timestamp_at()),
        (5, timestamp_at(hours=1)),
        (6, datetime(2000, 1, 1)),
        (7, None),
    )
    assert catch_up() == (1, [RESET_DAY, LAST_DAY, BASE_DATE], [])
    corrupt_files_preserving_stat(first_file)
    unchanged_files = list_data_files(
        f"{warehouse.readings(INVERTER).path}/op_date={LAST_DAY}"
    )
    land(
        (8, timestamp_at()),
        (4, timestamp_at(hours=1)),
        (9, datetime(2000, 1, 1, 5)),
        (10, timestamp_at(days=1)),
        (11, None),
    )
    assert catch_up() == (1, [NEXT_DAY], [RESET_DAY, BASE_DATE])
    assert (get_stored_ids(warehouse), get_rejected_ids(warehouse)) == (
        [1, 5, 6, 8, 9, 10],
        [7, 11],
    )
    files = list_data_files(warehouse.root)
    assert (
        unchanged_files < files
        and catch_up() == (0, [], [])
        and list_data_files(warehouse.root) == files
    )


def test_rewritten_file_retracts_removed_rows_and_restores_superseded_rows(
    land, catch_up, warehouse
):
    other_day_file = land((1, timestamp_at(days=-1)))
    _ = land((2, timestamp_at()))
    rewritten_file = land(
        (3, timestamp_at(hours=1)),
        (4, timestamp_at()),
        (5, timestamp_at(days=1)),
        (6, None),
    )
    catch_up()
    assert (get_stored_ids(warehouse), get_rejected_ids(warehouse)) == (
        [1, 3, 4, 5],
        [6],
    )
    corrupt_files_preserving_stat(other_day_file)
    truncate_file(rewritten_file, 1)
    assert catch_up() == (1, [BASE_DATE, NEXT_DAY], [])
    assert (get_stored_ids(warehouse), get_rejected_ids(warehouse)) == ([1, 2, 3], [])


def test_readings_are_retained_after_landing_files_are_deleted(
    land, catch_up, warehouse, caplog
):
    deleted_file = land((1, timestamp_at()))
    retained_file = land(
        (2, timestamp_at(hours=1)),
        (3, timestamp_at(hours=2)),
        (4, timestamp_at(days=1)),
    )
    catch_up()
    deleted_file.unlink()
    land()
    assert catch_up() == (1, [], [])
    truncate_file(retained_file, 1)
    assert catch_up() == (1, [NEXT_DAY], [BASE_DATE])
    assert (
        get_stored_ids(warehouse) == [1, 2, 3]
        and f"of {BASE_DATE} is withdrawn" in caplog.text
    )


def test_retry_after_failure_before_ledger_commit_is_idempotent(
    land, catch_up, warehouse, monkeypatch
):
    land((1, timestamp_at()), (2, None), (2, None))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "publish", lambda *_: 1 / 0)
        catch_up()
    assert catch_up() == (1, [], [BASE_DATE])
    assert (get_stored_ids(warehouse), get_rejected_ids(warehouse)) == ([1], [2, 2])


def test_invalid_schema_blocks_all_feeds_and_reports_until_fixed(
    spark, landing, warehouse, capsys
):
    args = [
        "catch-up",
        "--landing",
        landing.path,
        "--warehouse",
        warehouse.root,
        "--with-reports",
    ]
    files = {
        feed.name: landing.add(
            feed, [{"ts": timestamp_at(), "active_power_output_mw": 6}]
        )
        for feed in TELEMETRY
    }
    valid_table = pq.read_table(files[BATTERY.name])
    pq.write_table(valid_table.drop_columns("soc_percent"), files[BATTERY.name])
    with pytest.raises(InvalidInputError, match="lacks the columns soc_percent"):
        cli.main(args, spark)
    assert not list_data_files(warehouse.root)
    pq.write_table(valid_table, files[BATTERY.name])
    cli.main(args, spark)
    assert "battery: 1 files, 1 days loaded, 0 merged into" in capsys.readouterr().out
    assert values(
        spark.read.parquet(f"{warehouse.root}/reports/energy_and_rte"),
        "total_discharged_mwh",
    ) == [1]


def test_out_of_order_incremental_loads_of_edge_case_rows_match_full_load(
    spark, odd_fleet, landing, warehouse, tmp_path
):
    for part in (2, 0, 1):
        copy_landing_part(odd_fleet, landing.path, part)
        backlog.catch_up(landing.path, warehouse)
    full_load_warehouse = Warehouse(spark, str(tmp_path / "at_once"))
    telemetry.ingest(odd_fleet, full_load_warehouse)
    for feed in TELEMETRY:
        warehouses = (warehouse, full_load_warehouse)
        assert_same_rows(
            *(
                wh.readings(feed).read().select(*feed.schema, "op_date").toArrow()
                for wh in warehouses
            )
        )
        assert_same_rows(
            *(
                wh.rejected_readings(feed).read().distinct().toArrow()
                for wh in warehouses
            )
        )
