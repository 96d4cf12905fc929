"""Test compaction of closed daily partitions of streamed telemetry while new rows keep arriving."""

import shutil
from datetime import date, timedelta
from functools import partial

import pytest

from tests.comparison import assert_same_rows, run_duckdb_query
from tests.landing import (
    BASE_DATE,
    timestamp_at,
    list_data_files,
    delete_last_commit,
    copy_landing_part,
    values,
)
from voltyard import cli
from voltyard.jobs.telemetry import compact_deliveries
from voltyard.operators.readings import settle_deliveries
from voltyard.plans.fragments import MODULE_SQL, TICK_SQL, landed_sql
from voltyard.sources.feeds import BATTERY, INVERTER
from voltyard.sources.folders import Folder
from voltyard.sources.warehouse import Warehouse
from voltyard.streaming.runner import StreamRunner, await_all
from voltyard.streaming.telemetry import deliveries, count_stored_copies

LAST_DAY = BASE_DATE - timedelta(1)
NEXT_DAY = BASE_DATE + timedelta(1)


@pytest.fixture
def stream(landing, warehouse):
    """Return a helper that writes each list of (reading_id, ts) as a landing file and streams one file per micro-batch."""

    def write_and_stream(*batches):
        for batch in batches:
            landing.add(
                INVERTER,
                [{"reading_id": reading_id, "ts": ts} for reading_id, ts in batch],
            )
        await_all(
            deliveries(
                StreamRunner(landing.path, warehouse, files_per_batch=1), INVERTER
            )
        )

    return write_and_stream


def get_stored_ids(warehouse):
    return values(warehouse.deliveries(INVERTER).read(), "reading_id")


def expect_failure_at_marker(monkeypatch):
    monkeypatch.setattr(Folder, "mark", lambda *_: 1 / 0)
    return pytest.raises(Exception, match="division by zero")


def test_compacts_closed_partition_to_one_file_and_skips_open_partition(
    stream, warehouse
):
    stream(
        *(
            [
                (10 + n, timestamp_at()),
                (1, None),
                (2, None),
                (3, timestamp_at(days=1)),
                (20 + n, timestamp_at(days=1)),
            ]
            for n in (2, 0, 1)
        )
    )
    open_partition_files = warehouse.deliveries(INVERTER).read([NEXT_DAY]).inputFiles()
    assert compact_deliveries(INVERTER, warehouse, NEXT_DAY) == [
        (BASE_DATE, 3, 9, 1, 3)
    ]
    table = warehouse.deliveries(INVERTER)
    assert len(table.read([BASE_DATE]).inputFiles()) == 1
    assert sorted(table.read([NEXT_DAY]).inputFiles()) == sorted(open_partition_files)
    assert values(
        count_stored_copies(table.read(), NEXT_DAY), "reading_id", "closed", "copies"
    ) == [
        *[(1, True, 1), (2, True, 1), (3, False, 3), (12, True, 1)],
        *[(20, False, 1), (21, False, 1), (22, False, 1)],
    ]


def test_recompacts_only_partitions_with_late_rows(stream, warehouse):
    stream(
        [(5, timestamp_at()), (6, timestamp_at(hours=1)), (7, timestamp_at(days=-1))]
    )
    compact_deliveries(INVERTER, warehouse, NEXT_DAY)
    files_before = list_data_files(warehouse.root)
    assert (
        compact_deliveries(INVERTER, warehouse, NEXT_DAY) == []
        and list_data_files(warehouse.root) == files_before
    )
    stream([(4, timestamp_at())], [(9, timestamp_at(hours=1))])
    assert get_stored_ids(warehouse) == [4, 5, 6, 7, 9]
    assert compact_deliveries(INVERTER, warehouse, NEXT_DAY) == [
        (BASE_DATE, 3, 4, 1, 2)
    ]
    assert get_stored_ids(warehouse) == [5, 7, 9]


def test_failed_compaction_leaves_partitions_intact_and_can_be_retried(
    stream, warehouse, monkeypatch
):
    stream([(1, timestamp_at()), (2, timestamp_at()), (3, timestamp_at(days=-1))])
    with monkeypatch.context() as patch, expect_failure_at_marker(patch):
        compact_deliveries(INVERTER, warehouse, NEXT_DAY)
    stream([(4, timestamp_at(hours=1))])
    assert [
        stats.op_date for stats in compact_deliveries(INVERTER, warehouse, BASE_DATE)
    ] == [LAST_DAY]
    assert get_stored_ids(warehouse) == [1, 2, 3, 4]
    compact_deliveries(INVERTER, warehouse, NEXT_DAY)
    assert get_stored_ids(warehouse) == [2, 3, 4]


def test_batch_replay_after_compaction_is_idempotent(stream, warehouse, monkeypatch):
    stream([(1, timestamp_at())])
    with monkeypatch.context() as patch, expect_failure_at_marker(patch):
        stream([(2, timestamp_at(hours=1))])
    assert compact_deliveries(INVERTER, warehouse, NEXT_DAY) == [
        (BASE_DATE, 1, 1, 1, 1)
    ]
    stream()
    assert compact_deliveries(INVERTER, warehouse, NEXT_DAY) == [
        (BASE_DATE, 2, 2, 1, 2)
    ]
    delete_last_commit(warehouse)
    stream()
    assert get_stored_ids(warehouse) == [1, 2]


def test_compaction_preserves_concurrent_batch_and_reader_snapshot(stream, warehouse):
    stream([(1, timestamp_at()), (2, timestamp_at())])
    table = warehouse.deliveries(INVERTER)
    snapshot_df = table.read()

    def deduplicate_with_concurrent_write(df):
        stream([(3, timestamp_at(hours=1))])
        return settle_deliveries(df, INVERTER)

    assert table.compact(NEXT_DAY, deduplicate_with_concurrent_write) == [
        (BASE_DATE, 1, 2, 1, 1)
    ]
    assert get_stored_ids(warehouse) == [2, 3]
    assert values(snapshot_df, "reading_id") == [1, 2]


def test_compacts_large_partition_into_multiple_files(spark, warehouse):
    session = spark.newSession()
    for config_key in (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    ):
        session.conf.set(f"spark.sql.adaptive.{config_key}", "100k")
    table = Warehouse(session, warehouse.root).deliveries(INVERTER)
    column_exprs = {
        "reading_id": "id",
        "site_id": "id",
        "ts": f"'{BASE_DATE}'",
        "op_date": f"'{BASE_DATE}'",
    }
    columns = (
        f"CAST({column_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in table.schema.items()
    )
    table.append_batch(session.range(50_000).selectExpr(*columns), 0)
    (stats,) = table.compact(NEXT_DAY, partial(settle_deliveries, feed=INVERTER))
    assert stats.rows_after == 50_000 and stats.files_after > 1


def test_edge_case_values_survive_compaction_and_deleting_superseded_dirs(
    spark, odd_fleet, landing, warehouse, capsys
):
    for part in (2, 0, 1):
        copy_landing_part(odd_fleet, landing.path, part)
        await_all(deliveries(StreamRunner(landing.path, warehouse), BATTERY))
        cli.main(
            [
                "compact",
                "--warehouse",
                warehouse.root,
                "--first-open-day",
                str(date.max),
            ],
            spark,
        )
    assert f"battery {BASE_DATE}: 2 files" in capsys.readouterr().out
    cli.main(["list-superseded", "--warehouse", warehouse.root], spark)
    for superseded_dir in capsys.readouterr().out.splitlines():
        shutil.rmtree(superseded_dir)
    table = warehouse.deliveries(BATTERY)
    assert len(list_data_files(table.path)) == len(table.days())
    expected_sql = f"""
        SELECT DISTINCT *, coalesce({TICK_SQL}, received_at)::DATE AS op_date FROM {landed_sql(BATTERY)}
        QUALIFY ts IS NULL OR rack_id IS NULL OR battery_module_id IS NULL
            OR reading_id = max(reading_id) OVER (PARTITION BY {MODULE_SQL}, {TICK_SQL})"""
    assert_same_rows(table.read().toArrow(), run_duckdb_query(expected_sql, odd_fleet))
