"""Tests for versioned tables: atomic commits and site updates that leave other buckets untouched."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from tests.landing import (
    timestamp_at,
    list_data_files,
    make_forecast_body,
    corrupt_data_pages,
    values,
)
from voltyard import cli, serving
from voltyard.jobs import market
from voltyard.sources.feeds import BATTERY, FORECASTS, PAYLOADS, PRICES
from voltyard.sources.folders import Folder
from voltyard.sources.versions import VersionedTable, count_sequential_files
from voltyard.streaming import battery, outlook
from voltyard.streaming.runner import StreamRunner, await_all


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path / "table"), {"site_id": "bigint", "value": "int"}, buckets=4
    )


def make_sites_df(spark, site_ids, value):
    site_id = explode(lit(list(site_ids)).cast("array<long>"))
    return spark.range(1).select(site_id.alias("site_id"), lit(value).alias("value"))


def greatest(rows):
    return rows.groupBy("site_id").agg(F.max("value").alias("value"))


def get_current_files(table):
    return {Path(file.removeprefix("file://")) for file in table.read().inputFiles()}


def test_counts_sequential_files_without_listing(spark, tmp_path):
    for count in range(35):
        assert count_sequential_files(Folder(spark, str(tmp_path))) == count
        (tmp_path / str(count)).touch()


def test_overwrite_writes_rows_once_and_preserves_reader_snapshot(spark, table):
    assert not table.exists() and table.read().collect() == []
    table.overwrite(make_sites_df(spark, range(9), 1))
    snapshot_df = table.read()
    files_before = list_data_files(table.path)
    table.overwrite(table.read().filter("site_id < 3").withColumn("value", lit(2)))
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(Path(table.path).parent) - files_before
        )
        == 3
    )
    assert (
        values(snapshot_df, "value")
        == values(table.read(version=0), "value")
        == [1] * 9
    )
    assert values(table.read(), "site_id", "value") == [(0, 2), (1, 2), (2, 2)]


def test_reads_during_publish_see_consistent_snapshot(spark, landing, warehouse):
    pulls = [
        {
            "site_id": site_id,
            "pulled_at": timestamp_at(hours=hour),
            "ts": timestamp_at(),
        }
        for site_id in range(5)
        for hour in range(4)
    ]
    landing.add(PRICES, pulls)
    market.refresh_signals(landing.path, warehouse, "20260601_0000")
    with ThreadPoolExecutor(1) as pool:
        futures = [
            pool.submit(
                market.refresh_signals, landing.path, warehouse, f"20260601_0{n}00"
            )
            for n in (1, 2, 3)
        ]
        pages = []
        while not futures[-1].done():
            pages.append(
                values(serving.build_outlook_panels(warehouse), "market_run_id")
            )
    assert [future.result() for future in futures] and pages
    assert all(len(page) == 5 and len(set(page)) == 1 for page in pages)
    cli.main(["restore", "--warehouse", warehouse.root, "--table", "market"], spark)
    assert set(values(warehouse.processed_market.read(), "run_id")) == {"20260601_0200"}


def test_failure_before_commit_leaves_table_unchanged(spark, table, monkeypatch):
    table.overwrite(make_sites_df(spark, range(9), 1))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "publish", lambda *_: 1 / 0)
        table.merge(make_sites_df(spark, range(9), 3), greatest)
    assert values(table.read(), "value") == [1] * 9
    table.merge(make_sites_df(spark, [8], 2), greatest)
    assert values(table.read(), "value") == [1] * 8 + [2]


def test_write_conflict_fails_later_commit_and_preserves_earlier_one(spark, table):
    table.overwrite(make_sites_df(spark, [1], 1))

    def resolve_with_concurrent_write(rows):
        table.merge(make_sites_df(spark, [1], 5), greatest)
        return greatest(rows)

    with pytest.raises(FileExistsError, match="another writer"):
        table.merge(make_sites_df(spark, [1], 2), resolve_with_concurrent_write)
    assert values(table.read(), "value") == [5]


def test_supports_emptying_bucket_and_changing_bucket_count(spark, table):
    table.overwrite(make_sites_df(spark, range(20), 1))
    assert (
        table.merge(make_sites_df(spark, [], 9), greatest) == set()
        and table.versions() == 1
    )
    remaining_site_ids = values(table.read({0, 1, 3}), "site_id")
    table.overwrite(make_sites_df(spark, [], 1), {2})
    assert values(table.read(), "site_id") == remaining_site_ids != list(range(20))
    rebucketed_table = replace(table, buckets=7)
    rebucketed_table.merge(make_sites_df(spark, remaining_site_ids[:1], 2), greatest)
    rebucketed_table.merge(make_sites_df(spark, remaining_site_ids[1:], 3), greatest)
    assert values(rebucketed_table.read(), "value") == [2] + [3] * (
        len(remaining_site_ids) - 1
    )


def test_deleting_superseded_directories_preserves_retained_versions(spark, table):
    table.overwrite(make_sites_df(spark, range(20), 0))
    for value in (1, 2, 3):
        table.merge(make_sites_df(spark, [7], value), greatest)
    superseded_dirs = table.superseded(keep=2)
    assert len(superseded_dirs) == 2
    for directory in superseded_dirs:
        shutil.rmtree(directory)
    assert [values(table.read(version=n), "value") for n in (2, 3)] == [
        [0] * 19 + [2],
        [0] * 19 + [3],
    ]
    with pytest.raises(ValueError, match="no longer has its rows"):
        table.restore(1)


@pytest.mark.parametrize(
    ("stream", "feed", "tables"),
    [
        (outlook.weather_estimates, PAYLOADS, ["live_weather"]),
        (outlook.recommendations, PRICES, ["live_pulls", "live_recommendations"]),
        (battery.module_status, BATTERY, ["live_modules"]),
    ],
)
def test_single_site_update_does_not_read_or_rewrite_other_buckets(
    landing, warehouse, stream, feed, tables
):
    def make_row(site_id, hour):
        pull = {
            "site_id": site_id,
            "pulled_at": timestamp_at(hours=hour),
            "ts": timestamp_at(hours=hour),
        }
        return pull | {"price_eur_mwh": -hour, "body": make_forecast_body([hour])}

    for input_feed in (feed, FORECASTS):
        landing.add(input_feed, [make_row(site_id, 0) for site_id in range(40)])
    await_all(stream(StreamRunner(landing.path, warehouse)))
    tables = [getattr(warehouse, name) for name in tables]
    files_before = [get_current_files(table) for table in tables]
    contents_before = [
        {file: pq.ParquetFile(file).read() for file in files} for files in files_before
    ]
    other_bucket_files = [
        {file for file in contents if 7 not in contents[file]["site_id"].to_pylist()}
        for contents in contents_before
    ]
    corrupt_data_pages(*set.union(*other_bucket_files))

    landing.add(feed, [make_row(7, 1)])
    await_all(stream(StreamRunner(landing.path, warehouse)))
    for table, old_contents, untouched_files in zip(
        tables, contents_before, other_bucket_files
    ):
        (replaced_file,), (new_file,) = (
            old_contents.keys() - untouched_files,
            get_current_files(table) - untouched_files,
        )
        assert len(untouched_files) > 10 and untouched_files < get_current_files(table)
        old_rows, new_rows = (
            old_contents[replaced_file].to_pylist(),
            pq.ParquetFile(new_file).read().to_pylist(),
        )
        assert len(old_rows) == len(new_rows) and [
            row["site_id"] for row in new_rows if row not in old_rows
        ] == [7]
