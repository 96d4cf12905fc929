"""Test importing the price and forecast snapshot files stored by each site."""

import math
from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest

from tests.landing import timestamp_at, values
from voltyard import cli, serving
from voltyard.jobs.snapshots import read_archived_snapshots, import_snapshots
from voltyard.sources.schema import InvalidInputError
from voltyard.sources.snapshot_files import MARKET, WEATHER, read_snapshots


def write(path, timestamps, columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pd.DataFrame(
        {"timestamp": pd.to_datetime(timestamps).as_unit("ns"), **columns}
    ).to_parquet(path)
    return path


def write_snapshot(site_dir, kind, run_id, timestamps, value):
    return write(
        site_dir / f"{kind.prefix}{run_id}.parquet",
        timestamps,
        dict.fromkeys(kind.measures, value),
    )


def test_forecast_timestamps_use_utc_offset_before_dst_transition(tmp_path, warehouse):
    nonexistent_ts = datetime(2026, 3, 29, 2, 30)
    ambiguous_ts = datetime(2026, 10, 25, 2, 30)
    write_snapshot(
        tmp_path / "site_7",
        WEATHER,
        "20260329_0215",
        [nonexistent_ts, ambiguous_ts, ambiguous_ts],
        5,
    )
    write_snapshot(
        tmp_path / "site_7", WEATHER, "20260601_0015", [timestamp_at()], math.nan
    )
    write_snapshot(
        tmp_path / "north-12", MARKET, "20260601_0015", [timestamp_at()], 40.0
    )
    import_snapshots(f"{tmp_path}/*", warehouse, market_zone="America/New_York")
    assert values(
        read_archived_snapshots(warehouse),
        "site_id",
        "pulled_at",
        "ts",
        "ts_utc",
        "temperature_2m",
    ) == [
        (
            7,
            nonexistent_ts.replace(minute=15),
            nonexistent_ts,
            nonexistent_ts.replace(hour=1),
            5.0,
        ),
        (
            7,
            nonexistent_ts.replace(minute=15),
            ambiguous_ts,
            ambiguous_ts.replace(hour=0),
            5.0,
        ),
        (7, timestamp_at(minutes=15), timestamp_at(), timestamp_at(hours=-2), None),
        (12, timestamp_at(minutes=15), timestamp_at(), timestamp_at(hours=4), None),
    ]


def test_reimport_fully_overwrites_only_the_matching_snapshot(tmp_path, warehouse):
    for site, run_id in (
        (1, "20260601_0015"),
        (1, "20260601_0115"),
        (2, "20260601_0015"),
        (1, "20260602_0015"),
    ):
        write_snapshot(
            tmp_path / f"first/{site}",
            MARKET,
            run_id,
            [timestamp_at(), timestamp_at(hours=1)],
            1.0,
        )
    write_snapshot(tmp_path / "later/1", MARKET, "20260601_0015", [timestamp_at()], 2.0)
    write_snapshot(tmp_path / "later/1", MARKET, "20260602_0015", [], 2.0)
    for site_glob in ("first/*", "later/1", "later/1"):
        import_snapshots(f"{tmp_path}/{site_glob}", warehouse)
    expected = [
        (1, "20260601_0015", 2.0),
        *[(1, "20260601_0115", 1.0)] * 2,
        *[(2, "20260601_0015", 1.0)] * 2,
    ]
    assert (
        values(read_archived_snapshots(warehouse), "site_id", "run_id", "price_eur_mwh")
        == expected
    )


@pytest.mark.parametrize(
    ("name", "complaint"),
    [
        (f"site_1/{WEATHER.prefix}20260601_0015", "lacks the columns temperature_2m"),
        (f"site_1/{MARKET.prefix}20260631_0015", "does not name a site and a minute"),
        (f"copy_of_1/{MARKET.prefix}20260601_0015", "not the only file"),
    ],
)
def test_nothing_is_archived_if_any_snapshot_is_invalid(
    tmp_path, warehouse, name, complaint
):
    write_snapshot(tmp_path / "site_1", MARKET, "20260601_0015", [timestamp_at()], 1.0)
    write(tmp_path / f"{name}.parquet", [timestamp_at()], {"price_eur_mwh": 1.0})
    with pytest.raises(InvalidInputError, match=complaint):
        import_snapshots(f"{tmp_path}/*", warehouse)
    assert not Path(warehouse.root).exists()


def test_imported_snapshots_propagate_to_recommendations(
    spark, tmp_path, warehouse, capsys
):
    timestamps = [timestamp_at(hours=offset) for offset in range(3)]
    write_snapshot(
        tmp_path / "site_7", MARKET, "20260601_0015", timestamps, [-5.0, 10.0, 20.0]
    )
    write_snapshot(
        tmp_path / "site_7", WEATHER, "20260601_0015", timestamps, [30.0, None, 40.0]
    )
    cli.main(
        [
            "import-snapshots",
            "--sites",
            str(tmp_path / "site_7"),
            "--warehouse",
            warehouse.root,
        ],
        spark,
    )
    published = values(warehouse.processed_weather.read(), "ts", "temperature_2m")
    assert published == [
        (timestamp_at(hours=-2), 30.0),
        (timestamp_at(hours=-1), 35.0),
        (timestamp_at(), 40.0),
    ]
    assert values(serving.recommendations(warehouse), "code") == ["REC_01", "REC_06"]
    cli.main(["outlook", "--site", "7", "--warehouse", warehouse.root], spark)
    assert "40.0 °C" in capsys.readouterr().out


def test_read_snapshots_packs_small_files_and_ignores_unrelated_files(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    pull_times = [timestamp_at(minutes=offset) for offset in range(40 * parallelism)]
    for pulled_at in pull_times:
        write_snapshot(
            tmp_path / "site_1",
            MARKET,
            f"{pulled_at:%Y%m%d_%H%M}",
            [timestamp_at()],
            1.0,
        )
    for unrelated_file in ("notes.parquet", "old/market_prices_20250601_0015.parquet"):
        write(tmp_path / "site_1/raw/market" / unrelated_file, [timestamp_at()], {})
    snapshots_df = read_snapshots(spark, f"{tmp_path}/site_*", MARKET)
    assert values(snapshots_df, "pulled_at") == pull_times
    assert snapshots_df.rdd.getNumPartitions() <= parallelism
