"""Tests for validating and pruning landed files by Parquet footer. Corrupted data pages prove that a file's rows are not read."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.landing import (
    BASE_DATE,
    LandingBuilder,
    timestamp_at,
    corrupt_data_pages,
    corrupt_files_preserving_stat,
    values,
)
from voltyard import cli
from voltyard.jobs import market, sync, telemetry, weather
from voltyard.jobs.landing import audit_files, index_telemetry_days, index_latest_pulls
from voltyard.operators.readings import file_may_contain_day, file_may_contain_samples
from voltyard.plans.dashboard import load_daily_telemetry, site_dashboard
from voltyard.sources import footers
from voltyard.sources.feeds import (
    BATTERY,
    FORECASTS,
    INVERTER,
    PAYLOADS,
    PRICES,
    TELEMETRY,
)
from voltyard.sources.parquet_metadata import read_footer
from voltyard.sources.schema import InvalidInputError


@pytest.fixture(
    params=["few files", "on the executors", "on storage that only Spark can open"]
)
def address(request, spark, landing, monkeypatch):
    """Return the landing directory's path or URI, parametrized over each footer-reading strategy."""
    if request.param != "few files":
        monkeypatch.setattr(footers, "few_input_files", lambda *_: None)
    if request.param == "on the executors":
        monkeypatch.delattr(footers, "_fetched")
    if request.param != "on storage that only Spark can open":
        return landing.path
    mount = f"mount{abs(hash(landing.path))}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount}.link./landing", f"file://{landing.path}"
    )
    return f"viewfs://{mount}/landing"


def get_selected_files(spark, landing, feed, *read_args):
    return sorted(
        Path(file).name
        for file in feed.landed(spark, landing).read(*read_args).inputFiles()
    )


def test_schema_validation_finds_file_with_missing_columns_without_reading_rows(
    spark, landing, address
):
    files = [
        landing.add(INVERTER, [{"ts": timestamp_at(hours=hour)}]) for hour in range(3)
    ]
    incomplete_table = pq.read_table(files[0]).drop_columns(
        ["ts", "reactive_power_mvar"]
    )
    corrupt_data_pages(*files)
    files[0].with_name("part-without-bytes.parquet").touch()
    validated_df = INVERTER.read_checked(spark, address)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        validated_df.collect()
    invalid_file = landing.add_table(INVERTER, incomplete_table)
    with pytest.raises(
        InvalidInputError,
        match=f"feed lacks the columns ts, reactive_power_mvar in .*{invalid_file.name}",
    ):
        INVERTER.read_checked(spark, address)


def test_daily_load_prunes_files_outside_target_day(spark, landing, address):
    for feed in TELEMETRY:
        landing.add(feed, [{"ts": timestamp_at(hours=5)}])
        landing.add(
            feed,
            [
                {"ts": timestamp_at(hours=6), "received_at": timestamp_at(days=3)},
                {"ts": timestamp_at(days=3)},
            ],
        )
        corrupt_data_pages(
            *(
                landing.add(
                    feed, [{"ts": timestamp_at(days=days, hours=5)}, {"ts": None}]
                )
                for days in (-1, 1)
            )
        )
    assert (
        values(load_daily_telemetry(spark, address), "ts")
        == [timestamp_at(hours=5)] * 3 + [timestamp_at(hours=6)] * 3
    )


def test_site_dashboard_and_single_day_ingest_prune_other_files(
    spark, landing, warehouse
):
    for feed in TELEMETRY:
        landing.add(feed, [{"ts": timestamp_at(hours=5)}] * 2)
        landing.add(feed, [{"ts": None, "received_at": timestamp_at(hours=7)}])
        corrupt_data_pages(
            landing.add(
                feed,
                [
                    {"ts": timestamp_at(days=1, hours=5)},
                    {"ts": None, "received_at": timestamp_at(days=1)},
                ],
            )
        )
    assert values(
        site_dashboard(spark, landing.path, 1, BASE_DATE), "status", "battery_readings"
    ) == [("ok", 1)]
    report = telemetry.build_ingest_report(
        telemetry.ingest(landing.path, warehouse, BASE_DATE)
    )
    assert values(report, *report.columns[2:]) == [(BASE_DATE, 3, 1, 1, 1)] * 3


def test_refresh_reads_full_rows_only_from_files_of_selected_pulls(landing, warehouse):
    for feed, measure in ((PRICES, "price_eur_mwh"), (FORECASTS, "temperature_2m")):
        pulls = [(2, -9), (1, -5), (1, 0)]
        files = [
            landing.add(
                feed,
                [
                    {
                        "site_id": s,
                        "ts": timestamp_at(),
                        "pulled_at": timestamp_at(days=d),
                        measure: d,
                    }
                ],
            )
            for s, d in pulls
        ]
        corrupt_data_pages(files[1], column=measure)
    for refresh, table, measure in (
        (market.refresh_signals, warehouse.processed_market, "price_eur_mwh"),
        (weather.refresh_estimates, warehouse.processed_weather, "temperature_2m"),
    ):
        refresh(landing.path, warehouse)
        assert values(table.read(), "site_id", measure) == [(1, 0), (2, -9)]
        refresh(landing.path, warehouse, "20260523_0000")
        assert values(table.read(), "site_id", measure) == [(2, -9)]


def test_file_pruning_respects_day_boundaries_to_the_microsecond(spark, landing):
    start = timestamp_at(minutes=-5)
    microsecond = timedelta(microseconds=1)
    timestamps = [
        start - microsecond,
        start,
        start + timedelta(1) - microsecond,
        start + timedelta(1),
    ]
    _, first_file, last_file, _ = (
        landing.add(BATTERY, [{"ts": ts}]).name for ts in timestamps
    )
    spanning_file = landing.add(
        BATTERY, [{"ts": datetime(2000, 1, 1)}, {"ts": timestamp_at(days=5)}]
    ).name
    null_ts_file = landing.add(
        BATTERY, [{"ts": None, "received_at": timestamp_at()}]
    ).name
    landing.add(BATTERY, [{"ts": None, "received_at": timestamp_at() - microsecond}])
    landing.add(BATTERY, [])
    assert get_selected_files(
        spark, landing.path, BATTERY, file_may_contain_samples(BATTERY, BASE_DATE)
    ) == [first_file, last_file, spanning_file]
    assert get_selected_files(
        spark, landing.path, BATTERY, file_may_contain_day(BATTERY, BASE_DATE)
    ) == [first_file, last_file, spanning_file, null_ts_file]
    assert (
        get_selected_files(
            spark,
            landing.path,
            BATTERY,
            file_may_contain_day(BATTERY, BASE_DATE + timedelta(9)),
        )
        == []
    )


def test_index_prunes_files_with_clock_resets_and_tolerates_staleness(spark, landing):
    def add_file(day):
        return landing.add(
            INVERTER,
            [{"ts": datetime(2000, 1, 1)}, {"ts": timestamp_at(days=day, hours=1)}],
        )

    def get_target_day_files():
        return get_selected_files(
            spark,
            landing.path,
            INVERTER,
            file_may_contain_day(INVERTER, BASE_DATE),
            [BASE_DATE],
        )

    _, target_file, *later_files = map(add_file, (-1, 0, 1, 2))
    landing.add(INVERTER, [])
    assert get_target_day_files() == [
        target_file.name,
        *(file.name for file in later_files),
    ]
    cli.main(["index-landing", "--landing", landing.path], spark)
    assert get_target_day_files() == [target_file.name]

    unindexed_file = add_file(3)
    pq.write_table(pq.read_table(target_file), later_files[0])
    assert get_target_day_files() == [
        target_file.name,
        later_files[0].name,
        unindexed_file.name,
    ]
    assert [index_telemetry_days(spark, landing.path) for _ in range(2)] == [
        [0, 2, 0],
        [0, 0, 0],
    ]
    assert get_target_day_files() == [target_file.name, later_files[0].name]


def test_index_prunes_row_groups_of_other_days_but_keeps_late_arriving_rows(
    spark, landing, warehouse
):
    clock_reset_row = {"ts": datetime(2000, 1, 1)}
    late_row = {"ts": timestamp_at(hours=2), "received_at": timestamp_at(days=3)}
    for feed in TELEMETRY:
        file = landing.add(
            feed,
            [
                row
                for day in (-1, 0, 1, 2)
                for row in (clock_reset_row, {"ts": timestamp_at(days=day, hours=1)})
            ],
        )
        pq.write_table(pq.read_table(file), file, row_group_size=2)
        for other_day_row_group in (0, 2, 3):
            corrupt_data_pages(file, column="site_id", row_group=other_day_row_group)
        landing.add(
            feed,
            [
                late_row,
                {"ts": timestamp_at(days=3)},
                {"ts": None, "received_at": timestamp_at()},
            ],
        )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        INVERTER.landed(spark, landing.path).read(
            file_may_contain_day(INVERTER, BASE_DATE), [BASE_DATE]
        ).collect()
    index_telemetry_days(spark, landing.path)
    landing.add(
        INVERTER, [{"ts": timestamp_at(hours=3), "received_at": timestamp_at(days=4)}]
    )
    assert values(load_daily_telemetry(spark, landing.path), "ts") == [
        timestamp_at(hours=n) for n in (1, 1, 1, 2, 2, 2, 3)
    ]
    report = telemetry.build_ingest_report(
        telemetry.ingest(landing.path, warehouse, BASE_DATE)
    )
    assert values(report, "rows_landed", "rows_rejected", "rows_stored") == [
        (3, 1, 2),
        (3, 1, 2),
        (4, 1, 3),
    ]


def test_indexed_files_are_validated_and_pruned_without_being_opened(
    spark, landing, address, request, monkeypatch
):
    if request.node.callspec.params["address"] != "few files":
        monkeypatch.setattr(footers, "FEW_FILES", 0)
    earlier_file, target_file, later_file = (
        landing.add(INVERTER, [{"ts": timestamp_at(days=day)}]) for day in (-1, 0, 1)
    )
    index_telemetry_days(spark, address)
    corrupt_files_preserving_stat(earlier_file, later_file)
    landing.add(INVERTER, [{"ts": timestamp_at(hours=1)}])
    assert values(
        INVERTER.landed(spark, address).read(
            file_may_contain_day(INVERTER, BASE_DATE), [BASE_DATE]
        ),
        "ts",
    ) == [timestamp_at(), timestamp_at(hours=1)]
    pq.write_table(pq.read_table(target_file).drop_columns("ts"), target_file)
    with pytest.raises(
        InvalidInputError, match=f"lacks the columns ts in .*{target_file.name}"
    ):
        INVERTER.landed(spark, address)


@given(st.lists(st.tuples(st.integers(-40, 40), st.integers(0, 9))), st.integers(1, 5))
def test_coalesce_ranges_covers_all_values_and_merges_only_smallest_gaps(spans, limit):
    input_values = sorted(
        {value for low, length in spans for value in range(low, low + length + 1)}
    )
    coalesced = footers.coalesce_ranges(
        [(low, low + length) for low, length in spans], limit
    )
    covered = [value for low, high in coalesced for value in range(low, high + 1)]
    gaps = sorted(
        (after - before - 1 for before, after in zip(input_values, input_values[1:])),
        reverse=True,
    )
    assert (
        len(coalesced) <= limit
        and set(input_values) <= set(covered)
        and len(covered) == len(input_values) + sum(gaps[limit - 1 :])
    )


def test_indexed_refresh_skips_files_of_superseded_pulls(spark, landing, warehouse):
    def add_pull(site, day):
        return landing.add(
            PRICES,
            [
                {
                    "site_id": site,
                    "ts": timestamp_at(),
                    "pulled_at": timestamp_at(days=day),
                    "price_eur_mwh": day,
                }
            ],
        )

    def refresh_and_read_prices():
        market.refresh_signals(landing.path, warehouse)
        return values(warehouse.processed_market.read(), "site_id", "price_eur_mwh")

    def get_scanned_files():
        return {
            Path(file).name
            for file in PRICES.landed(spark, landing.path).pull_times().inputFiles()
        }

    add_pull(2, -9), add_pull(1, -5), add_pull(1, -1)
    cli.main(["index-landing", "--landing", landing.path], spark)
    assert get_scanned_files() == set() and refresh_and_read_prices() == [
        (1, -1),
        (2, -9),
    ]
    latest_file = add_pull(1, 0)
    backfilled_file = add_pull(3, -20)
    assert get_scanned_files() == {
        latest_file.name,
        backfilled_file.name,
    } and refresh_and_read_prices() == [(1, 0), (2, -9), (3, -20)]
    assert [index_latest_pulls(spark, landing.path) for _ in range(2)] == [
        [2, 0],
        [0, 0],
    ]

    latest_file.unlink()
    assert len(get_scanned_files()) == 4 and refresh_and_read_prices() == [
        (1, -1),
        (2, -9),
        (3, -20),
    ]
    assert (
        index_latest_pulls(spark, landing.path) == [4, 0]
        and get_scanned_files() == set()
    )


def test_indexed_refresh_does_not_open_superseded_files(spark, landing, warehouse):
    superseded_file, _ = (
        landing.add(
            PRICES,
            [
                {
                    "ts": timestamp_at(),
                    "pulled_at": timestamp_at(days=day),
                    "price_eur_mwh": day,
                }
            ],
        )
        for day in (-2, -1)
    )
    index_latest_pulls(spark, landing.path)
    corrupt_files_preserving_stat(superseded_file)
    market.refresh_signals(landing.path, warehouse)
    assert values(warehouse.processed_market.read(), "price_eur_mwh") == [-1]


def test_sync_reads_site_id_from_partition_directory(landing, warehouse):
    landing.add(PAYLOADS, [])
    file = landing.add(PRICES, [{"ts": timestamp_at(), "price_eur_mwh": 5}])
    pq.write_table(pq.read_table(file).drop_columns("site_id"), file)
    file.with_name("site_id=7").mkdir()
    file.rename(file.with_name("site_id=7") / file.name)
    sync.sync(landing.path, warehouse, retries=0)
    assert values(warehouse.processed_market.read(), "site_id", "price_eur_mwh") == [
        (7, 5)
    ]


def test_audit_reports_invalid_files_across_all_feeds(spark, landing):
    corrupt_data_pages(
        landing.add(
            INVERTER,
            [{"ts": timestamp_at()}, {"ts": None}, {"ts": timestamp_at(hours=1)}],
        )
    )
    no_stats_file = landing.add(BATTERY, [{"ts": timestamp_at()}])
    pq.write_table(pq.read_table(no_stats_file), no_stats_file, write_statistics=False)
    cli.main(["check-files", "--landing", landing.path], spark)
    landing.add_table(PRICES, pa.table({"site_id": [1], "ts": [timestamp_at()]}))
    landing.add(FORECASTS, []).write_text("cut off on purpose")
    assert values(
        audit_files(spark, landing.path), "feed", "rows", "first_ts", "last_ts", "fault"
    ) == [
        ("battery", 1, None, None, None),
        ("forecasts", None, None, None, "has no Parquet footer"),
        ("inverter", 3, timestamp_at(), timestamp_at(hours=1), None),
        (
            "prices",
            1,
            timestamp_at(),
            timestamp_at(),
            "lacks the columns pulled_at, price_eur_mwh",
        ),
    ]
    with pytest.raises(SystemExit, match="2 landed files are unfit"):
        cli.main(["check-files", "--landing", landing.path], spark)


def test_pruning_checks_each_row_group_and_keeps_files_without_statistics(
    spark, landing
):
    stats_file, no_stats_file = (
        landing.add(
            INVERTER, [{"ts": timestamp_at(days=-1)}, {"ts": timestamp_at(days=1)}]
        )
        for _ in range(2)
    )
    pq.write_table(pq.read_table(stats_file), stats_file, row_group_size=1)
    pq.write_table(
        pq.read_table(no_stats_file),
        no_stats_file,
        row_group_size=1,
        write_statistics=False,
    )
    assert get_selected_files(
        spark, landing.path, INVERTER, file_may_contain_samples(INVERTER, BASE_DATE)
    ) == [no_stats_file.name]


@pytest.mark.parametrize("few", [32, 1])
def test_handles_special_path_characters_column_case_and_partition_columns(
    spark, tmp_path, monkeypatch, few
):
    monkeypatch.setattr(footers, "FEW_FILES", few)
    landing = LandingBuilder(tmp_path / "50% of é")
    for days in (0, 1):
        rows = pq.read_table(
            LandingBuilder(tmp_path / str(days)).add(
                INVERTER, [{"ts": timestamp_at(days=days)}]
            )
        )
        partition_dir = Path(INVERTER.path(landing.path), "site_id=7")
        partition_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            rows.drop_columns("site_id").rename_columns({"ts": "TS"}),
            partition_dir / f"[{days}] a+b%20*.parquet",
        )
    rows = INVERTER.landed(spark, landing.path).read(
        file_may_contain_samples(INVERTER, BASE_DATE)
    )
    assert values(rows, "site_id", "ts") == [(7, timestamp_at())]


def test_rejects_type_mismatch_and_truncated_file(spark, landing):
    file = landing.add(PRICES, [{"ts": timestamp_at()}])
    pq.write_table(
        pq.read_table(file).set_column(3, "price_eur_mwh", [["cheap"]]), file
    )
    with pytest.raises(
        InvalidInputError, match="has price_eur_mwh as string instead of double"
    ):
        PRICES.read_checked(spark, landing.path)
    file.write_bytes(file.read_bytes()[:-3])
    with pytest.raises(InvalidInputError, match="has no Parquet footer"):
        PRICES.read_checked(spark, landing.path)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        FORECASTS.read_checked(spark, landing.path)


@pytest.mark.parametrize(
    ("unit", "kind"),
    [("ms", "timestamp_ntz"), ("us", "timestamp_ntz"), ("ns", "nanoseconds")],
)
def test_read_footer_returns_timestamps_in_microseconds(unit, kind):
    timestamps = pa.array(
        [datetime(1970, 1, 1, 0, 0, 2), None, datetime(1969, 12, 31, 23, 59, 59)],
        pa.timestamp(unit),
    )
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table({"At": timestamps, "n": [1, 2, 3], "tags": [["a"]] * 3}), sink
    )
    assert read_footer(pa.BufferReader(sink.getvalue())) == {
        "rows": 3,
        "types": {"at": kind, "n": "bigint", "tags": "nested"},
        "with_nulls": ["at"],
        "spans": [("at", -1_000_000, 2_000_000)],
    }
