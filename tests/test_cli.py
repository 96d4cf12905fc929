"""Test the command-line interface and the Spark session helpers it uses."""

from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.landing import timestamp_at, values
from voltyard import cli, session
from voltyard.plans.catalog import QUERIES
from voltyard.sources.feeds import BATTERY, ENVIRONMENT, INVERTER, TELEMETRY


def test_list_queries_prints_every_query(capsys):
    cli.main(["list-queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_query_writes_output_and_fails_if_path_exists(spark, small_fleet, tmp_path):
    arguments = [
        "query",
        "--name",
        "energy_and_rte",
        "--landing",
        small_fleet,
        "--output",
        str(tmp_path / "energy"),
    ]
    cli.main(arguments, spark)
    assert (
        len(pd.read_parquet(tmp_path / "energy"))
        == QUERIES["energy_and_rte"](spark, small_fleet).count()
    )
    with pytest.raises(Exception, match="already exists"):
        cli.main(arguments, spark)


def test_day_option_is_accepted_only_by_queries_that_support_it(
    spark, odd_fleet, capsys
):
    arguments = ["query", "--landing", odd_fleet, "--day", "2026-03-29", "--name"]
    cli.main([*arguments, "load_daily_telemetry"], spark)
    assert "2026-03-29" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes no --day"):
        cli.main([*arguments, "energy_and_rte"], spark)


@pytest.mark.parametrize(
    ("arguments", "table"),
    [
        ("ingest --day 20260601", lambda warehouse: warehouse.readings(BATTERY)),
        (
            "merge-telemetry --feed environment",
            lambda warehouse: warehouse.readings(ENVIRONMENT),
        ),
        ("archive-prices", lambda warehouse: warehouse.market_archive),
        ("refresh-market", lambda warehouse: warehouse.processed_market),
        ("extract-forecasts", lambda warehouse: warehouse.weather_archive),
        ("refresh-weather", lambda warehouse: warehouse.processed_weather),
        ("merge-forecasts", lambda warehouse: warehouse.best_forecast),
        ("hourly-sync", lambda warehouse: warehouse.processed_weather),
        (
            "stream --streams inverter-deliveries module-status",
            lambda warehouse: warehouse.live_modules,
        ),
    ],
)
def test_job_populates_target_table(spark, small_fleet, warehouse, arguments, table):
    cli.main(
        [*arguments.split(), "--landing", small_fleet, "--warehouse", warehouse.root],
        spark,
    )
    assert not table(warehouse).read().isEmpty()


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = session.create_scratch_dir(spark)
    second_dir = session.create_scratch_dir(spark)
    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_observed_metrics_handle_empty_input_and_observation_timeout(
    spark, monkeypatch
):
    df = spark.range(5)
    metrics = (count("*"), F.max("id"))
    assert session.run_with_observed_metrics(df, session.checkpoint, *metrics)[1] == [
        5,
        4,
    ]
    assert session.run_with_observed_metrics(
        df.where("id < 0").distinct(), session.materialize, *metrics
    )[1] == [0, None]
    monkeypatch.setattr(session, "OBSERVATION_SECONDS", 0.01)
    assert session.run_with_observed_metrics(df, lambda _: "no event", *metrics) == (
        "no event",
        [5, 4],
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(cluster_session)
