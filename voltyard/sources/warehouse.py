"""Catalog of the tables that batch jobs and streams maintain under a single root folder."""

from functools import partial

from pyspark.sql import SparkSession

from voltyard.keys import (
    MODULE_KEY,
    RACK_TICK_KEY,
    RUN_KEY,
    SITE_KEY,
    SITE_DAY_KEY,
    SITE_TS_KEY,
)
from voltyard.operators import settling
from voltyard.operators.readings import newest, get_sort_keys
from voltyard.sources import feeds
from voltyard.sources.deliveries import DeliveryTable
from voltyard.sources.feeds import BATTERY_MEASURES, WEATHER_MEASURES, Feed
from voltyard.sources.footers import FILE_STATE, KNOWN_FOOTER
from voltyard.sources.journals import Journal
from voltyard.sources.schema import Schema, double_columns
from voltyard.sources.tables import Table
from voltyard.sources.versions import VersionedTable

_TIMESTAMP_TYPE = "timestamp_ntz"
_SITE_TIMESTAMP_SCHEMA = {"site_id": "bigint", "ts": _TIMESTAMP_TYPE}
_PRICE_SNAPSHOT_SCHEMA = {**feeds.PRICES.schema, "run_id": "string"}
_SOLAR_ESTIMATE_SCHEMA = double_columns(
    *WEATHER_MEASURES, "global_radiation", "estimated_power_kw"
)
_PAYLOAD_HOUR_SCHEMA = {
    **_SITE_TIMESTAMP_SCHEMA,
    "hour_index": "int",
    "payload_id": "bigint",
    "pulled_at": _TIMESTAMP_TYPE,
}
_READING_PAIR_SCHEMA = {
    **_SITE_TIMESTAMP_SCHEMA,
    "op_minute": "int",
    "inverter_reading_id": "bigint",
    "environment_reading_id": "bigint",
    **double_columns("active_power_output_mw", "max_solar_radiation_w_m2"),
    "grid_condition_ok": "bigint",
}


class Warehouse:
    """Names, schemas and layouts of the warehouse tables. Nothing is created until a job writes.

    Batch jobs own ``telemetry/``, ``raw/``, ``processed/``, ``reports/`` and ``quarantine/``. Streams own ``live/``
    and ``checkpoints/``, so a stream and a batch job never write the same table. The live tables that hold each site's
    current state are hash-partitioned into ``site_buckets`` buckets.
    """

    def __init__(self, spark: SparkSession, root: str, site_buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        bucketed_table = partial(self._versioned, buckets=site_buckets)

        # One price snapshot and one forecast per site and run. Timestamps are stored as received, with their UTC offset.
        offset_schema = {"utc_offset_seconds": "bigint"}
        self.market_archive = self._archive(
            "raw/market", _PRICE_SNAPSHOT_SCHEMA | offset_schema, "ts"
        )
        forecast_schema = {
            "run_id": "string",
            **double_columns(*WEATHER_MEASURES),
            "temperature_out_of_range": "boolean",
        }
        self.weather_archive = self._archive(
            "raw/weather",
            _PAYLOAD_HOUR_SCHEMA | forecast_schema | offset_schema,
            "hour_index",
        )
        rejected_payload_schema = {**feeds.PAYLOADS.schema, "verdict": "string"}
        self.rejected_payloads = self._table(
            "quarantine/payloads", rejected_payload_schema, "run_date"
        )

        signal_schema = {**_PRICE_SNAPSHOT_SCHEMA, "recommendation": "string"}

        # Each site's current signals and solar estimate. Timestamps are in UTC regardless of which job wrote them.
        self.processed_market = self._versioned(
            "processed/market", signal_schema, SITE_TS_KEY
        )
        estimate_schema = {
            **_SITE_TIMESTAMP_SCHEMA,
            "pulled_at": _TIMESTAMP_TYPE,
            "run_id": "string",
            **_SOLAR_ESTIMATE_SCHEMA,
        }
        self.processed_weather = self._versioned(
            "processed/weather", estimate_schema, SITE_TS_KEY
        )

        # The latest known value of each measure per site and hour, with the timestamps of the source pulls.
        self.best_forecast = self._table(
            "processed/best_forecast",
            {
                **_SITE_TIMESTAMP_SCHEMA,
                **double_columns(*WEATHER_MEASURES),
                **{
                    f"{measure}_pulled_at": _TIMESTAMP_TYPE
                    for measure in WEATHER_MEASURES
                },
                "pulls": f"array<{_TIMESTAMP_TYPE}>",
            },
            "forecast_date",
            SITE_TS_KEY,
        )

        # Daily energy metrics per site, versioned by the batch that last updated them.
        energy_schema = {
            "site_id": "bigint",
            "samples": "bigint",
            **double_columns(
                "total_discharged_mwh", "total_charged_mwh", "rte_percent"
            ),
            "batch_id": "bigint",
        }
        self.live_energy = Journal(
            self._table("live/daily_energy", energy_schema, "op_date"),
            partial(newest, keys=SITE_DAY_KEY, version="batch_id"),
        )

        # Minimum and maximum temperature per rack and tick.
        spread_schema = {
            "site_id": "bigint",
            "rack_id": "string",
            "tick": _TIMESTAMP_TYPE,
            **double_columns("max_temp_c", "min_temp_c", "delta_t_c"),
            "risk_band": "string",
        }
        self.live_spreads = Journal(
            self._table("live/rack_spreads", spread_schema, "op_date", RACK_TICK_KEY),
            settling.widest_spreads,
        )

        # The latest reading for each module.
        self.live_modules = bucketed_table(
            "live/module_status",
            {
                **_SITE_TIMESTAMP_SCHEMA,
                "rack_id": "string",
                "battery_module_id": "string",
                "tick": _TIMESTAMP_TYPE,
                "reading_id": "bigint",
                **double_columns(*BATTERY_MEASURES),
            },
            MODULE_KEY,
        )

        # Inverter/environment join state (timestamps with a reading on either side) and output (readings on both).
        self.live_halves, self.live_pairs = (
            Journal(
                self._table(
                    f"live/{name}", _READING_PAIR_SCHEMA, "op_date", ("ts", *SITE_KEY)
                ),
                settling.newest_halves,
            )
            for name in ("pair_halves", "power_irradiance")
        )

        # The first and last arrival time of each site's inverter rows per 30-minute window.
        heartbeat_schema = {
            "site_id": "bigint",
            "first_heard_at": _TIMESTAMP_TYPE,
            "last_heard_at": _TIMESTAMP_TYPE,
        }
        self.live_heartbeats = Journal(
            self._table("live/heartbeats", heartbeat_schema, "heard_date"),
            settling.heartbeat_slots,
        )

        # All scan rows, partitioned by date and ingesting batch, and the alerts derived from them.
        self.live_scans = Table(
            spark,
            f"{self.root}/live/scans",
            {
                **feeds.SCANS.schema,
                "op_minute": "int",
                "op_date": "date",
                "batch_id": "bigint",
            },
            partition_by=("op_date", "batch_id"),
            sort_by=("ts", *SITE_KEY),
        )
        alert_schema = {
            **feeds.SCANS.schema,
            "temperature_z_score": "double",
            "copies": "bigint",
            "batch_id": "bigint",
        }
        self.live_alerts = Journal(
            self._table("live/thermal_alerts", alert_schema, "op_date"),
            partial(settling.of_last_batch, keys=SITE_TS_KEY),
        )

        # Market signals for every run.
        self.live_signals = Journal(
            self._table(
                "live/market_signals",
                {**signal_schema, "batch_id": "bigint"},
                "run_date",
                ("run_id", *SITE_TS_KEY),
            ),
            partial(settling.of_last_batch, keys=RUN_KEY),
        )

        # Streaming counterpart of the processed weather table: the estimate from each site's latest valid response.
        self.live_weather = bucketed_table(
            "live/weather",
            {**_PAYLOAD_HOUR_SCHEMA, **_SOLAR_ESTIMATE_SCHEMA},
            (*SITE_KEY, "hour_index"),
        )
        self.live_rejected_payloads = self._table(
            "live/rejected_payloads", rejected_payload_schema, "run_date"
        )

        # Each site's latest price pull and forecast pull, and the recommendations derived from them.
        pull_schema = {
            "feed": "string",
            **feeds.PRICES.schema,
            **feeds.FORECASTS.schema,
        }
        self.live_pulls = bucketed_table("live/latest_pulls", pull_schema)
        self.live_recommendations = bucketed_table(
            "live/recommendations",
            {
                "site_id": "bigint",
                "action_no": "int",
                "code": "string",
                "severity": "string",
                "advice": "string",
                "market_pulled_at": _TIMESTAMP_TYPE,
                "weather_pulled_at": _TIMESTAMP_TYPE,
            },
        )

    def readings(self, feed: Feed) -> Table:
        """Return a telemetry feed's deduplicated table: one reading per sample, in the schema the operators expect.

        ``deliveries`` is the number of input rows the load saw for that sample; it is null after an upsert.
        """
        tick_schema = {"tick": _TIMESTAMP_TYPE} if feed is feeds.BATTERY else {}
        schema = {
            **feed.schema,
            **tick_schema,
            "deliveries": "bigint",
            "merge_action": "string",
        }
        return self._table(
            f"telemetry/{feed.name}", schema, "op_date", get_sort_keys(feed)
        )

    def rejected_readings(self, feed: Feed) -> Table:
        return self._table(
            f"quarantine/{feed.name}", {**feed.schema, "reason": "string"}, "op_date"
        )

    def report(self, name: str, schema: Schema) -> Table:
        return self._table(f"reports/{name}", schema, "op_date")

    def deliveries(self, feed: Feed) -> DeliveryTable:
        """Return the table of a telemetry feed's streamed rows. Compacted days omit duplicate and superseded rows."""
        return DeliveryTable(
            self.spark,
            f"{self.root}/live/{feed.name}_deliveries",
            {**feed.schema, "op_date": "date"},
        )

    def taken_files(self, feed: Feed) -> VersionedTable:
        """Return the table that tracks which of a feed's landing files the hourly refresh has processed."""
        return self._versioned(f"raw/taken_{feed.name}", FILE_STATE, ("path",))

    def ingested_files(self, feed: Feed) -> VersionedTable:
        """Return the table that tracks the telemetry files processed by catch-up ingestion and the ``days`` in each.

        An extra row with no path records the days of all files that have since been deleted, and the latest ingested
        version of the per-site files.
        """
        schema = {**KNOWN_FOOTER, "days": "array<date>", "site_file_version": "bigint"}
        return self._versioned(f"raw/ingested_{feed.name}", schema, ("path",))

    def superseded_folders(self, keep: int = 2) -> list[str]:
        """List the folders replaced by compaction or not referenced by the last ``keep`` versions of their table."""
        versioned_tables = [
            table for table in vars(self).values() if isinstance(table, VersionedTable)
        ]
        versioned_tables += map(self.taken_files, (feeds.PRICES, feeds.PAYLOADS))
        versioned_tables += map(self.ingested_files, feeds.TELEMETRY)
        replaced_folders = [
            folder
            for feed in feeds.TELEMETRY
            for folder in self.deliveries(feed).superseded()
        ]
        return replaced_folders + [
            folder for table in versioned_tables for folder in table.superseded(keep)
        ]

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location. Keep or delete it together with the stream's tables."""
        return f"{self.root}/checkpoints/{stream_name}"

    def _table(
        self,
        name: str,
        schema: Schema,
        date_column: str,
        sort_by: tuple[str, ...] = SITE_KEY,
    ) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{name}",
            {**schema, date_column: "date"},
            (date_column,),
            sort_by,
        )

    def _archive(self, name: str, schema: Schema, sort_column: str) -> Table:
        partition_schema = {"run_date": "date", "run_hour": "int"}
        return Table(
            self.spark,
            f"{self.root}/{name}",
            {**schema, **partition_schema},
            tuple(partition_schema),
            (*RUN_KEY, sort_column),
        )

    def _versioned(
        self,
        name: str,
        schema: Schema,
        sort_by: tuple[str, ...] = SITE_KEY,
        buckets: int = 1,
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.root}/{name}", schema, sort_by, buckets
        )
