"""Raw feed definitions. Each feed is a Parquet file or a folder of Parquet files inside a landing folder."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, assert_true, col, isnull, size

from voltyard.functions.numeric import replace_nan_with_null
from voltyard.keys import PULL_KEY, SITE_TS_KEY
from voltyard.session import checkpoint
from voltyard.sources.folders import Folder
from voltyard.sources.footers import (
    FILE_STATE,
    KNOWN_FOOTER,
    ValidatedParquetFiles,
    list_files,
    range_pushdown_filter,
)
from voltyard.sources.schema import (
    InvalidInputError,
    Schema,
    to_ddl,
    double_columns,
    no_rows,
    require_columns,
)
from voltyard.sources.stand_ins import missing_columns_message, with_sentinel_defaults
from voltyard.sources.tables import Table
from voltyard.sources.versions import VersionedTable

AMBIENT_SENSORS = (
    "ambient_temp_sensor_01_c",
    "ambient_temp_sensor_02_c",
    "ambient_temp_sensor_03_c",
    "ambient_temp_sensor_04_c_high_anomaly",
    "ambient_temp_sensor_05_c_low_anomaly",
)
MAIN_SENSOR = AMBIENT_SENSORS[0]
BATTERY_MEASURES = (
    "module_voltage_v",
    "rack_total_current_a",
    "module_temperature_c",
    "soc_percent",
)
INVERTER_MEASURES = (
    "inverter_efficiency_percent",
    "active_power_output_mw",
    "reactive_power_mvar",
)
MAIN_MEASURES = {
    "environment": MAIN_SENSOR,
    "inverter": "active_power_output_mw",
    "battery": "module_voltage_v",
}
WEATHER_MEASURES = (
    "temperature_2m",
    "cloudcover_percent",
    "direct_radiation_w_m2",
    "diffuse_radiation_w_m2",
)


@dataclass(frozen=True)
class Feed:
    """A raw input with a declared schema. All read methods replace NaN with null."""

    name: str
    location: str
    schema: Schema

    def path(self, landing: str) -> str:
        return f"{landing}/{self.location}"

    def site_days(self, spark: SparkSession, landing: str) -> Table:
        """Return the table of rows imported from per-site daily files. Batch reads include it; streams do not."""
        schema = {**self.schema, "op_date": "date"}
        return Table(
            spark, f"{landing}/site_days/{self.name}", schema, ("op_date",), SITE_TS_KEY
        )

    def footer_index(self, spark: SparkSession, landing: str) -> VersionedTable:
        """Return the table that caches the Parquet footer of each indexed file."""
        return VersionedTable(
            spark, f"{landing}/footer_index/{self.name}", KNOWN_FOOTER, ("path",)
        )

    def day_index(self, spark: SparkSession, landing: str) -> VersionedTable:
        """Return the table that maps each indexed telemetry file to its days and their ``reading_id`` ranges."""
        schema = {
            **FILE_STATE,
            "day_ids": "array<struct<day: date, first_id: bigint, last_id: bigint>>",
        }
        return VersionedTable(
            spark, f"{landing}/day_index/{self.name}", schema, ("path",)
        )

    def pull_index(self, spark: SparkSession, landing: str) -> VersionedTable:
        """Return the table that maps each site's latest pull to a file. Other indexed files have a null pull."""
        schema = {**FILE_STATE, "site_id": "bigint", "pulled_at": "timestamp_ntz"}
        return VersionedTable(
            spark, f"{landing}/pull_index/{self.name}", schema, ("path",)
        )

    def read(self, spark: SparkSession, landing: str) -> DataFrame:
        feed_df = spark.read.schema(to_ddl(self.schema)).parquet(
            *self._own_paths(spark, landing)
        )
        return _union_site_days(feed_df, self.site_days(spark, landing))

    def landed(
        self, spark: SparkSession, landing: str, known: DataFrame | None = None
    ) -> "Landed":
        """Validate every file's footer. Fails on a missing column, which Spark would otherwise read as nulls.

        Files with a cached footer in ``known`` (by default the footer index, if it exists) are not opened.
        """
        if known is None and (index := self.footer_index(spark, landing)).exists():
            known = index.read()
        return Landed(
            spark,
            landing,
            self,
            self._checked(spark, self._own_paths(spark, landing), known),
        )

    def read_checked(self, spark: SparkSession, landing: str) -> DataFrame:
        """Like :meth:`read`, but validate the files with :meth:`landed` first."""
        return self.landed(spark, landing).read()

    def read_files(
        self, spark: SparkSession, paths: Sequence[str], landing: str | None = None
    ) -> DataFrame:
        """Read the given files after validating each of them against the feed's schema.

        If the files are in a landing folder, pass it as ``landing`` so that partition columns are read too.
        """
        base_path = (
            self.path(landing)
            if landing and Folder(spark, self.path(landing)).is_folder()
            else None
        )
        return replace_nan_with_null(self._checked(spark, paths, top=base_path).read())

    def files(self, spark: SparkSession, landing: str) -> DataFrame:
        """List the ``path``, ``length``, ``modified`` time and ``uri`` of each landed file without opening it."""
        return list_files(spark, self.path(landing))

    def read_if_landed(self, spark: SparkSession, landing: str) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if nothing has landed yet."""
        has_landed = (
            Folder(spark, self.path(landing)).exists()
            or self.site_days(spark, landing).exists()
        )
        return self.read(spark, landing) if has_landed else no_rows(spark, self.schema)

    def stream(
        self, spark: SparkSession, landing: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the feed as a stream that processes each landed file once. It can start before the first file lands.

        A file with a missing column fails its micro-batch, which is reprocessed once the file is fixed.
        """
        if not Folder(spark, landing).exists():
            raise InvalidInputError(f"there is no landing folder at {landing}")
        self._check_first_file(spark, landing)
        # By default, Spark skips files whose modification time is more than a week older than the latest file's.
        reader = spark.readStream.schema(with_sentinel_defaults(self.schema)).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob, which can also match a single file; a plain path must be a folder.
        stream_df = self._complaining(reader.parquet(f"{landing}/{{{self.location}}}"))
        return stream_df.filter(
            assert_true(isnull("complaint"), col("complaint")).isNull()
        ).drop("complaint")

    def _own_paths(self, spark: SparkSession, landing: str) -> list[str]:
        """Return the feed's input paths. Its location must exist unless the feed comes only from per-site files."""
        site_files_only = (
            self.site_days(spark, landing).exists()
            and not Folder(spark, self.path(landing)).exists()
        )
        return [] if site_files_only else [self.path(landing)]

    def _checked(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        known: DataFrame | None = None,
        top: str | None = None,
    ) -> ValidatedParquetFiles:
        return ValidatedParquetFiles(
            spark, paths, self.schema, f"the {self.name} feed", known, top
        )

    def _complaining(self, rows: DataFrame) -> DataFrame:
        # Clear the column metadata so that the sentinel defaults are not written out with the schema.
        columns = (col(name).alias(name, metadata={}) for name in self.schema)
        return replace_nan_with_null(
            rows.select(
                *columns,
                missing_columns_message(self.schema, f"the {self.name} feed").alias(
                    "complaint"
                ),
            )
        )

    def _check_first_file(self, spark: SparkSession, landing: str) -> None:
        """Check that one landed file, if any exists, has all the declared columns."""
        try:
            require_columns(
                spark.read.parquet(self.path(landing)),
                self.schema,
                f"the {self.name} feed",
            )
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise


@dataclass(frozen=True)
class Landed:
    """A feed's landed data: its validated files plus the days imported from per-site files."""

    spark: SparkSession
    landing: str
    feed: Feed
    files: ValidatedParquetFiles

    def read(
        self, footer_filter: Column | None = None, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read the files whose footers match ``footer_filter``, or all files by default.

        If ``days`` is given, also skip data that the day index shows to be outside those days.
        """
        use_index = days and self.feed.day_index(self.spark, self.landing).exists()
        feed_df = (
            self._read_days(footer_filter, days)
            if use_index
            else self.files.read(footer_filter)
        )
        return _union_site_days(
            feed_df, self.feed.site_days(self.spark, self.landing), days
        )

    def read_among(
        self, files_df: DataFrame, site_file_days: Collection[date]
    ) -> DataFrame:
        """Read the validated files whose ``path`` is in ``files_df``, plus per-site data for ``site_file_days``."""
        feed_df = self.files.read(among=files_df)
        return _union_site_days(
            feed_df, self.feed.site_days(self.spark, self.landing), site_file_days
        )

    def site_file_days(self, among: Collection[date] | None = None) -> list[date]:
        return [
            day
            for day in self.feed.site_days(self.spark, self.landing).days()
            if among is None or day in among
        ]

    def pull_times(self) -> DataFrame:
        """Return pull keys that include at least each site's latest pull. Files in the pull index are not read."""
        if not self.feed.pull_index(self.spark, self.landing).exists():
            return self.read().select(*PULL_KEY)
        index_df = self.indexed_pulls()
        return (
            self.files.read(ruled_out=index_df)
            .select(*PULL_KEY)
            .union(index_df.dropna(subset="pulled_at").select(*PULL_KEY))
        )

    def indexed_pulls(self) -> DataFrame:
        """Return the pull index entries that are still valid.

        If the file with a site's latest pull was modified or deleted, the whole index is invalid, because the previous
        pull could be in any file.
        """
        index_df = self.feed.pull_index(self.spark, self.landing).read()
        files_df = self._present()
        stale_df = index_df.dropna(subset="pulled_at").join(
            files_df, list(FILE_STATE), "left_anti"
        )
        return (
            checkpoint(index_df.join(files_df, list(FILE_STATE), "left_semi"))
            if stale_df.isEmpty()
            else index_df.limit(0)
        )

    def _present(self) -> DataFrame:
        """List the current state of the validated files. Files that landed later are excluded, even if indexed."""
        return self.feed.files(self.spark, self.landing).join(
            self.files.footers.select("path"), "path", "left_semi"
        )

    def _read_days(
        self, footer_filter: Column | None, days: Collection[date]
    ) -> DataFrame:
        """Read ``days`` using their ``reading_id`` ranges, since Spark cannot push down ``timestamp_ntz`` filters."""
        index_df = (
            self.feed.day_index(self.spark, self.landing)
            .read()
            .dropna(subset="day_ids")
        )
        matching_day_ids = F.filter(
            "day_ids", lambda entry: entry["day"].isin(list(days))
        )
        indexed_df = checkpoint(
            index_df.join(self._present(), list(FILE_STATE), "left_semi").withColumn(
                "day_ids", matching_day_ids
            )
        )
        matching_df = indexed_df.filter(size("day_ids") > 0)
        # Safe to collect: there is one range per file, and Spark already keeps every file name on the driver.
        id_ranges = matching_df.select(
            array_min("day_ids.first_id"), array_max("day_ids.last_id")
        ).collect()
        id_filter = range_pushdown_filter(
            "reading_id", (id_range for id_range in id_ranges if None not in id_range)
        )
        return (
            self.files.read(footer_filter, among=matching_df)
            .filter(id_filter)
            .unionByName(self.files.read(footer_filter, ruled_out=indexed_df))
        )


def _union_site_days(
    feed_df: DataFrame, site_days: Table, days: Collection[date] | None = None
) -> DataFrame:
    return replace_nan_with_null(
        feed_df.unionByName(site_days.read(days).drop("op_date"))
        if site_days.exists()
        else feed_df
    )


def _telemetry(name: str, columns: Schema) -> Feed:
    schema = {
        "reading_id": "bigint",
        "site_id": "bigint",
        "ts": "timestamp_ntz",
        **columns,
    }
    return Feed(
        name, f"{name}_telemetry.parquet", {**schema, "received_at": "timestamp_ntz"}
    )


ENVIRONMENT = _telemetry(
    "environment",
    {
        **double_columns(*AMBIENT_SENSORS, "max_solar_radiation_w_m2"),
        "grid_condition_ok": "bigint",
    },
)
INVERTER = _telemetry("inverter", double_columns(*INVERTER_MEASURES))
BATTERY = _telemetry(
    "battery",
    {
        "rack_id": "string",
        "battery_module_id": "string",
        **double_columns(*BATTERY_MEASURES),
    },
)
TELEMETRY = (ENVIRONMENT, INVERTER, BATTERY)

SCANS = Feed(
    "scans",
    "thermal_scans.parquet",
    {
        "site_id": "bigint",
        "ts": "timestamp_ntz",
        "battery_id": "string",
        "temperature": "double",
    },
)
PRICES = Feed(
    "prices",
    "market_prices.parquet",
    {
        "site_id": "bigint",
        "pulled_at": "timestamp_ntz",
        "ts": "timestamp_ntz",
        "price_eur_mwh": "double",
    },
)
FORECASTS = Feed(
    "forecasts",
    "weather_forecasts.parquet",
    {
        "site_id": "bigint",
        "pulled_at": "timestamp_ntz",
        "ts": "timestamp_ntz",
        **double_columns(*WEATHER_MEASURES),
    },
)
PAYLOADS = Feed(
    "payloads",
    "forecast_payloads.parquet",
    {
        "payload_id": "bigint",
        "site_id": "bigint",
        "pulled_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
)
REQUESTS = Feed(
    "requests",
    "dashboard_requests.parquet",
    {
        "request_id": "bigint",
        "site_id": "bigint",
        "requested_at": "timestamp_ntz",
        "date_key": "string",
        "racks": "array<string>",
        "modules": "array<string>",
    },
)
INSPECTIONS = Feed(
    "inspections",
    "module_inspections.parquet",
    {
        "inspection_id": "bigint",
        "site_id": "bigint",
        "inspected_at": "timestamp_ntz",
        "rack_no": "int",
        "module_no": "int",
        "faulty": "int",
        "advice": "string",
    },
)
INSTALLATIONS = Feed(
    "installations",
    "module_installations.parquet",
    {
        "unit_id": "bigint",
        "site_id": "bigint",
        "rack_id": "string",
        "battery_module_id": "string",
        "installed_at": "timestamp_ntz",
        "rated_capacity_ah": "double",
    },
)

# Historical daily logs from the site controllers, covering the years before telemetry was collected.
_LOG_RECORD = {"record_id": "bigint", "site_id": "bigint", "ts": "timestamp_ntz"}
MODULE_LOG = Feed(
    "module log",
    "module_history.parquet",
    {
        **_LOG_RECORD,
        "unit_id": "bigint",
        **double_columns(
            "capacity_ah", "resistance_ohm", "discharged_ah", "mean_temperature_c"
        ),
    },
)
SITE_LOG = Feed(
    "site log",
    "site_history.parquet",
    _LOG_RECORD
    | double_columns("charged_mwh", "discharged_mwh", "outdoor_temperature_c"),
)

FEEDS = (
    *TELEMETRY,
    SCANS,
    PRICES,
    FORECASTS,
    PAYLOADS,
    REQUESTS,
    INSPECTIONS,
    INSTALLATIONS,
    MODULE_LOG,
    SITE_LOG,
)
