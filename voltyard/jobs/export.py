"""Export battery telemetry as date-partitioned CSV for tools that cannot read Parquet."""

from pyspark.sql import DataFrame, SparkSession

from voltyard.operators.dealing import repartition_by_key_range
from voltyard.operators.readings import operating_date
from voltyard.sources.feeds import BATTERY
from voltyard.sources.folders import Folder
from voltyard.sources.schema import to_ddl

# Spark's defaults would trim whitespace from IDs and truncate timestamps to milliseconds.
# Null is written as an empty field and an empty string as "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def export_battery_csv(
    landed_df: DataFrame, path: str, compression: str | None = None
) -> None:
    """Write deduplicated readings partitioned by operating date, overwriting any previous export.

    Partitions that exist only in the previous export are left with a header-only file. Anything else under ``path``
    is preserved. Uncompressed CSV is over ten times the size of the feed, so set ``compression`` (e.g. ``gzip``) for
    large exports.
    """
    export_dir = Folder(landed_df.sparkSession, path)
    old_files = {
        name: export_dir.child(name).any_child()
        for name in export_dir.names()
        if name.startswith("op_date=")
    }
    # Duplicates share an operating date, so a single shuffle both deduplicates and clusters rows by date.
    dedup_keys = ["op_date", "reading_id"]
    deduplicated_df = repartition_by_key_range(
        landed_df.withColumn("op_date", operating_date(BATTERY)), dedup_keys
    ).dropDuplicates(dedup_keys)
    writer = deduplicated_df.write.options(
        **_CSV_OPTIONS, partitionOverwriteMode="dynamic"
    )
    writer.partitionBy("op_date").mode("overwrite").csv(path, compression=compression)
    for name, old_file in old_files.items():
        if old_file and old_file.exists():
            landed_df.limit(0).write.options(**_CSV_OPTIONS).csv(
                export_dir.child(name).path, "overwrite"
            )


def read_battery_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export using the battery feed's schema."""
    # By default, "" is also read as null. With a null sentinel that never occurs, only empty fields become null.
    reader = spark.read.options(
        **_CSV_OPTIONS, nullValue="\u0000null", multiLine=True, mode="FAILFAST"
    )
    return reader.schema(to_ddl({**BATTERY.schema, "op_date": "date"})).csv(path)
