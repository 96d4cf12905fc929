"""Shard files for training runs: write them with a manifest, resume reading, and verify a copy's integrity.

Uses only built-in Spark functions and shuffles only one row per file.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    input_file_name,
    isnull,
    lit,
    map_from_arrays,
    struct,
    substring_index,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from voltyard.llm.sharding import write_shards
from voltyard.sources.folders import Folder

MANIFEST, SCHEMA_FILE = "_manifest", "_schema.ddl"


@dataclass(frozen=True)
class ShardFiles:
    """A sharded dataset under ``path``. The manifest uses relative file names, so the folder can be moved or copied."""

    spark: SparkSession
    path: str

    @classmethod
    def write(cls, sharded_df: DataFrame, path: str) -> "ShardFiles":
        """Write rows with ``shard`` and ``slot`` columns to a new folder, along with a manifest of the written files.

        The schema is published last as a commit marker, so partial output from an interrupted run cannot be read by
        mistake. All columns, nulls and duplicate rows are preserved. Empty input produces an empty manifest.
        """
        shard_files = cls(sharded_df.sparkSession, path)
        write_shards(sharded_df, path)
        written_df = shard_files.spark.read.schema(sharded_df.schema).parquet(path)
        _compute_file_stats(written_df).write.parquet(f"{path}/{MANIFEST}/files")
        Folder(shard_files.spark, path).publish(
            SCHEMA_FILE, sharded_df.schema.toDDL().encode()
        )
        return shard_files

    def manifest(self) -> DataFrame:
        """Return the ``first_slot``, row count (``rows``) and content ``checksum`` per ``shard`` and ``file``."""
        return self.spark.read.parquet(f"{self.path}/{MANIFEST}/files")

    def remaining(self, next_slots: Mapping[int, int]) -> DataFrame:
        """Read each given shard from its given slot onward, pruning files of other shards or earlier slots."""
        schema = self._schema()
        slot_by_shard = map_from_arrays(
            *(
                lit(list(values)).cast("array<long>")
                for values in (next_slots, next_slots.values())
            )
        )
        next_slot = try_element_at(slot_by_shard, col("shard").cast("long"))
        # Collecting is safe here: Spark already keeps the names of all input files on the driver.
        files = (
            self.manifest()
            .filter(col("first_slot") + col("rows") > next_slot)
            .select("shard", "file")
            .collect()
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(
            *(f"{self.path}/shard={shard}/{file}" for shard, file in files)
        )
        return df.filter(col("slot") >= next_slot).to(schema)

    def faults(self) -> DataFrame:
        """Return manifest mismatches by ``shard`` and ``file``. ``fault`` is ``missing``, ``unlisted`` or ``changed``."""
        actual_df = _compute_file_stats(
            self.spark.read.schema(self._schema()).parquet(self.path)
        )
        expected_df, actual_df = (
            stats_df.select(
                "shard", "file", struct("first_slot", "rows", "checksum").alias(name)
            )
            for name, stats_df in (("listed", self.manifest()), ("found", actual_df))
        )
        fault = (
            when(isnull("found"), "missing")
            .when(isnull("listed"), "unlisted")
            .otherwise("changed")
        )
        mismatched_df = expected_df.join(actual_df, ["shard", "file"], "full").filter(
            "listed IS DISTINCT FROM found"
        )
        return mismatched_df.select("shard", "file", fault.alias("fault"))

    def _schema(self) -> StructType:
        return StructType.fromDDL(
            Folder(self.spark, self.path).child(SCHEMA_FILE).tail().decode()
        ).toNullable()


def _compute_file_stats(df: DataFrame) -> DataFrame:
    """Compute per-file statistics. Row hashes include the slot, so duplicates do not cancel in the XOR checksum."""
    hashed_df = df.select(
        "shard", "slot", input_file_name().alias("uri"), xxhash64("*").alias("hash")
    )
    return hashed_df.groupBy(
        "shard", substring_index("uri", "/", -1).alias("file")
    ).agg(
        F.min("slot").alias("first_slot"),
        count("*").alias("rows"),
        bit_xor("hash").alias("checksum"),
    )
