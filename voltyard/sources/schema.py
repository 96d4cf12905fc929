"""Schema helpers and input validation for jobs."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

# An ordered mapping of column names to Spark SQL types.
Schema = Mapping[str, str]


class InvalidInputError(ValueError):
    """Raised when a job's input fails validation."""


def double_columns(*names: str) -> Schema:
    return dict.fromkeys(names, "double")


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def no_rows(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return (
        spark.range(1)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items())
        )
        .limit(0)
    )


def require_columns(df: DataFrame, names: Iterable[str], input_name: str) -> None:
    actual_columns = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in actual_columns]
    if missing:
        raise InvalidInputError(f"{input_name} lacks the columns {', '.join(missing)}")


def require_non_empty(df: DataFrame, input_name: str) -> None:
    if df.isEmpty():
        raise InvalidInputError(f"{input_name} has no rows")
