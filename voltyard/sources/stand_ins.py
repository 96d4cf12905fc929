"""Missing column detection for streaming reads, where Spark selects and opens the files itself.

Spark reads a missing column as nulls, which are indistinguishable from real null values. If the column has a default,
Spark reads that instead, so a sentinel default identifies the affected files in the same pass that reads their rows.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, format_string, lit, when
from pyspark.sql.types import StructField, StructType

from voltyard.sources.schema import Schema, to_ddl

# For each type, a sentinel near the limit of its range that never occurs in a feed.
_SENTINEL_DEFAULTS = {
    "int": "-2147483021",
    "bigint": "-9223372036854775021L",
    "double": "-1.797693134862021E308D",
    "string": "'\U0010ffff absent'",
    "array<string>": "array('\U0010ffff absent')",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31 23:59:59.999021'",
}


def with_sentinel_defaults(schema: Schema) -> StructType:
    """Return a schema that makes Spark fill columns missing from a file with sentinel values."""
    fields = StructType.fromDDL(to_ddl(schema))
    defaults = (
        (
            {"EXISTS_DEFAULT": _SENTINEL_DEFAULTS[dtype]}
            if dtype in _SENTINEL_DEFAULTS
            else {}
        )
        for dtype in schema.values()
    )
    return StructType(
        [
            StructField(field.name, field.dataType, True, metadata)
            for field, metadata in zip(fields, defaults)
        ]
    )


def missing_columns_message(schema: Schema, input_name: str) -> Column:
    """Return an error message listing the columns missing from a row's source file, or null if there are none.

    The row must have been read with a schema from :func:`with_sentinel_defaults`.
    """
    predicates = {
        name: f"`{name}` <=> {_SENTINEL_DEFAULTS[dtype]}"
        for name, dtype in schema.items()
        if dtype in _SENTINEL_DEFAULTS
    }
    missing = concat_ws(
        ", ", *(when(expr(predicate), name) for name, predicate in predicates.items())
    )
    message = format_string(
        "%s lacks the columns %s in %s", lit(input_name), missing, "_metadata.file_path"
    )
    return when(expr(" OR ".join(predicates.values())), message)
