"""Test helpers for building small corpora. All text, including the low-quality samples, is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ka lo mi ren tu sa ve dor in el pa ost ul".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "One two\tthree\nfour",
    "  É é é   İ ß 梦 😀 é \x00 \x1c end. ",
    "a" * 70_000,
]


def make_df(spark, schema, rows, partitions=2):
    """Create a DataFrame from tuples, going through Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(partitions)


def documents(spark, texts, partitions=2):
    return make_df(spark, "doc_id long, text string", enumerate(texts), partitions)


def with_conflicting_columns(df, *col_names):
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(col_names, lit("extra")))


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(dice: random.Random, count, syllables=SYLLABLES):
    return [
        "".join(dice.choices(syllables, k=dice.randint(1, 4))) for _ in range(count)
    ]


def prose(dice, count, syllables=SYLLABLES):
    return " ".join(
        word + dice.choice([""] * 8 + [".", ","])
        for word in generate_words(dice, count, syllables)
    )


def junk(dice, count):
    words = generate_words(dice, count)
    return dice.choice(
        ["### ".join(words), "!! ".join(words).upper(), " | ".join(words)]
    )


def brute_force_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
