"""Pipeline from raw documents to packed training sequences: two quality filters, deduplication, mixing and packing.

Each stage takes a Spark session, the previous stage's output and the corpus directory. Both filters are trained on the
labelled documents of the full corpus, because negative examples have already been removed from a later stage's input.

All stages process texts without truncation and return no rows for empty input. All but the last pass extra columns
through unchanged, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from voltyard.llm.jaccard_join import JaccardJoin
from voltyard.llm.queries import (
    read_table,
    build_default_mix,
    train_classifier,
    train_quality_rules,
    build_training_segments,
)
from voltyard.session import build_session, materialize


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the compression classifier, including all null and empty texts.

    Rows are scored independently, so duplicates are all kept or all dropped. A score equal to the threshold passes.
    """
    return train_classifier(spark, sf_dir).keep_good(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the base rules or the learned rules, including all null and empty texts.

    Rows are scored independently, so duplicates are all kept or all dropped. A score equal to the threshold passes.
    """
    return train_quality_rules(spark, sf_dir).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact and near duplicates. Texts with no words are all kept."""
    return JaccardJoin().deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting one row with the original id each time a document is sampled.

    A partially sampled document contains only the sampled text, and documents with no words are skipped. ``n_chars`` is
    set to the sampled length. Duplicate rows count separately, and null is treated as a regular source. Rows are
    returned in shard order, which keeps repeats of a document apart during packing.
    """
    mixed_df = build_default_mix(docs).documents()
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 4096-token sequences and return the segments with their ids.

    A null or empty text yields only its end-of-text token. Rows with a null id are packed normally.
    """
    return build_training_segments(docs)


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--corpus",
        required=True,
        help="folder that holds the documents and their labels",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="new folder to write the pieces of the sequences to",
    )
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.output)
