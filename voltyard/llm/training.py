"""Holdout split and training set sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

from voltyard.llm.text import sanitize_text

NUM_FOLDS = 5


def held_out() -> Column:
    """Return whether a document is in the fixed 20% holdout set that no model trains on; null if ``doc_id`` is null."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``quality`` for up to ``max_rows`` labelled documents outside the holdout set.

    Documents are sampled by a hash of the id, so the result does not depend on row order. Labels other than 0 and 1
    are ignored, as are conflicting labels. Duplicate ids keep the lexicographically smallest text.
    """
    train_labels = labels.filter(~held_out() & col("quality").isin(0, 1))
    matched_labels = train_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    consistent_labels = (
        matched_labels.groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
    )
    sampled_labels = consistent_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    sampled_docs = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy(
        "doc_id", col("quality").cast("int").alias("quality")
    ).agg(F.min("text").alias("text"))
