"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length."""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    substring,
    transform,
)

from voltyard.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_text_size,
)
from voltyard.llm.encoding import TextEncoder
from voltyard.llm.offsets import (
    LOCAL_OFFSET_SCHEMA,
    with_global_offsets,
    with_local_offsets,
)
from voltyard.llm.tasks import Batches, map_batches, map_values
from voltyard.llm.text import TextBytes, sanitize_text

TOKEN_ID_DTYPE = np.dtype("<u4")


def pack_documents(
    docs: DataFrame, tokenizer: Path | str, end_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Return one row per *piece*, the part of a document within one sequence. Only the last sequence may be partial.

    Columns: ``doc_id``; ``start``, the piece's token offset in the document; ``length``; ``ids``, as little-endian
    unsigned 32-bit integers; ``doc_tokens``; ``sequence_id``; ``offset`` within that sequence; and ``doc_position``,
    the document's global token offset.

    Each document is encoded as its token ids followed by ``end_id``, so null or empty text yields one token. Every row
    is packed, including duplicates and rows with a null id; ``doc_position`` distinguishes them. Documents keep the
    partition order of ``docs``. Texts are encoded once and never shuffled. Only ``doc_id`` and ``text`` are read.
    Long texts span multiple sequences without truncation. An empty input produces no pieces.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    encoder = docs.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer))

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = encoder.value.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype(TOKEN_ID_DTYPE)
        offsets = offsets + np.arange(len(offsets))
        columns = {
            "doc_id": batch["doc_id"],
            "ids": to_binary_array(ids, offsets),
            "doc_tokens": np.diff(offsets),
        }
        return pa.record_batch(columns)

    def encode_partition(batches: Batches) -> Batches:
        return with_local_offsets(
            map(encode_batch, rebatch_by_text_size(batches)), "doc_tokens"
        )

    texts_df = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    encoded_df = map_batches(
        texts_df,
        encode_partition,
        f"doc_id long, ids binary, doc_tokens long, {LOCAL_OFFSET_SCHEMA}",
    )
    positioned_df = with_global_offsets(encoded_df, "doc_tokens")

    doc_start = col("position")
    doc_end = col("position") + col("doc_tokens")
    sequence_ids = expr(
        f"sequence(position DIV {sequence_length:d}, (position + doc_tokens - 1) DIV {sequence_length:d})"
    )
    sequence_start = col("sequence_id") * sequence_length
    piece_start = greatest(doc_start, sequence_start)
    piece_end = least(doc_end, sequence_start + sequence_length)
    start = piece_start - doc_start
    length = piece_end - piece_start
    ids = substring(
        "ids",
        (start * TOKEN_ID_DTYPE.itemsize + 1).cast("int"),
        (length * TOKEN_ID_DTYPE.itemsize).cast("int"),
    )
    return positioned_df.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
        "doc_tokens",
        "sequence_id",
        (piece_start - sequence_start).alias("offset"),
        doc_start.alias("doc_position"),
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Assemble ``pack_documents`` output into rows of ``sequence_id``, ``n_tokens``, ``input_ids`` and ``boundaries``.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two. ``boundaries`` lists each
    piece's ``offset``, ``length``, ``doc_id`` and ``start``, from which a trainer builds its attention mask.
    """

    def pad_sequences(sequences: pa.Array) -> pa.Array:
        buffer = TextBytes(sequences)
        lengths = np.diff(buffer.bounds) // TOKEN_ID_DTYPE.itemsize
        offsets = lengths_to_offsets(
            np.where(lengths & (lengths - 1), sequence_length, lengths)
        )
        ids = np.full(offsets[-1], pad_id, np.int32)
        ids[concat_ranges(offsets[:-1], lengths)] = buffer.data.view(TOKEN_ID_DTYPE)
        return to_list_array(ids, offsets)

    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    token_bytes = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    boundaries = transform("pieces", lambda piece: piece.dropFields("ids"))
    input_ids = map_values(token_bytes, pad_sequences, "array<int>")
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        input_ids.alias("input_ids"),
        boundaries.alias("boundaries"),
    )
