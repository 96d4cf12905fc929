"""Initial partitioning for the Jaccard join: candidate groups of documents with no links between groups.

Unrelated texts are all at distance 1 from each other and from any pivot, so the triangle inequality cannot separate
them. Prefix filtering can (Chaudhuri et al. 2006). With all shingles ordered from rare to common, two sufficiently
similar documents share a shingle within the first ``size - ceil(similarity * size) + 1`` of each, their *prefixes*.
Documents connected through shared prefix shingles form a candidate group (``family``). Most documents have only unique
shingles in their prefix and belong to no group.

This module neither generates pairs nor verifies links, so a shingle hash collision can only enlarge a group.

Shingles are counted in buckets, whose number grows with the corpus, and are shuffled in *packets* (``parcels``).
A task builds at most ``FAN_OUT`` packets at a time. With more buckets than that, a packet covers a range of buckets
and is sent to one bucket in that range, which repartitions it further.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline

from voltyard.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    mix64,
    slice_by_bytes,
    rebatch_by_text_size,
)
from voltyard.llm.components import connected_components
from voltyard.llm.tasks import Batches, map_batches, map_groups
from voltyard.llm.text import compute_shingle_sets
from voltyard.operators.joins import summary_to_join
from voltyard.session import materialize

BATCH_BYTES = 8 << 20
SHINGLES_PER_BUCKET = 2_000_000
FAN_OUT = 1024
COMMON_FROM_REPEATS = 4
MAX_COMMON_SHINGLES = 1_000_000

# Shingle statistics are stored as *postings* (``shares``), the columns of a four-row array: ``doc_id``, document
# ``frequency``, ``circle`` (a hash of the set of documents containing the shingles) and the number of such shingles.
# Three frequencies are sentinels, not counts: WHOLE marks a document's total shingle count, FIRST_COMMON marks the
# first common shingle and sorts after every counted one, and BEYOND_HEAD marks all common shingles outside the prefix.
WHOLE, FIRST_COMMON = 0, 1 << 48
BEYOND_HEAD = FIRST_COMMON + MAX_COMMON_SHINGLES

_PARCELS = "bucket int, prints binary, holders binary, onward binary, shares binary"


def count_shingles(docs: DataFrame, width: int) -> tuple[DataFrame, np.ndarray]:
    """Return ``doc_id`` and ``n_shingles`` for every row, and the most common shingles in ascending frequency order.

    A shingle is listed if it accounts for at least ``1 / MAX_COMMON_SHINGLES`` of all repeats, which bounds the list
    size. The list keeps hot shingles out of the shuffle that counts all the others.
    """
    schema = "doc_id array<long>, n_shingles array<long>, shingle array<long>, repeats array<long>"
    batch_counts = materialize(
        map_batches(docs, partial(_count_batch_shingles, width=width), schema)
    )
    repeated = batch_counts.select(inline(arrays_zip("shingle", "repeats")))
    totals = repeated.groupBy("shingle").agg(F.sum("repeats").alias("repeats"))
    common = totals.where(
        col("repeats") >= repeated.agg(F.sum("repeats") / MAX_COMMON_SHINGLES).scalar()
    ).toArrow()
    sorted_common = common.sort_by(
        [("repeats", "ascending"), ("shingle", "ascending")]
    )["shingle"].to_numpy()
    return (
        batch_counts.select(inline(arrays_zip("doc_id", "n_shingles"))),
        sorted_common,
    )


def find_candidate_groups(
    docs: DataFrame,
    sizes: DataFrame,
    common: np.ndarray,
    width: int,
    similarity: Fraction,
) -> DataFrame:
    """Return ``doc_id`` and ``family`` for documents that may have a link, given the output of ``count_shingles``."""
    spark = docs.sparkSession
    total_shingles = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(
        -(-total_shingles // SHINGLES_PER_BUCKET), spark.sparkContext.defaultParallelism
    )
    first_hop = {"buckets": buckets, "reach": _plan_bucket_spans(buckets)[0]}
    route = partial(
        _route_shingles,
        common=spark.sparkContext.broadcast(common),
        width=width,
        similarity=similarity,
        **first_hop,
    )
    packets = map_batches(docs, route, _PARCELS)
    postings = _map_buckets(packets, buckets, partial(_count, **first_hop), _PARCELS)
    prefixes = _map_buckets(
        postings,
        buckets,
        partial(_compute_prefixes, similarity=similarity),
        "doc_id long, circle long",
    )
    prefixes = materialize(prefixes)
    min_doc_ids = summary_to_join(prefixes, ["circle"], F.min("doc_id").alias("leader"))
    components = connected_components(
        prefixes.join(min_doc_ids, "circle").select("doc_id", "leader")
    ).toDF("doc_id", "family")
    return components.union(components.select("family", "family").distinct())


def _map_buckets(
    parcels: DataFrame,
    buckets: int,
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    for span in _plan_bucket_spans(buckets)[1:]:
        reroute = partial(_reroute_packets, buckets=buckets, reach=span)
        parcels = map_groups(
            parcels.repartitionById(buckets, "bucket"), ["bucket"], reroute, _PARCELS
        )
    return map_groups(
        parcels.repartitionById(buckets, "bucket"), ["bucket"], kernel, schema
    )


def _plan_bucket_spans(buckets: int) -> list[int]:
    """Return the number of buckets a packet covers at each shuffle hop. The last hop always covers one."""
    spans = [1]
    while spans[0] * FAN_OUT < buckets:
        spans.insert(0, spans[0] * FAN_OUT)
    return spans


def _reroute_packets(parcels: pa.Table, buckets: int, reach: int) -> pa.Table:
    """Repartition the packets for a bucket range into packets for subranges of ``reach`` buckets each."""
    target_buckets = (
        _decode_numbers(parcels["onward"], np.int32) + parcels["bucket"][0].as_py()
    )
    shingle_packets = _encode_shingle_packets(
        *_decode_shingle_packets(parcels), target_buckets, buckets, reach
    )
    return _concat_packets(
        shingle_packets,
        _encode_posting_packets(_decode_posting_packets(parcels), buckets, reach),
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    chunks = [
        compute_shingle_sets(texts[chunk_slice], width)
        for chunk_slice in slice_by_bytes(texts)
    ]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in chunks])
    return np.concatenate([shingles for shingles, _ in chunks]), lengths_to_offsets(
        sizes
    )


def _count_batch_shingles(batches: Batches, width: int) -> Batches:
    """Yield one row per batch with its document ids, their shingle counts and the shingles that repeat within it."""
    for batch in rebatch_by_text_size(batches, BATCH_BYTES):
        shingles, offsets = _hash_shingles(batch["text"], width)
        distinct, counts = np.unique(shingles.view(np.int64), return_counts=True)
        is_frequent = counts >= COMMON_FROM_REPEATS
        columns = {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "shingle": distinct[is_frequent],
            "repeats": counts[is_frequent],
        }
        yield pa.record_batch(
            {
                name: to_list_array(values, [0, len(values)])
                for name, values in columns.items()
            }
        )


def _route_shingles(
    batches: Batches,
    common: Broadcast,
    buckets: int,
    reach: int,
    width: int,
    similarity: Fraction,
) -> Batches:
    """Route each shingle to the bucket that counts it. Common shingles skip counting and are emitted as postings."""
    common_index = pd.Index(common.value)
    for batch in rebatch_by_text_size(batches, BATCH_BYTES):
        shingles, offsets = _hash_shingles(batch["text"], width)
        doc_ids = batch["doc_id"].to_numpy()
        rows = offsets_to_row_indices(offsets)
        sizes = np.diff(offsets)
        rank = common_index.get_indexer(shingles.view(np.int64))
        is_common = rank >= 0
        size_postings = np.stack(np.broadcast_arrays(doc_ids, WHOLE, 0, sizes))
        postings = np.hstack(
            [
                size_postings,
                _build_common_postings(
                    rank[is_common], rows[is_common], doc_ids, sizes, similarity
                ),
            ]
        )
        shingles = shingles[~is_common]
        shingle_packets = _encode_shingle_packets(
            shingles,
            doc_ids[rows[~is_common]],
            _hash_to_bucket(shingles, buckets),
            buckets,
            reach,
        )
        yield from _concat_packets(
            shingle_packets, _encode_posting_packets(postings, buckets, reach)
        ).to_batches()


def _build_common_postings(
    rank: np.ndarray,
    rows: np.ndarray,
    doc_ids: np.ndarray,
    sizes: np.ndarray,
    similarity: Fraction,
) -> np.ndarray:
    """Build one posting per common shingle in a document's prefix, and one for all common shingles outside it."""
    order = np.lexsort((-rank, rows))
    frequency = FIRST_COMMON + rank[order]
    rows = rows[order]
    position_from_end = np.arange(1, len(rows) + 1) - np.searchsorted(rows, rows)
    frequency[~_is_in_prefix(position_from_end, sizes[rows], similarity)] = BEYOND_HEAD
    offsets = run_offsets(rows, frequency)
    starts = offsets[:-1]
    return np.stack(
        [doc_ids[rows[starts]], frequency[starts], frequency[starts], np.diff(offsets)]
    )


def _count(parcels: pa.Table, buckets: int, reach: int) -> pa.Table:
    """Count a bucket's shingles and, for those in multiple documents, emit postings to each of the documents."""
    fingerprints, doc_ids = _decode_shingle_packets(parcels)
    sort_keys = fingerprints.astype(np.uint64) << 32 | np.arange(
        len(fingerprints), dtype=np.uint64
    )
    sort_keys.sort()
    frequency = np.diff(run_offsets(sort_keys >> 32))
    doc_ids = doc_ids[sort_keys[np.repeat(frequency > 1, frequency)].astype(np.uint32)]
    frequency = frequency[frequency > 1]
    offsets = lengths_to_offsets(frequency)
    doc_set_hashes = row_sums(
        mix64(doc_ids.view(np.uint64) + GOLDEN_RATIO_64), offsets
    ).view(np.int64)
    # Shingles with the same document-set hash occur in the same documents, so the first represents them all.
    doc_set_hashes, first_idx, shingle_counts = np.unique(
        doc_set_hashes, return_index=True, return_counts=True
    )
    posting_fields = np.repeat(
        [frequency[first_idx], doc_set_hashes, shingle_counts],
        frequency[first_idx],
        axis=1,
    )
    postings = np.vstack(
        [
            doc_ids[concat_ranges(offsets[first_idx], frequency[first_idx])],
            posting_fields,
        ]
    )
    return _concat_packets(
        _encode_posting_packets(
            np.hstack([postings, _decode_posting_packets(parcels)]), buckets, reach
        )
    )


def _compute_prefixes(parcels: pa.Table, similarity: Fraction) -> pa.Table:
    """Return the document-set hashes in each prefix. Counting from the end means unique shingles are not needed."""
    postings = _decode_posting_packets(parcels)
    doc_id, frequency, doc_set_hash, shingle_counts = postings[
        :, np.lexsort((postings[2], -postings[1], postings[0]))
    ]
    offsets = run_offsets(doc_id)
    rows = offsets_to_row_indices(offsets)
    cumulative_counts = lengths_to_offsets(shingle_counts)
    # When several texts share an id, use the smallest size, which can only lengthen their prefixes.
    sizes = np.minimum.reduceat(
        np.where(frequency == WHOLE, shingle_counts, cumulative_counts[-1]),
        offsets[:-1],
    )
    in_prefix = _is_in_prefix(
        cumulative_counts[1:] - cumulative_counts[offsets[rows]],
        sizes[rows],
        similarity,
    )
    in_prefix &= (frequency != WHOLE) & (frequency != BEYOND_HEAD)
    starts = run_offsets(doc_id[in_prefix], doc_set_hash[in_prefix])[:-1]
    return pa.table(
        {"doc_id": doc_id[in_prefix][starts], "circle": doc_set_hash[in_prefix][starts]}
    )


def _is_in_prefix(
    position_from_end: np.ndarray, sizes: np.ndarray, similarity: Fraction
) -> np.ndarray:
    return position_from_end * similarity.denominator >= sizes * similarity.numerator


def _encode_shingle_packets(
    shingles: np.ndarray,
    holders: np.ndarray,
    bucket: np.ndarray,
    buckets: int,
    reach: int,
) -> pa.Table:
    """Build packets of 32-bit shingle fingerprints, delta-encoded document ids and offsets to the target buckets."""
    destinations, order, offsets = _partition_into_packets(bucket, buckets, reach)
    deltas = np.diff(holders[order], prepend=0)
    deltas[offsets[:-1]] = holders[order[offsets[:-1]]]
    columns = {
        "prints": to_binary_array(shingles.astype(np.uint32)[order], offsets),
        "holders": _compress_arrays(deltas, offsets),
    }
    if reach > 1:
        columns["onward"] = to_binary_array(
            bucket[order] - np.repeat(destinations, np.diff(offsets)), offsets
        )
    return pa.table({"bucket": destinations, **columns})


def _decode_shingle_packets(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    doc_ids = np.concatenate(
        [np.empty(0, np.int64), *map(np.cumsum, _decompress_arrays(parcels["holders"]))]
    )
    return _decode_numbers(parcels["prints"], np.uint32), doc_ids


def _encode_posting_packets(shares: np.ndarray, buckets: int, reach: int) -> pa.Table:
    """Build packets that route each posting to its document's bucket."""
    destinations, order, offsets = _partition_into_packets(
        _hash_to_bucket(mix64(shares[0].view(np.uint64)), buckets), buckets, reach
    )
    return pa.table(
        {"bucket": destinations, "shares": _compress_arrays(shares[:, order], offsets)}
    )


def _decode_posting_packets(parcels: pa.Table) -> np.ndarray:
    return np.hstack(
        [
            np.empty((4, 0), np.int64),
            *(
                values.reshape(4, -1)
                for values in _decompress_arrays(parcels["shares"])
            ),
        ]
    )


def _concat_packets(*parcels: pa.Table) -> pa.Table:
    payload_fields = dict.fromkeys(
        ("prints", "holders", "onward", "shares"), pa.binary()
    )
    empty_table = pa.schema({"bucket": pa.int32(), **payload_fields}).empty_table()
    return pa.concat_tables([empty_table, *parcels], promote_options="default")


def _hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(buckets) >> 32).astype(np.int32)


def _partition_into_packets(
    bucket: np.ndarray, buckets: int, reach: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each packet's destination bucket, the indices that sort items by packet, and the packet offsets.

    The task's partition id selects the destination within a packet's range, spreading the rerouting load across it.
    """
    packet_ids = (bucket // reach).astype(np.min_scalar_type(buckets // reach))
    order = np.argsort(packet_ids, kind="stable")
    offsets = run_offsets(packet_ids[order])
    range_starts = packet_ids[order[offsets[:-1]]].astype(np.int32) * reach
    task_context = TaskContext.get()
    return (
        range_starts
        + (task_context.partitionId() if task_context else 0)
        % np.minimum(reach, buckets - range_starts),
        order,
        offsets,
    )


def _decode_numbers(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.drop_null().to_pylist()), kind)


def _compress_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [
            compress(values[..., start:end].tobytes())
            for start, end in pairwise(offsets)
        ],
        pa.binary(),
    )


def _decompress_arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    return [
        np.frombuffer(decompress(compressed), np.int64)
        for compressed in column.drop_null().to_pylist()
    ]
