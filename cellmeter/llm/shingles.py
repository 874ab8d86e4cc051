"""Build sorted sets of hashed word shingles, pruning sets that cannot have a near-duplicate.

If two sets have a Jaccard similarity of 75%, at most a quarter of either set's shingles are unique
to it. Most texts have far more unique shingles than that. To detect this, it is enough to count a
sample of shingles across the corpus: the *witnesses*, those with a negative hash. Any text that is
not pruned proceeds to the similarity join, so the filter has no false negatives.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cellmeter.llm.arrays import (
    from_utf8_buffers,
    to_list_array,
    hash_ngrams,
    prefix_sums,
    find_run_starts,
    split_text_batches,
    hash_tokens,
    to_utf8_buffers,
    rebatch_by_group,
)
from cellmeter.llm.frames import (
    row_key,
    get_shuffle_partitions,
    materialize_to_storage,
    sanitized_text,
)

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)], np.uint8)
# Sentinel for a witness that is already known to be shared.
_KNOWN_SHARED = 0
_BUCKETS_PER_PARTITION = 8
_MIN_BUCKETS = 512
_SHINGLE_SET_SCHEMA = (
    "key struct<doc_id long, hash long>, size long, digest binary, shingles array<long>"
)


def build_shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each row's ``key`` and the ``size``, ``digest`` and ``shingles`` of its shingle set.

    The digest is null and the shingles are omitted if the set is empty or has too many unique
    shingles to reach a similarity of ``percent`` with any other set.
    """
    texts = docs.select(row_key().alias("key"), sanitized_text().alias("text"))
    # An owner hash collision is safe: it only makes both rows appear less unique.
    texts = texts.withColumn("owner", F.xxhash64("key"))
    num_partitions = get_shuffle_partitions(docs)
    buckets = num_partitions * max(
        _BUCKETS_PER_PARTITION, math.ceil(_MIN_BUCKETS / num_partitions)
    )
    packed_df = texts.drop("key").mapInArrow(
        partial(_pack_witnesses, width, buckets),
        "group long, witnesses binary, owners binary",
    )
    # Partition by ID: with so few buckets, hash partitioning would double some tasks' load.
    partitioned_df = packed_df.repartitionById(
        num_partitions, F.col("group").cast("int")
    ).sortWithinPartitions("group")
    partial_counts = partitioned_df.mapInArrow(_count_shared, "owner long, shared long")
    shared_counts = materialize_to_storage(
        partial_counts.groupBy("owner").agg(F.sum("shared").alias("shared"))
    )
    return texts.join(shared_counts, "owner", "left").mapInArrow(
        partial(_prefilter_shingle_sets, width, percent), _SHINGLE_SET_SCHEMA
    )


def compute_sorted_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes, sorted ascending, and their counts."""
    words, counts = hash_tokens(*to_utf8_buffers(pc.ascii_lower(texts)), _IS_WORD_BYTE)
    hashes, counts = hash_ngrams(words, counts, width)
    hashes = hashes.view(np.int64)
    offsets = prefix_sums(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    run_starts = find_run_starts(
        hashes, np.repeat(np.arange(len(texts), dtype=np.int32), counts)
    )
    return hashes[run_starts], np.diff(np.searchsorted(run_starts, offsets))


def _pack_witnesses(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per batch and bucket, with its witnesses and their owners as packed arrays."""
    for batch in split_text_batches(batches, 4 * 2**20):
        shingles, sizes = compute_sorted_shingles(batch["text"], width)
        is_witness = shingles < 0
        witnesses = shingles[is_witness]
        owners = np.repeat(batch["owner"].to_numpy(), sizes)[is_witness]

        # Two occurrences prove a witness is shared. Bucket the rest by owner to avoid skew.
        order = np.argsort(witnesses)
        sorted_witnesses = witnesses[order]
        witnesses[order[2:][sorted_witnesses[2:] == sorted_witnesses[:-2]]] = (
            _KNOWN_SHARED
        )
        bucket_ids = np.where(witnesses == _KNOWN_SHARED, owners, witnesses) % buckets

        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
        )
        starts = find_run_starts(bucket_ids[order])
        offsets = 8 * np.append(starts, len(order))
        packed = (
            from_utf8_buffers(values[order].view(np.uint8), offsets)
            for values in (witnesses, owners)
        )
        yield pa.record_batch(
            [bucket_ids[order[starts]], *packed], ["group", "witnesses", "owners"]
        )


def _count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, 4 * 2**20):
        witnesses, owners = (
            to_utf8_buffers(batch[name])[0].view(np.int64)
            for name in ("witnesses", "owners")
        )
        order = np.argsort(witnesses)
        sorted_witnesses = witnesses[order]
        frequencies = np.diff(find_run_starts(sorted_witnesses), append=len(order))
        is_shared = np.repeat(frequencies > 1, frequencies) | (
            sorted_witnesses == _KNOWN_SHARED
        )
        owner_counts = np.unique(owners[order[is_shared]], return_counts=True)
        yield pa.record_batch(list(owner_counts), ["owner", "shared"])


def _prefilter_shingle_sets(
    width: int, percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        shingles, sizes = compute_sorted_shingles(batch["text"], width)
        offsets = prefix_sums(sizes)
        witness_counts = np.diff(prefix_sums(shingles < 0)[offsets])
        unique_counts = witness_counts - batch["shared"].fill_null(0).to_numpy()
        is_candidate = (sizes > 0) & (100 * (sizes - unique_counts) >= percent * sizes)
        digests = [
            xxh3_128_digest(shingles[start:end]) if needs_digest else None
            for (start, end), needs_digest in zip(
                pairwise(offsets.tolist()), is_candidate
            )
        ]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "size": sizes,
                "digest": pa.array(digests, pa.binary()),
                "shingles": to_list_array(
                    shingles[np.repeat(is_candidate, sizes)], sizes * is_candidate
                ),
            }
        )
