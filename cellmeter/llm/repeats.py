"""Remove long repeated byte substrings using a bucketed suffix array.

A *window* is a suffix truncated to the minimum repeat length. Its *anchor* is its minimizer: the
smallest hash among its substrings of half that length. Equal windows have equal anchors, so the
suffix array can be partitioned into one bucket per anchor and each bucket sorted independently.

Adjacent windows usually share an anchor. Each such run, a *segment*, is shuffled as one row, and
identical segments are deduplicated into one row with a count. A segment that is alone in its bucket
needs no comparison, so most of the corpus is never sorted.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cellmeter.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    splitmix64,
    prefix_sums,
    concat_ranges,
    find_run_starts,
    split_text_batches,
    to_utf8_buffers,
    rebatch_by_group,
)
from cellmeter.llm.frames import (
    partition_by_group,
    deduplicate_by_key,
    row_key,
    materialize_to_storage,
)
from cellmeter.llm.suffix_sort import SHALLOW_DEPTH, rank_suffixes

_SEGMENT_KEY = ["anchor", "digest"]
_SEGMENT_SCHEMA = (
    "key struct<doc_id long, hash long>, start long, windows long, anchor long, digest long, "
    "periodic boolean"
)
_EXTRACTED_SEGMENT_SCHEMA = (
    "anchor long, digest long, copies long, pieces long, bytes binary"
)
_SORTED_SEGMENT_SCHEMA = (
    "anchor long, digest long, first long, last long, bytes binary, routes array<long>"
)
_RESULT_SCHEMA = "doc_id long, removed array<struct<start long, end long>>, kept binary"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_WINDOWS_PER_SCAN = 2**16


def remove_repeats(
    docs: DataFrame, length: int = 400, bucket_windows: int = 2**19
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single text. Matches
    never cross text boundaries. Returns one row per input row: ``doc_id``, the merged ``removed``
    byte ranges, and the ``kept`` bytes, which are binary because removal may split a UTF-8 character.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Duplicate rows
    count as repeats. Buckets with more than ``bucket_windows`` windows are split across tasks.
    """
    if length < SHALLOW_DEPTH:
        raise ValueError(f"length must be at least {SHALLOW_DEPTH}")
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(row_key().alias("key"), text.alias("text"))

    segments = materialize_to_storage(
        texts.mapInArrow(partial(_find_segments, length), _SEGMENT_SCHEMA)
    )
    occurrences = F.sum(1 + F.col("periodic").cast("int")).alias("occurrences")
    buckets = (
        segments.groupBy("anchor").agg(occurrences).filter(F.col("occurrences") > 1)
    )
    # Materialize both sides of the joins so Spark can split partitions skewed by a hot anchor.
    candidates = materialize_to_storage(
        segments.join(materialize_to_storage(buckets), "anchor", "left_semi")
    )
    distinct_segments = _deduplicate_segments(candidates, texts, length, bucket_windows)
    repeated_windows = materialize_to_storage(
        _find_repeated_windows(distinct_segments, length)
    )

    span = F.array(
        F.col("start") + F.col("first"), F.col("start") + F.col("last") + length
    )
    repeats_by_key = candidates.join(repeated_windows, _SEGMENT_KEY).groupBy("key")
    spans = repeats_by_key.agg(F.collect_set(span).alias("spans"))
    return (
        texts.join(materialize_to_storage(spans), "key", "left")
        .select("key.doc_id", "text", "spans")
        .mapInArrow(_remove_spans, _RESULT_SCHEMA)
    )


def _deduplicate_segments(
    segments: DataFrame, texts: DataFrame, length: int, bucket_windows: int
) -> DataFrame:
    """Return each distinct segment's ``bytes``, ``copies`` and sub-bucket count (``pieces``)."""
    first_occurrence = F.min(F.struct("key", "start", "windows")).alias("first")
    segment_counts = segments.groupBy(*_SEGMENT_KEY).agg(
        first_occurrence, F.count("*").alias("copies")
    )
    distinct_segments = materialize_to_storage(
        segment_counts.select(*_SEGMENT_KEY, "copies", "first.*")
    )
    num_splits = F.ceil(F.sum("windows") / bucket_windows)
    split_counts = distinct_segments.groupBy("anchor").agg(num_splits.alias("pieces"))
    segment_struct = F.struct(*_SEGMENT_KEY, "copies", "pieces", "start", "windows")
    segments_by_key = (
        distinct_segments.join(
            materialize_to_storage(split_counts.filter(F.col("pieces") > 1)),
            "anchor",
            "left",
        )
        .fillna({"pieces": 1})
        .groupBy("key")
        .agg(F.collect_list(segment_struct).alias("cuts"))
    )
    source_texts = (
        deduplicate_by_key(texts).join(segments_by_key, "key").select("text", "cuts")
    )
    return source_texts.mapInArrow(
        partial(_extract_segments, length), _EXTRACTED_SEGMENT_SCHEMA
    )


def _find_repeated_windows(segments: DataFrame, length: int) -> DataFrame:
    """Find each segment's ``first`` and ``last`` repeated windows, which cover all bytes between.

    Oversized buckets are sorted in two passes. The first salts segments into sub-buckets by digest
    and deduplicates windows locally, which reduces skew from very common windows. The second
    repartitions the remaining windows by content hash, so duplicates from different sub-buckets
    are colocated.
    """
    sort_fn = partial(_sort_buckets, length)
    salted_df = segments.withColumn(
        "group", F.xxhash64("anchor", F.pmod("digest", "pieces"))
    )
    all_offsets = F.sequence(F.lit(0), F.length("bytes") - length)
    first_pass_df = materialize_to_storage(
        partition_by_group(salted_df)
        .withColumn("offsets", all_offsets)
        .mapInArrow(sort_fn, _SORTED_SEGMENT_SCHEMA)
    )

    sub_bucket = F.explode(F.array_remove(F.array_distinct("routes"), -1))
    routed_df = first_pass_df.withColumn("piece", sub_bucket).select(
        *_SEGMENT_KEY,
        "bytes",
        F.lit(1).alias("copies"),
        F.lit(1).alias("pieces"),
        F.xxhash64("anchor", "piece").alias("group"),
        F.filter(
            all_offsets, lambda offset: F.col("routes")[offset] == F.col("piece")
        ).alias("offsets"),
    )
    return (
        first_pass_df.union(
            partition_by_group(routed_df).mapInArrow(sort_fn, _SORTED_SEGMENT_SCHEMA)
        )
        .filter(F.col("last") >= 0)
        .groupBy(*_SEGMENT_KEY)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )


def _find_segments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rolling_hash = _RollingHash(length // 2)
    for batch in split_text_batches(batches):
        data, offsets = to_utf8_buffers(batch["text"])
        # Also split segments where windows start or stop crossing a text boundary.
        boundaries = np.concatenate([offsets, offsets - length + 1])
        scans = []
        for scan_start in range(0, len(data) - length + 1, _WINDOWS_PER_SCAN):
            hashes = rolling_hash(
                data[scan_start : scan_start + _WINDOWS_PER_SCAN + length - 1]
            )
            starts, *metadata = _find_anchor_runs(
                hashes, length - length // 2 + 1, boundaries - scan_start
            )
            scans.append((scan_start + starts, *metadata))
        if not scans:
            continue
        columns = [np.concatenate(column) for column in zip(*scans)]
        row_ids = np.searchsorted(offsets, columns[0], "right") - 1
        in_bounds = columns[0] + length <= offsets[row_ids + 1]
        row_ids, starts, window_counts, anchors, is_periodic = (
            column[in_bounds] for column in (row_ids, *columns)
        )
        view, ends = memoryview(data), starts + window_counts + length - 1
        digests = [
            xxh3_64_intdigest(view[a:b]) for a, b in zip(starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_ids),
                "start": starts - offsets[row_ids],
                "windows": window_counts,
                "anchor": anchors.view(np.int64),
                "digest": np.array(digests, np.uint64).view(np.int64),
                "periodic": is_periodic,
            }
        )


def _find_anchor_runs(
    hashes: np.ndarray, window_size: int, boundaries: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each segment's start, window count and anchor, and whether the anchor recurs in it.

    Each window covers ``window_size`` hashes. Only in periodic text can more than that many
    consecutive windows share an anchor, or two windows in the same segment be equal.
    """
    anchors, width = hashes, 1
    while width < window_size:
        step = min(width, window_size - width)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        width = width + step
    num_windows = len(anchors)
    split_points = np.union1d(
        find_run_starts(anchors),
        boundaries[(boundaries > 0) & (boundaries < num_windows)],
    )
    starts = concat_ranges(
        split_points,
        -(-np.diff(split_points, append=num_windows) // window_size),
        window_size,
    )

    anchor_exits = np.flatnonzero(hashes[: num_windows - 1] == anchors[:-1])
    recurrences = anchor_exits[anchors[anchor_exits + 1] == anchors[anchor_exits]]
    is_periodic = np.zeros(len(starts), bool)
    is_periodic[np.searchsorted(starts, recurrences, "right") - 1] = True
    return starts, np.diff(starts, append=num_windows), anchors[starts], is_periodic


class _RollingHash:
    """Polynomial rolling hash over fixed-width substrings. A collision only merges two buckets."""

    def __init__(self, width: int):
        self._width = width
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(self, data: np.ndarray) -> np.ndarray:
        if len(data) > len(self._powers):
            inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
            self._powers = np.cumprod(np.full(len(data), GOLDEN_GAMMA)) * GOLDEN_GAMMA
            self._inverses = np.cumprod(np.full(len(data), inverse))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=sums[1:])
        window_sums = sums[self._width :] - sums[: -self._width]
        return window_sums * self._inverses[: len(window_sums)]


def _extract_segments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        data, offsets = to_utf8_buffers(batch["text"])
        segments = pa.RecordBatch.from_struct_array(batch["cuts"].flatten())
        starts = (
            np.repeat(offsets[:-1], batch["cuts"].value_lengths())
            + segments["start"].to_numpy()
        )
        view, ends = (
            memoryview(data),
            starts + segments["windows"].to_numpy() + length - 1,
        )
        segment_bytes = [
            bytes(view[a:b]) for a, b in zip(starts.tolist(), ends.tolist())
        ]
        metadata = segments.drop_columns(["start", "windows"])
        yield metadata.append_column("bytes", pa.array(segment_bytes, pa.binary()))


def _sort_buckets(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort the windows at each segment's ``offsets`` to find repeats. ``last`` is -1 if none exist.

    Segments in oversized buckets retain their bytes and get ``routes``: the second-pass sub-bucket
    for each window, or -1 if an identical window was chosen as its representative.
    """
    rolling_hash = _RollingHash(length)
    for batch in rebatch_by_group(batches):
        data, byte_offsets = to_utf8_buffers(batch["bytes"])
        counts = batch["offsets"].value_lengths().to_numpy().astype(np.int64)
        offsets = batch["offsets"].flatten().to_numpy().astype(np.int64)
        starts = np.repeat(byte_offsets[:-1], counts) + offsets
        group_sizes = np.add.reduceat(
            counts, find_run_starts(batch["group"].to_numpy())
        )
        ranks = rank_suffixes(data, starts, group_sizes, length)
        is_repeated = (
            np.bincount(ranks, np.repeat(batch["copies"].to_numpy(), counts))[ranks] > 1
        )

        num_splits = batch["pieces"].to_numpy()
        row_starts = prefix_sums(counts)[:-1]
        is_split = num_splits > 1
        routes = [np.empty(0, np.int64)]
        representatives = np.empty(len(ranks), np.int64)
        representatives[ranks] = starts
        for row in np.flatnonzero(is_split):
            row_slice = slice(row_starts[row], row_starts[row] + counts[row])
            hashes = splitmix64(
                rolling_hash(data[byte_offsets[row] : byte_offsets[row + 1]])
            ).view(np.int64)
            routes.append(
                np.where(
                    representatives[ranks[row_slice]] == starts[row_slice],
                    hashes % num_splits[row],
                    -1,
                )
            )

        last_repeat = np.maximum.reduceat(
            np.where(is_repeated, offsets, -1), row_starts
        )
        columns = {
            "anchor": batch["anchor"],
            "digest": batch["digest"],
            "first": np.minimum.reduceat(
                np.where(is_repeated, offsets, length), row_starts
            ),
            "last": last_repeat,
            "bytes": pc.if_else(is_split, batch["bytes"], None),
            "routes": to_list_array(np.concatenate(routes), counts * is_split),
        }
        yield pa.record_batch(columns).filter(is_split | (last_repeat >= 0))


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        removed_spans = [
            _merge_spans(spans or []) for spans in batch["spans"].to_pylist()
        ]
        cleaned_texts = []
        for text, spans in zip(batch["text"].to_pylist(), removed_spans):
            bounds = [0, *(offset for span in spans for offset in span), len(text)]
            cleaned_texts.append(
                b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
            )
        columns = [
            batch["doc_id"],
            pa.array(removed_spans, _SPANS_TYPE),
            pa.array(cleaned_texts, pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "removed", "kept"])


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            start, prev_end = merged.pop()
            end = max(end, prev_end)
        merged.append((start, end))
    return merged
