"""Set similarity join within a tile: a bitmap filter followed by exact shingle intersections.

Each set is hashed into a bitmap, one bit per shingle. A bit set in only one of two bitmaps implies
a shingle in only one of the sets, so the Hamming distance gives an upper bound on the overlap
(Sandes, Teodoro and Melo, "Bitmap filter: speeding up exact set similarity joins with bitwise
operations", 2020).
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellmeter.llm.arrays import find_run_starts, rebatch_by_group
from cellmeter.llm.frames import partition_by_group

LEFT, RIGHT, BOTH = 1, 2, 3

_BITS_PER_SHINGLE = 8


def find_tile_edges(members: DataFrame, percent: int) -> DataFrame:
    """Return edges (``a``, ``b``) connecting the labels of similar sets on opposite sides of a tile.

    ``members`` has the columns ``group`` (the tile id), ``side``, ``label`` and ``shingles``.
    ``percent`` is the Jaccard similarity threshold. Sets that are already connected are not
    compared, so a tile produces fewer edges than it has members.
    """
    tiles = partition_by_group(members.select("group", "side", "label", "shingles"))
    return tiles.mapInArrow(partial(_find_batch_edges, percent), "a long, b long")


def build_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one bitmap per set as a row of 64-bit words, with the width based on the mean set size."""
    n_words = sum(map(len, sets)) * _BITS_PER_SHINGLE // (64 * len(sets)) + 1
    bits = np.zeros((len(sets), 64 * n_words), bool)
    for row, shingles in zip(bits, sets):
        row[shingles % len(row)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def compute_overlap_bounds(
    bitmaps: np.ndarray, sizes: np.ndarray, probe: int, candidates: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the intersection size of the probe set with each candidate set."""
    hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
        axis=1, dtype=np.int64
    )
    min_sizes = np.minimum(sizes[candidates], sizes[probe])
    return np.minimum(
        (sizes[candidates] + sizes[probe] - hamming_distances) // 2, min_sizes
    )


def _find_batch_edges(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches):
        shingles = batch["shingles"]
        sets = np.split(
            shingles.flatten().to_numpy(), np.cumsum(shingles.value_lengths())[:-1]
        )
        labels = batch["label"].to_numpy()
        sides = batch["side"].to_numpy()
        merged_labels = labels.copy()
        for start, end in pairwise(
            [*find_run_starts(batch["group"].to_numpy()), len(batch)]
        ):
            _merge_similar(
                sets[start:end], sides[start:end], merged_labels[start:end], percent
            )
        edges = np.unique(
            np.column_stack([labels, merged_labels])[labels != merged_labels], axis=0
        )
        yield pa.record_batch({"a": edges[:, 0], "b": edges[:, 1]})


def _merge_similar(
    sets: Sequence[np.ndarray], sides: np.ndarray, labels: np.ndarray, percent: int
) -> None:
    """Relabel each connected component of similar sets with its minimum label, in place."""
    bitmaps = build_bitmaps(sets)
    sizes = np.array([len(shingles) for shingles in sets])
    right = np.flatnonzero(sides & RIGHT)

    def meets_threshold(overlap, probe, candidate):
        return 100 * overlap >= percent * (sizes[probe] + sizes[candidate] - overlap)

    for probe in np.flatnonzero(sides & LEFT):
        if sides[probe] == BOTH:
            right = right[right != probe]
        candidates = right[labels[right] != labels[probe]]
        candidates = candidates[
            meets_threshold(
                compute_overlap_bounds(bitmaps, sizes, probe, candidates),
                probe,
                candidates,
            )
        ]
        while len(candidates):
            candidate, candidates = candidates[0], candidates[1:]
            if meets_threshold(
                _intersection_size(sets[probe], sets[candidate]), probe, candidate
            ):
                min_label, max_label = sorted((labels[probe], labels[candidate]))
                labels[labels == max_label] = min_label
                candidates = candidates[labels[candidates] != min_label]


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )
