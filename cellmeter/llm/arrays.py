"""Vector helpers for the Arrow batches inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets at which they begin and the last ends."""
    large = texts.cast(pa.large_binary())
    _, offsets, data = large.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(large) + 1, 8 * large.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of :func:`utf8`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(prefix_sums(lengths).astype(np.int32), values)


def slice_by_bytes(texts: pa.Array, size: int = 2 * 2**20) -> list[slice]:
    """Even runs of whole texts of about ``size`` bytes at most, to bound a task's work arrays."""
    _, offsets = to_utf8_buffers(texts)
    marks = np.linspace(0, offsets[-1], offsets[-1] // size + 1, endpoint=False)
    cuts = np.unique(np.append(np.searchsorted(offsets, marks), len(texts)))
    return [slice(low, high) for low, high in pairwise(cuts.tolist())]


def split_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = 2 * 2**20
) -> Iterator[pa.RecordBatch]:
    """Batches cut into the :func:`portions` of their column ``text``."""
    return (
        batch[part] for batch in batches for part in slice_by_bytes(batch["text"], size)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], size: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Recut rows sorted by the number ``group`` into batches of about ``size`` bytes.

    No group is split, and many small groups share a batch, so they share its vector operations.
    """
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        starts = find_run_starts(batch["group"].to_numpy())
        if held and held[-1]["group"][-1] == batch["group"][0]:
            starts = starts[1:]
        rows_per_size = max(1, size * len(batch) // batch.nbytes)
        done = 0
        for cut in starts[find_run_starts(starts // rows_per_size)].tolist():
            if held or cut:
                yield pa.concat_batches([*held, batch[done:cut]])
            held, done = [], cut
        held.append(batch[done:])
    if held:
        yield pa.concat_batches(held)


def prefix_sums(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """``lengths[i]`` numbers from each ``starts[i]`` on, end to end."""
    offsets = prefix_sums(lengths) * step
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(0, offsets[-1], step)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first index of each run of rows that are equal in all columns."""
    is_new = np.ones(len(columns[0]), bool)
    is_new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(is_new)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_int64_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """The eight bytes from each position on as one number, with zeros beyond the end."""
    return np.ndarray(
        len(data), dtype, np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def hash_tokens(
    data: np.ndarray, offsets: np.ndarray, byte_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each token, and the number of tokens in each text.

    A token is a longest run of bytes of one class, other than class 0.
    """
    classes = byte_classes.take(data)
    is_edge = np.zeros(len(data) + 1, bool)
    is_edge[1:-1] = classes[1:] != classes[:-1]
    is_edge[offsets] = True
    edges = np.flatnonzero(is_edge)
    tokens = np.flatnonzero(classes[edges[:-1]])
    starts, ends = edges[tokens], edges[tokens + 1]

    chunks = (ends - starts + 7) >> 3
    at = concat_ranges(starts, chunks, 8)
    left = (np.repeat(ends, chunks) - at).view(np.uint64)
    own_bytes = sliding_int64_view(data, "<u8")[at] << (8 - np.minimum(left, 8)) * 8
    hashes = np.add.reduceat(
        splitmix64(own_bytes + left * GOLDEN_GAMMA), prefix_sums(chunks)[:-1]
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))


def hash_ngrams(
    tokens: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`token_hashes`, for runs of ``width`` tokens. A shorter text is one such run."""
    firsts = prefix_sums(counts + width - 1)
    padded = np.zeros(firsts[-1] + width, np.uint64)
    padded[concat_ranges(firsts[:-1], counts)] = tokens
    combined = padded[:-width].copy()
    for shift in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += padded[shift : shift - width]
    ngrams = np.maximum(counts - width + 1, np.minimum(counts, 1))
    return splitmix64(combined[concat_ranges(firsts[:-1], ngrams)]), ngrams
