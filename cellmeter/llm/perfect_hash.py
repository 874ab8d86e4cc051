"""A minimal perfect hash that maps n known keys to slots 0 to n - 1, using about 3.3 bits per key.

Each level is a bit array. A key is assigned to the first level where it has no collision, and its
slot is the rank of its bit, i.e. the number of set bits before it (Limasset, Rizk, Chikhi and
Peterlongo, "Fast and scalable minimal perfect hashing for massive key sets", 2017).
"""

import numpy as np

from cellmeter.llm.arrays import splitmix64, prefix_sums

_MAX_LEVELS = 64


class PerfectHash:
    """Minimal perfect hash function whose keys are the rows of an ``(n, 2)`` uint64 array."""

    def __init__(self, level_words: np.ndarray, words: np.ndarray):
        self._level_words = level_words
        self._words = words
        self._bits_before = prefix_sums(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels = []
        while len(keys) or not levels:
            if len(levels) == _MAX_LEVELS:
                raise ValueError("The keys are not distinct")
            n_bits = 64 * (len(keys) // 32 + 1)
            positions = _compute_bit_positions(keys, len(levels), n_bits)
            is_unique = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        return cls(
            np.array([len(level) for level in levels], "<u8"), np.concatenate(levels)
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        values = np.frombuffer(data, "<u8")
        return cls(*np.split(values[1:], [int(values[0])]))

    def to_bytes(self) -> bytes:
        header = len(self._level_words).to_bytes(8, "little")
        return header + self._level_words.tobytes() + self._words.tobytes()

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to an arbitrary known key's slot."""
        slots = np.full(len(keys), -1)
        pending, word_offset = np.arange(len(keys)), 0
        for level, n_words in enumerate(self._level_words.tolist()):
            positions = _compute_bit_positions(keys[pending], level, 64 * n_words)
            word_index = word_offset + positions // 64
            bit_mask = np.uint64(1) << (positions % 64).astype(np.uint64)
            is_set = (self._words[word_index] & bit_mask) != 0
            ranks = self._bits_before[word_index] + np.bitwise_count(
                self._words[word_index] & (bit_mask - 1)
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + n_words
            if not len(pending):
                break
        return slots


def compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Compute the fingerprint to store in each key's slot, so lookups can reject unknown keys."""
    return _hashes(keys, _MAX_LEVELS)


def _compute_bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (_hashes(keys, level) % np.uint64(n_bits)).astype(np.int64)


def _hashes(keys: np.ndarray, seed: int) -> np.ndarray:
    return splitmix64(
        splitmix64(keys[:, 0] ^ splitmix64(np.array([seed + 1], np.uint64)))
        + keys[:, 1]
    )
