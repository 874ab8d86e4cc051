"""Batch text tokenization using the ``tokenizers`` library."""

import json
import os
from collections.abc import Callable
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cellmeter.llm.arrays import (
    from_utf8_buffers,
    to_list_array,
    prefix_sums,
    to_utf8_buffers,
)

_PIECES_PER_CALL = 256


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordTokenCache:
    """Caches each word's token ids across batches. Resets once it exceeds ``max_bytes``."""

    def __init__(self, max_bytes: int = 16 * 2**20):
        self._max_bytes = max_bytes
        self._known: pa.RecordBatch | None = None

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of each word, passing only cache misses to ``encode``."""
        if self._known is None or self._known.nbytes > self._max_bytes:
            self._known = pa.record_batch({"word": words, "ids": encode(words)})
            return self._known["ids"]
        indices = np.array(pc.index_in(words, self._known["word"]).fill_null(-1))
        misses = words.filter(indices < 0)
        indices[indices < 0] = len(self._known) + np.arange(len(misses))
        new_entries = pa.record_batch({"word": misses, "ids": encode(misses)})
        self._known = pa.concat_batches([self._known, new_entries])
        return self._known["ids"].take(indices)


class Encoder:
    """A tokenizer broadcast to executors. Only the driver reads the tokenizer file.

    The ids match ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or
    padding. With ``specials_as_text``, special token strings are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, file: str, specials_as_text: bool = False):
        tokenizer = Tokenizer.from_file(file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self.id_count = max(vocabulary.values()) + 1
        token_lengths = np.zeros(self.id_count, np.int32)
        token_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._by_pieces = _splits_before_spaces(json.loads(tokenizer.to_str()))
        self._specials_as_text = specials_as_text
        self._shared = spark.sparkContext.broadcast((tokenizer, token_lengths))

    def encode(
        self, texts: pa.Array, cache: WordTokenCache | None = None
    ) -> pa.ListArray:
        """Return the token ids of each text as uint32. Reuse ``cache`` across calls for speed."""
        if self._by_pieces:
            return self._encode_distinct_pieces(texts, cache or WordTokenCache())
        ids = [self._ids(text) for text in texts.to_pylist()]
        return pa.array(ids, pa.list_(pa.uint32()))

    def _encode_distinct_pieces(
        self, texts: pa.Array, cache: WordTokenCache
    ) -> pa.ListArray:
        """Split texts into words, keeping leading whitespace, and encode each distinct word once."""
        data, offsets = to_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _is_space(data[1:]) & _is_non_whitespace_char_end(data)[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = from_utf8_buffers(data, boundaries).dictionary_encode()
        encoded = cache.ids_of(pieces.dictionary, self._encode_pieces).take(
            pieces.indices
        )
        text_offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        return to_list_array(encoded.values, np.diff(text_offsets))

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces in concatenated chunks, then split the ids by piece using token byte lengths."""
        data, offsets = to_utf8_buffers(pieces)
        boundaries = offsets[1:-1]
        can_concat = (
            _is_space(data[boundaries])
            & _is_non_whitespace_char_end(data)[boundaries - 1]
        )
        can_concat[::_PIECES_PER_CALL] = False
        chunk_ranges = pairwise([0, *boundaries[~can_concat].tolist(), len(data)])
        encoded_chunks = (
            self._ids(data[start:end].tobytes().decode()) for start, end in chunk_ranges
        )
        ids = np.fromiter(chain.from_iterable(encoded_chunks), np.uint32)
        _, token_lengths = self._shared.value
        return to_list_array(
            ids, np.diff(np.searchsorted(prefix_sums(token_lengths[ids]), offsets))
        )

    def _ids(self, text: str) -> list[int]:
        tokenizer, _ = self._shared.value
        tokenizer.encode_special_tokens = self._specials_as_text
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _splits_before_spaces(config: dict) -> bool:
    """Return whether the tokenizer is byte-level and always splits where a space follows a non-space."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            all("!" <= char <= "~" for char in added_token["content"])
            and not (added_token["lstrip"] or added_token["rstrip"])
            for added_token in config["added_tokens"]
        )
    )


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _is_non_whitespace_char_end(data: np.ndarray) -> np.ndarray:
    """Flag the last byte of each character in the non-whitespace ranges U+0021-U+007E, U+00C0-U+07FF."""
    mask = (data > 0x20) & (data < 0x7F)
    mask[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return mask
