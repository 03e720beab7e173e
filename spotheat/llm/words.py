"""Vectorized word tokenization for batches of UTF-8 texts, without allocating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

from spotheat.llm import arrays

_SPACE = ord(" ")
_SHORT_WORD_LENGTH = 32
_SEED_BY_LENGTH = arrays.mix64(
    np.arange(_SHORT_WORD_LENGTH + 1, dtype=np.uint64) * arrays.GOLDEN_GAMMA
)


def _make_translation_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators))


# A tokenization rule is a translation table that maps every separator to a space. Non-ASCII bytes are unchanged.
PRESERVE_CASE = _make_translation_table(string.whitespace.encode())
LOWER_CASE = PRESERVE_CASE.lower()
LOWER_ALPHANUMERIC = _make_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
).lower()


class Words:
    """A flat sequence of the words in a batch of texts. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Sequence[bytes], rule: bytes) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(rule)
        is_word_byte = np.frombuffer(self.data, np.uint8) != _SPACE
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(
            self.starts, arrays.sizes_to_bounds([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        uint64_view = arrays.sliding_64bit_view(self.data)
        sizes = self.ends - self.starts
        hashes = np.empty(len(sizes), np.uint64)
        for chunk in arrays.iter_cache_chunks(len(sizes)):
            block = uint64_view[self.starts[chunk]] & arrays.LOW_BYTE_MASKS.take(
                sizes[chunk], mode="clip"
            )
            hashes[chunk] = arrays.mix64(
                _SEED_BY_LENGTH.take(sizes[chunk], mode="clip") ^ block
            )
        pending_idx = np.flatnonzero(sizes > 8)
        for offset in range(8, _SHORT_WORD_LENGTH, 8):
            remaining_bytes = sizes[pending_idx] - offset
            block = (
                uint64_view[self.starts[pending_idx] + offset]
                & arrays.LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_idx] = arrays.mix64(hashes[pending_idx] ^ block)
            pending_idx = pending_idx[remaining_bytes > 8]
        long_word_hashes = (
            xxhash.xxh3_64_intdigest(self.passage(word_idx, word_idx + 1))
            for word_idx in pending_idx
        )
        hashes[pending_idx] = np.fromiter(long_word_hashes, np.uint64, len(pending_idx))
        return hashes

    def as_arrow(self) -> pa.Array:
        word_bytes = np.frombuffer(self.data.translate(None, b" "), np.uint8)
        return arrays.pack_cells(
            word_bytes, arrays.sizes_to_bounds(self.ends - self.starts)
        )

    def passage(self, start: int, end: int) -> bytes:
        """Return the words from ``start`` to ``end`` (exclusive), including the spaces between them."""
        return self.data[self.starts[start] : self.ends[end - 1]]
