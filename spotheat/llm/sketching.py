"""Shingle sets and fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017) for a batch of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from spotheat.llm import arrays
from spotheat.llm.words import LOWER_CASE, Words

EMPTY_BIN = np.iinfo(np.uint64).max
_HALF_BITS = np.uint64(32)


def shingle_sets(texts: Sequence[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes.

    A text with fewer than ``shingle_size`` words yields a single shingle, or none if it has no words.
    """
    words = Words(texts, LOWER_CASE)
    hashes = words.hashes()
    shingles = arrays.window_hashes(hashes, shingle_size)
    return [
        (
            arrays.distinct(shingles[start : end - shingle_size + 1])
            if end - start >= shingle_size
            else arrays.window_hashes(hashes[start:end], end - start)
        )
        for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist())
    ]


def compute_sketches(sets: Sequence[np.ndarray], num_bins: int) -> np.ndarray:
    """Compute a sketch of ``num_bins`` values for each set, one sketch per row.

    The probability that two sketches match in a bin equals the Jaccard similarity of their sets.

    Each of the first ``num_bins`` rounds hashes every element to a bin. Each of the next ``num_bins`` rounds
    assigns all elements to one bin in turn, so a non-empty set has no empty bins. A bin keeps the minimum
    value from its earliest round, so a sketch is final once all its bins are filled. Unlike densified
    one-permutation hashing, the number of matching bins obeys the same Chernoff bounds as independent MinHash.
    """
    sketches = np.full((len(sets), num_bins), EMPTY_BIN)
    sizes = np.array([len(elements) for elements in sets])
    elements, set_indices = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    next_round = 0
    while len(elements):
        # Later rounds never overwrite a filled bin, so they can run in progressively larger batches.
        rounds = np.arange(
            next_round,
            min(next_round + next_round // 2 + 1, 2 * num_bins),
            dtype=np.uint64,
        )[:, None]
        hashes = arrays.mix64(elements + (rounds + np.uint64(1)) * arrays.GOLDEN_GAMMA)
        bin_indices = np.where(
            rounds < num_bins,
            (hashes >> _HALF_BITS) * np.uint64(num_bins) >> _HALF_BITS,
            rounds % np.uint64(num_bins),
        )
        values = rounds << _HALF_BITS | hashes & arrays.LOW_BYTE_MASKS[4]
        np.minimum.at(
            sketches.ravel(),
            (set_indices * num_bins + bin_indices.view(np.int64)).ravel(),
            values.ravel(),
        )
        has_empty_bins = (sketches.max(axis=1) == EMPTY_BIN)[set_indices]
        elements, set_indices, next_round = (
            elements[has_empty_bins],
            set_indices[has_empty_bins],
            next_round + len(rounds),
        )
    return sketches


def band_keys(sketch: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each band of ``band_size`` consecutive bins, together with its band index, into an LSH key."""
    bands = sketch.reshape(len(sketch), -1, band_size)
    keys = np.arange(bands.shape[1], dtype=np.uint64)
    for offset in range(band_size):
        keys = arrays.mix64(keys * arrays.GOLDEN_GAMMA + bands[:, :, offset])
    return keys
