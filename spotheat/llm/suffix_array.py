"""Build the suffix array, LCP array and longest-previous-factor array for the text in a single task."""

from __future__ import annotations

import numpy as np

from spotheat.llm import arrays

_BYTE_PLACE_VALUES = np.array(
    [1 << 8 * byte_index for byte_index in range(8)], np.uint64
)


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lexicographic order of the given suffixes of ``data`` and their LCP array, in bytes.

    Suffix ``i`` is ``lengths[i]`` bytes long and must be zero-padded to the longest suffix length plus eight
    bytes. Each pass reads eight more bytes and sorts only the tied groups that those bytes show to be unsorted.
    """
    word_view = arrays.sliding_64bit_view(data)
    num_suffixes = len(starts)
    order = np.arange(num_suffixes)
    offsets = starts.copy()
    is_tied = np.arange(num_suffixes) > 0
    lcp = np.where(is_tied, lengths.max(initial=0), 0)
    for depth in range(0, lengths.max(initial=0), 8):
        keys = word_view[depth:][offsets].byteswap()
        descents = np.flatnonzero(is_tied[1:] & (keys[1:] < keys[:-1]))
        if len(descents):
            group_ids = np.cumsum(~is_tied)
            is_unsorted = np.zeros(group_ids[-1] + 1, bool)
            is_unsorted[group_ids[descents]] = True
            indices = np.flatnonzero(is_unsorted[group_ids])
            sorted_indices = indices[np.argsort(keys[indices])]
            sorted_indices = sorted_indices[
                arrays.argsort_hashes(
                    group_ids[sorted_indices].view(np.uint64) << np.uint64(32)
                )
            ]
            order[indices], offsets[indices], keys[indices] = (
                order[sorted_indices],
                offsets[sorted_indices],
                keys[sorted_indices],
            )
        mismatches = np.flatnonzero(is_tied[1:] & (keys[1:] != keys[:-1])) + 1
        lcp[mismatches] = (
            depth
            + 7
            - arrays.find_part_indices(
                _BYTE_PLACE_VALUES, keys[mismatches] ^ keys[mismatches - 1]
            )
        )
        is_tied[mismatches] = False
    lengths = lengths[order]
    return order, np.minimum(lcp, np.minimum(lengths, np.roll(lengths, 1)))


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """For each suffix in sorted order, return the length of the longest prefix shared with a suffix at a smaller position.

    The best match is the nearest preceding or following suffix in sort order that has a smaller position
    (Crochemore and Ilie, 2008). Factors shorter than ``min_length`` bytes are reported as 0.
    ``min_length`` must be at least 1.
    """
    previous_lcp = _match_with_previous_smaller(positions, lcp, min_length)
    next_lcp = _match_with_previous_smaller(
        positions[::-1], np.roll(lcp, -1)[::-1], min_length
    )[::-1]
    return np.maximum(previous_lcp, next_lcp)


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix that has a smaller position.

    Uses pointer jumping: ``links`` skips greater or equal positions, and ``min_lcp`` tracks the minimum LCP
    along the path.
    """
    links = np.arange(len(positions)) - 1
    min_lcp = lcp.copy()
    active = np.flatnonzero(min_lcp >= min_length)
    while len(
        active := active[
            (min_lcp[active] >= min_length)
            & (positions[links[active]] >= positions[active])
        ]
    ):
        predecessors = links[active]
        min_lcp[active], links[active] = (
            np.minimum(min_lcp[active], min_lcp[predecessors]),
            links[predecessors],
        )
    return np.where(min_lcp >= min_length, min_lcp, 0)
