"""Tests for the array helpers against plain Python equivalents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from spotheat.llm import arrays
from spotheat.llm.words import PRESERVE_CASE, Words


@pytest.mark.parametrize("size", [0, 1, 255, 256, 70_000])
@pytest.mark.parametrize("equal_low_bits", [0, 24])
def test_hash_lookup_is_exact_despite_slot_collisions(size, equal_low_bits):
    keys = arrays.mix64(np.arange(2 * size + 3, dtype=np.uint64)) << np.uint64(
        equal_low_bits
    )
    table_keys = keys[:size]
    values = np.arange(1, size + 1)
    expected = dict(zip(table_keys.tolist(), values.tolist()))
    assert arrays.hash_lookup(keys, table_keys, values).tolist() == [
        expected.get(key, 0) for key in keys.tolist()
    ]
    assert arrays.hash_lookup(keys[:0], table_keys, values).tolist() == []


def test_int_cell_encoding_round_trips_all_widths():
    cells = [[], [0, 0], [1, 255], [256, 0], [], [2**32, 7], [2**63 - 1, 1]]
    values = [n for cell in cells for n in cell]
    bounds = arrays.sizes_to_bounds(list(map(len, cells)))
    assert (
        arrays.decode_int_cells(
            pa.array(arrays.encode_int_cells(np.array(values), bounds)), bounds
        ).tolist()
        == values
    )


def test_hashes_differing_only_in_low_bits_form_separate_groups():
    keys = np.random.default_rng(0).integers(5000, size=40_000, dtype=np.uint64)
    groups = arrays.HashGroups(keys)
    expected = np.unique(keys, return_index=True, return_counts=True)
    assert all(map(np.array_equal, (groups.keys, groups.first, groups.sizes), expected))


def test_word_hash_is_independent_of_position():
    words = [b"x" * size + suffix for size in range(40) for suffix in (b"a", b"\x00")]
    word_hashes = [Words([word], PRESERVE_CASE).hashes().item() for word in words]
    assert len(set(word_hashes)) == len(words)
    assert (
        Words([b" ".join(words)] * 500, PRESERVE_CASE).hashes().tolist()
        == word_hashes * 500
    )
