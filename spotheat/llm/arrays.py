"""Hashing, grouping and range utilities for task-local NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_CACHE_CHUNK_SIZE = 1 << 14


def iter_cache_chunks(length: int) -> Iterator[slice]:
    """Yield consecutive slices small enough to stay in the CPU cache across chained operations."""
    return (
        slice(start, start + _CACHE_CHUNK_SIZE)
        for start in range(0, length, _CACHE_CHUNK_SIZE)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def doubling_steps(width: int, length: int) -> Iterator[int]:
    """Yield the offsets at which to combine pairs of windows to grow them from ``width`` to ``length``."""
    while width < length:
        step = min(width, length - width)
        yield step
        width += step


def window_hashes(hashes: np.ndarray, length: int, width: int = 1) -> np.ndarray:
    """Combine the hashes of sliding windows of ``width`` items into hashes of windows of ``length`` items."""
    for step in doubling_steps(width, length):
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
    return hashes


def sliding_64bit_view(data: bytes | np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return a view of ``data`` with one 64-bit value starting at every byte offset."""
    return np.ndarray((len(data) - 7,), dtype, data, strides=(1,))


def argsort_hashes(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of uniformly distributed 64-bit keys by sorting with the index packed in the low bits."""
    return _sort_hashes(keys)[0]


def _sort_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``argsort_hashes`` indices and the sorted keys."""
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    tagged = np.arange(len(keys), dtype=np.uint64)
    for chunk in iter_cache_chunks(len(keys)):
        tagged[chunk] |= keys[chunk] & ~index_mask
    tagged.sort()
    tagged &= index_mask
    order = tagged.view(np.int64)
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        fixup_order = np.argsort(sorted_keys, kind="stable")
        return order.take(fixup_order), sorted_keys.take(fixup_order)
    return order, sorted_keys


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


class HashGroups:
    """Entries of a 64-bit hash array grouped by value, with groups in ascending key order."""

    def __init__(self, keys: np.ndarray) -> None:
        self.order, sorted_keys = _sort_hashes(keys)
        self._heads = run_starts(sorted_keys)
        self.keys = sorted_keys.take(self._heads)

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self._heads, append=len(self.order))

    @cached_property
    def first(self) -> np.ndarray:
        return self.order.take(self._heads)

    @property
    def last(self) -> np.ndarray:
        return self.order[self._heads + self.sizes - 1]

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-entry ``values`` into one value per group."""
        return operation.reduceat(values[self.order], self._heads)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Broadcast each group's value back to its entries."""
        entries = np.empty(len(self.order), values.dtype)
        entries[self.order] = np.repeat(values, self.sizes)
        return entries


def sizes_to_bounds(sizes) -> np.ndarray:
    """Convert the sizes of consecutive parts to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_part_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the part that contains each position."""
    return np.searchsorted(bounds, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def batch_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    bounds, start = sizes_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(int(find_part_indices(bounds, bounds[start] + limit)), start + 1)
        yield slice(start, stop)
        start = stop


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_start], max_ends[np.roll(is_start, -1)]


def search_sorted(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an index into the sorted, non-empty ``table`` for each key, and a mask of the keys that were found."""
    index = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return index, table[index] == keys


def hash_lookup(keys: np.ndarray, table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Look up each 64-bit hash in a ``table`` of distinct hashes and return its entry in ``values``, or 0 if absent.

    The low bits of a hash select its slot. Only the few slot collisions fall back to a general hash table.
    """
    if not len(table):
        return np.zeros(len(keys), values.dtype)
    mask = (2 << len(table).bit_length()) - 1
    indices = np.arange(len(table), dtype=np.min_scalar_type(len(table)))
    table_slots = table.view(np.int64) & mask
    key_slots = keys.view(np.int64) & mask
    slot_to_index = np.zeros(mask + 1, indices.dtype)
    has_collision = np.zeros(mask + 1, bool)
    slot_to_index[table_slots] = indices
    overflow = np.flatnonzero(slot_to_index.take(table_slots) != indices)
    has_collision[table_slots[overflow]] = True
    candidates = slot_to_index.take(key_slots).astype(np.int64)
    is_match = table.take(candidates) == keys
    result = values.take(candidates) * is_match
    unresolved = np.flatnonzero(has_collision.take(key_slots) & ~is_match)
    overflow_matches = pc.index_in(keys[unresolved], pa.array(table[overflow]))
    result[unresolved] = (
        pa.array(values[overflow]).take(overflow_matches).fill_null(0).to_numpy()
    )
    return result


def pack_cells(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each part of an array into one binary cell, which Spark transfers as opaque bytes."""
    buffers = [
        None,
        pa.py_buffer(bounds * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def compress_cells(cells: pa.Array) -> list[bytes]:
    """Entropy-code each cell with zstd, since the shuffle codec compresses short text fragments poorly."""
    return list(
        map(
            zstandard.ZstdCompressor(level=1).compress,
            cells.to_numpy(zero_copy_only=False),
        )
    )


def unpack_cells(
    cells: pa.Array | pa.ChunkedArray, dtype, are_compressed: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``pack_cells`` into the concatenated values and the cell bounds."""
    parts = cells.to_numpy(zero_copy_only=False)
    if are_compressed:
        parts = list(map(zstandard.ZstdDecompressor().decompress, parts))
    values = np.frombuffer(b"".join(parts), dtype)
    return values, sizes_to_bounds([len(part) for part in parts]) // values.itemsize


def encode_int_cells(values: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Compress cells of mostly small non-negative integers as byte planes, dropping unused high-order planes."""
    compress = zstandard.ZstdCompressor(level=1).compress
    cells = []
    for part in map(values.__getitem__, map(slice, bounds[:-1], bounds[1:])):
        shifts = range(0, int(part.max(initial=0)).bit_length(), 8)
        cells.append(
            compress(b"".join((part >> shift).astype(np.uint8) for shift in shifts))
        )
    return cells


def decode_int_cells(
    cells: pa.Array | pa.ChunkedArray, bounds: np.ndarray
) -> np.ndarray:
    """Decode the output of ``encode_int_cells``, given the cell bounds."""
    decompress = zstandard.ZstdDecompressor().decompress
    values = np.zeros(bounds[-1], np.int64)
    for cell, start, end in zip(
        cells.to_numpy(zero_copy_only=False), bounds[:-1], bounds[1:]
    ):
        if data := decompress(cell):
            part = values[start:end]
            for byte_plane in np.frombuffer(data, np.uint8).reshape(-1, len(part))[
                ::-1
            ]:
                part <<= 8
                part |= byte_plane
    return values
