"""Exact byte-level substring deduplication across documents, using longest previous factors.

The suffix array of the corpus is built in independent partitions. Each suffix is partitioned by its
*minimizer*: the minimum hash over the half-length substrings of its first ``min_length`` bytes. Suffixes with
a common ``min_length``-byte prefix have the same minimizer, so partitioning never misses a long match.

1. Each block looks up which of its minimizers occur elsewhere. Other suffixes cannot match and are not shuffled.
2. Consecutive suffixes with the same minimizer are shuffled together as a short *fragment* of text. Blocks and
   relays deduplicate fragments before sending them. If a minimizer is a hot key with many distinct fragments,
   its suffixes are partitioned by their full ``min_length``-byte prefix instead, so boilerplate is spread
   across all partitions.
3. Each partition sorts its suffixes and computes their longest previous factors, where "previous" means in a
   document with a smaller id. Long factors are sent back to their source blocks, which remove them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spotheat.llm import arrays, corpus, exchange
from spotheat.llm.corpus import Columns
from spotheat.llm.suffix_array import longest_previous_factors, sort_suffixes

_RESULT_SCHEMA = "doc_id long, text binary, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>"
_FRAGMENT_SCHEMA = "text binary, origins binary, settled binary, twins binary"
_FACTOR_SCHEMA = "bucket int, block int, spans binary, twins binary"
_ORIGIN_DTYPE = np.dtype(
    [("rank", "<i8"), ("suffixes", "<u2"), ("part", "u1"), ("offset", "<u4")]
)
_SPAN_DTYPE = np.dtype([("offset", "<u4"), ("start", "<u2"), ("end", "<u4")])
# A fragment duplicated within a document inherits the removed span of the fragment at ``source``.
_DUPLICATE_DTYPE = np.dtype([("offset", "<u4"), ("source", "<u4")])
_ALONE, _REPEATED, _FREQUENT = range(3)
# Batch sizes that keep each step's arrays within the CPU cache.
_HASHED_AT_ONCE = 1 << 15
_SORTED_AT_ONCE = 1 << 16


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 50,
    keep: Sequence[str] = (),
    whole_characters: bool = True,
    block_bytes: int = 4 << 20,
    frequent: int = 4096,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs in a document with a smaller id.

    Substrings are compared byte by byte against the original input and never cross document boundaries. The
    first document keeps its copy, and repeats within a single document are retained. With ``whole_characters``,
    partially covered characters are retained so the text remains valid UTF-8. ``frequent`` is the skew
    threshold and does not affect results: a minimizer is split across partitions when its distinct fragment
    count, excluding the first in each block, exceeds it. Returns one row per input row:

    ``doc_id``, ``text``  the remaining bytes
    ``n_bytes``, ``n_removed``
    ``removed``           the maximal removed byte spans, zero-based with an exclusive ``end``

    Null text is treated as empty. Rows with the same id count as one document and are not deduplicated against
    each other; rows with a null id count as one document that sorts last. Columns in ``keep`` are passed through
    unless their names collide with output columns. Each text is processed in full by a single task, regardless
    of length. Empty input produces an empty result.
    """
    if not 2 <= min_length <= 1024:
        raise ValueError("min_length must be from 2 to 1024 bytes.")
    texts = corpus.select_texts(docs, keep)
    blocks = exchange.Blocks.of(texts, block_bytes)
    routing = blocks.routing()
    classify_keys = partial(_classify_key_frequency, frequent=frequent)
    frequency_classes = blocks.consult(
        lambda rows: _Fragments(rows, min_length).questions(),
        classify_keys,
        np.uint32,
        merge=_count_extra_fragments,
    )
    fragments = blocks.meet(
        frequency_classes,
        partial(_route_candidate_fragments, length=min_length, routing=routing),
        routing.schema(_FRAGMENT_SCHEMA),
    )
    build_table = corpus.make_table_builder(docs.sparkSession, _FACTOR_SCHEMA)

    def process_buckets(cells: DataFrame) -> DataFrame:
        return cells.groupBy("bucket").applyInArrow(
            lambda group: build_table(_compute_factors(group, min_length)),
            _FACTOR_SCHEMA,
        )

    factors = routing.deliver(
        fragments, process_buckets, partial(_RelayedFragments, length=min_length)
    ).drop("bucket")
    remove_spans = partial(_remove_spans, whole_characters=whole_characters)
    result = blocks.meet(
        factors, remove_spans, corpus.schema_with_passthrough(_RESULT_SCHEMA, texts)
    )
    return corpus.unpack_passthrough_columns(
        result.withColumn("text", col("text").cast("string"))
    )


def _substring_length(length: int) -> int:
    return (length + 1) // 2


def _max_fragment_suffixes(length: int) -> int:
    """Return the maximum number of suffixes that can share one occurrence of a minimizer."""
    return length - _substring_length(length) + 1


def _concat_texts(rows: pa.Table, padding: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's concatenated texts and their bounds. A separator byte stops spans from merging across texts."""
    texts = corpus.as_bytes(rows["text"])
    data = np.frombuffer(b" ".join([*texts, bytes(padding)]), np.uint8)
    return data, arrays.sizes_to_bounds([len(text) + 1 for text in texts])


def _minimizers(data: np.ndarray, count: int, length: int) -> np.ndarray:
    """Compute the minimizers of the first ``count`` suffixes. ``data`` must be padded beyond them."""
    substring_length = _substring_length(length)
    words = arrays.sliding_64bit_view(data)
    width = min(substring_length, 8)
    minimizers = np.empty(count, np.uint64)
    for start in range(0, count, _HASHED_AT_ONCE):
        stop = min(start + _HASHED_AT_ONCE, count)
        word_hashes = arrays.mix64(
            words[start : stop + length - width] << np.uint64(64 - 8 * width)
        )
        hashes = arrays.window_hashes(word_hashes, substring_length, width)
        for step in arrays.doubling_steps(1, _max_fragment_suffixes(length)):
            hashes = np.minimum(hashes[:-step], hashes[step:])
        minimizers[start:stop] = hashes
    return minimizers


class _Fragments:
    """A block's suffixes with at least ``length`` bytes left in their text, grouped into short runs by minimizer."""

    def __init__(self, rows: pa.Table, length: int) -> None:
        self.data, bounds = _concat_texts(rows, padding=2 * length + 16)
        minimizers = _minimizers(self.data, bounds[-1], length)
        max_suffixes = _max_fragment_suffixes(length)
        tail_starts = np.maximum(bounds[1:] - length, bounds[:-1])
        is_run_start = np.zeros(bounds[-1] + 1, bool)
        is_run_start[1:-1] = minimizers[1:] != minimizers[:-1]
        is_run_start[bounds] = is_run_start[tail_starts] = True
        run_bounds = np.flatnonzero(is_run_start)
        _, starts, suffix_counts = _split_ranges(
            run_bounds[:-1],
            np.diff(run_bounds),
            np.full(len(run_bounds) - 1, max_suffixes),
        )
        row_idx = arrays.find_part_indices(bounds, starts)
        is_valid = starts < tail_starts[row_idx]
        self.starts = starts[is_valid]
        self.suffixes = suffix_counts[is_valid]
        self.ranks = exchange.get_document_ranks(rows)[row_idx[is_valid]]
        self.keys = arrays.mix64(minimizers[self.starts])
        self._length, self._groups = length, arrays.HashGroups(self.keys)

    def questions(self) -> exchange.LookupRequests:
        """Build one lookup request per minimizer, with its number of distinct fragments beyond the first."""
        groups = self._groups
        repeated_idx = np.flatnonzero(groups.spread(groups.sizes > 1))
        hashes = _content_hashes(
            self.data,
            self.starts[repeated_idx],
            self.suffixes[repeated_idx] + self._length - 1,
        )
        is_first = np.zeros(len(self.keys), np.int64)
        is_first[repeated_idx[arrays.HashGroups(hashes).first]] = 1
        extra_counts = np.maximum(groups.reduce(np.add, is_first) - 1, 0)
        return exchange.LookupRequests(
            groups.keys, groups.keys.astype(np.uint32), extra_counts.astype(np.uint32)
        )

    def verdicts(self, global_classes: np.ndarray) -> np.ndarray:
        in_multiple_docs = (
            self.ranks[self._groups.first] != self.ranks[self._groups.last]
        )
        return self._groups.spread(np.maximum(global_classes, in_multiple_docs))


def _split_ranges(
    starts: np.ndarray, sizes: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each range into chunks no larger than its limit. Return each chunk's range index, start and size."""
    chunk_counts = -(-sizes // limits)
    range_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    offsets = (
        arrays.concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        * limits[range_idx]
    )
    return (
        range_idx,
        starts[range_idx] + offsets,
        np.minimum(sizes[range_idx] - offsets, limits[range_idx]),
    )


def _count_extra_fragments(
    groups: arrays.HashGroups, questions: pa.Table
) -> np.ndarray:
    extra_counts = groups.reduce(
        np.add, arrays.unpack_cells(questions["details"], np.uint32)[0].astype(np.int64)
    )
    return extra_counts.clip(max=np.iinfo(np.uint32).max).astype(np.uint32)


def _classify_key_frequency(questions: pa.Table, frequent: int) -> np.ndarray:
    groups = exchange.group_request_keys(questions, np.uint32)
    extra_counts = _count_extra_fragments(groups, questions)
    frequency_classes = np.select(
        [extra_counts > frequent, groups.sizes > 1], [_FREQUENT, _REPEATED], _ALONE
    )
    return groups.spread(frequency_classes.astype(np.uint8))


def _route_candidate_fragments(
    rows: pa.Table, replies: pa.Table, length: int, routing: exchange.Routing
) -> Columns:
    """Deduplicate a block's candidate fragments and partition them by bucket.

    Duplicates found within the block pass through the buckets as metadata only: ``settled`` holds those
    in a later document, and ``twins`` those in the same document as the first occurrence.
    """
    fragments = _Fragments(rows, length)
    frequency_classes = fragments.verdicts(exchange.unpack_responses(replies, np.uint8))
    limits = np.where(frequency_classes == _FREQUENT, 1, fragments.suffixes)
    parent_idx, starts, suffix_counts = _split_ranges(
        fragments.starts, fragments.suffixes * (frequency_classes != _ALONE), limits
    )
    ranks = fragments.ranks[parent_idx]
    sizes = suffix_counts + length - 1
    hashes = _content_hashes(fragments.data, starts, sizes)

    first_idx = _find_first_occurrences(fragments.data, starts, sizes, hashes)
    is_duplicate = first_idx != np.arange(len(first_idx))
    is_cross_doc = is_duplicate & (ranks > ranks[first_idx])
    is_same_doc = is_duplicate & (ranks == ranks[first_idx])
    span_starts, span_ends = arrays.merge_spans(
        starts[is_cross_doc], (starts + sizes)[is_cross_doc]
    )
    local_duplicates = {
        "settled": np.rec.fromarrays(
            [span_starts, np.zeros_like(span_starts), span_ends - span_starts],
            _SPAN_DTYPE,
        ),
        "twins": np.rec.fromarrays(
            [starts[is_same_doc], starts[first_idx[is_same_doc]]], _DUPLICATE_DTYPE
        ),
    }

    partition_keys = np.where(
        frequency_classes[parent_idx] == _FREQUENT, hashes, fragments.keys[parent_idx]
    )
    unique_idx = np.flatnonzero(~is_duplicate)[
        arrays.argsort_hashes(partition_keys[~is_duplicate])
    ]
    origins = np.rec.fromarrays(
        [
            ranks[unique_idx],
            suffix_counts[unique_idx],
            partition_keys[unique_idx],
            starts[unique_idx],
        ],
        _ORIGIN_DTYPE,
    )
    routing_cols, bounds = routing.address(
        partition_keys[unique_idx], rows["block"][0].as_py()
    )
    return {
        **routing_cols,
        **_pack_fragments(fragments.data, starts[unique_idx], origins, bounds, length),
        **{
            name: arrays.pack_cells(
                records, np.linspace(0, len(records), len(bounds), dtype=int)
            )
            for name, records in local_duplicates.items()
        },
    }


def _pack_fragments(
    data: np.ndarray,
    starts: np.ndarray,
    origins: np.ndarray,
    bounds: np.ndarray,
    length: int,
):
    """Pack the ``text`` and ``origins`` of the fragments at ``starts`` into compressed cells split at ``bounds``."""
    sizes = origins["suffixes"].astype(np.int64) + length - 1
    byte_offsets = np.arange(length + _max_fragment_suffixes(length) - 1)
    text = sliding_window_view(data, len(byte_offsets))[starts][
        byte_offsets < sizes[:, None]
    ]
    return {
        "text": arrays.compress_cells(
            arrays.pack_cells(text, arrays.sizes_to_bounds(sizes)[bounds])
        ),
        "origins": arrays.compress_cells(arrays.pack_cells(origins, bounds)),
    }


class _ReceivedFragments:
    """Fragments unpacked from cells, with their ``origins`` and their ``bounds`` in one padded ``text`` buffer."""

    def __init__(self, cells: pa.Table, length: int) -> None:
        self._cells = cells
        self.origins, self._cell_bounds = arrays.unpack_cells(
            cells["origins"], _ORIGIN_DTYPE, are_compressed=True
        )
        text, _ = arrays.unpack_cells(cells["text"], np.uint8, are_compressed=True)
        self.text = np.append(text, np.zeros(2 * length + 16, np.uint8))
        self.suffixes = self.origins["suffixes"].astype(np.int64)
        self.bounds = arrays.sizes_to_bounds(self.suffixes + length - 1)

    def reply(
        self, fragment_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Columns:
        """Build each cell's response from the given fragment spans and the duplicates its block found locally."""
        order = np.argsort(fragment_idx)
        spans = np.rec.fromarrays(
            [self.origins["offset"][fragment_idx], starts, ends], _SPAN_DTYPE
        )[order]
        spans_by_cell = arrays.pack_cells(
            spans, np.searchsorted(fragment_idx[order], self._cell_bounds)
        )
        all_spans = corpus.as_bytes(spans_by_cell) + corpus.as_bytes(
            self._cells["settled"]
        )
        return corpus.to_column_dict(self._cells) | {"spans": all_spans}


class _RelayedFragments(exchange.Relay):
    """Deduplicates fragments and forwards only the earliest occurrence of each.

    Duplicates in later documents are removed in full; those in the same document inherit the earliest one's result.
    """

    def __init__(self, cells: pa.Table, span: int, length: int) -> None:
        super().__init__(cells, span)
        self._length, self._held = length, _ReceivedFragments(self.cells, length)
        rank_order = np.argsort(self._held.origins["rank"], kind="stable")
        strings = (
            self._held.text,
            self._held.bounds[rank_order],
            np.diff(self._held.bounds)[rank_order],
        )
        self._earliest = np.empty_like(rank_order)
        self._earliest[rank_order] = rank_order[
            _find_first_occurrences(*strings, _content_hashes(*strings))
        ]

    def forward(self) -> Columns:
        unique_idx = arrays.distinct(self._earliest)
        unique_idx = unique_idx[np.argsort(self.buckets[unique_idx], kind="stable")]
        origins = self._held.origins[unique_idx]
        origins["offset"] = unique_idx
        routing_cols, bounds = self.address(unique_idx)
        payload = _pack_fragments(
            self._held.text,
            self._held.bounds[unique_idx],
            origins,
            bounds,
            self._length,
        )
        return (
            routing_cols
            | payload
            | dict.fromkeys(("settled", "twins"), [b""] * (len(bounds) - 1))
        )

    def reply(self, replies: pa.Table) -> Columns:
        matches, _ = arrays.unpack_cells(replies["spans"], _SPAN_DTYPE)
        spans = np.zeros(len(self._earliest), _SPAN_DTYPE)
        ranks = self._held.origins["rank"]
        spans[matches["offset"]] = matches
        is_cross_doc = ranks > ranks[self._earliest]
        starts = np.where(is_cross_doc, 0, spans["start"][self._earliest])
        ends = np.where(
            is_cross_doc, np.diff(self._held.bounds), spans["end"][self._earliest]
        )
        matched_idx = np.flatnonzero(ends)
        return self._held.reply(matched_idx, starts[matched_idx], ends[matched_idx])


def _find_first_occurrences(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Map each string to the index of the first one with the same hash, or to its own index on a hash collision."""
    groups = arrays.HashGroups(hashes)
    first_idx = groups.spread(groups.first)
    candidates = np.flatnonzero(first_idx != np.arange(len(first_idx)))
    collisions = candidates[
        ~_bytes_equal(
            data, starts[candidates], starts[first_idx[candidates]], sizes[candidates]
        )
    ]
    first_idx[collisions] = collisions
    return first_idx


def _content_hashes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    hashes = sizes.view(np.uint64) * arrays.GOLDEN_GAMMA
    for word in _iter_64bit_words(data, starts, sizes):
        hashes = np.where(word, arrays.mix64(hashes ^ word), hashes)
    return hashes


def _bytes_equal(
    data: np.ndarray, starts: np.ndarray, other_starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    is_equal = np.ones(len(starts), bool)
    for word, other_word in zip(
        _iter_64bit_words(data, starts, sizes),
        _iter_64bit_words(data, other_starts, sizes),
    ):
        is_equal &= word == other_word
    return is_equal


def _iter_64bit_words(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
    """Yield the given substrings of ``data`` eight bytes at a time, zero-padded past the end of each."""
    words = arrays.sliding_64bit_view(data)
    for offset in range(0, sizes.max(initial=0), 8):
        yield words[offset:][starts] & arrays.LOW_BYTE_MASKS[
            np.clip(sizes - offset, 0, 8)
        ]


def _compute_factors(cells: pa.Table, length: int) -> Columns:
    """Find the spans of a bucket's fragments that occur in an earlier document, grouped by source block."""
    fragments = _ReceivedFragments(cells, length)
    matches = []
    partition_ids = fragments.origins["part"]
    ranks = fragments.origins["rank"]
    for batch in arrays.batch_by_size(
        np.bincount(partition_ids, fragments.suffixes), _SORTED_AT_ONCE
    ):
        selected_idx = np.flatnonzero(
            (partition_ids >= batch.start) & (partition_ids < batch.stop)
        )
        fragment_idx, *span = _find_earlier_matches(
            fragments.text,
            fragments.bounds[selected_idx],
            fragments.suffixes[selected_idx],
            ranks[selected_idx],
            length,
        )
        matches.append((selected_idx[fragment_idx], *span))
    return fragments.reply(*map(np.concatenate, zip(*matches)))


def _find_earlier_matches(
    text: np.ndarray,
    starts: np.ndarray,
    suffix_counts: np.ndarray,
    ranks: np.ndarray,
    length: int,
):
    """Return the fragment index, start and end of each maximal span covered by long previous factors."""
    width = 2 * length + 16
    padded = sliding_window_view(text, width)[starts] * (
        np.arange(width) < (suffix_counts + length - 1)[:, None]
    )
    positions = arrays.concat_ranges(np.arange(len(starts)) * width, suffix_counts)
    order, lcp = sort_suffixes(
        padded.ravel(),
        positions,
        np.repeat(suffix_counts + length - 1, suffix_counts) - positions % width,
    )
    factors = np.empty(len(positions), np.int64)
    factors[order] = longest_previous_factors(
        np.repeat(ranks, suffix_counts)[order], lcp, length
    )
    span_starts, span_ends = arrays.merge_spans(
        positions[factors > 0], (positions + factors)[factors > 0]
    )
    return span_starts // width, span_starts % width, span_ends % width


def _merge_covered_spans(factors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge the spans covered by a block's factors, in both shuffled fragments and their same-document duplicates."""
    (spans, _), (duplicates, _) = arrays.unpack_cells(
        factors["spans"], _SPAN_DTYPE
    ), arrays.unpack_cells(factors["twins"], _DUPLICATE_DTYPE)
    source_idx = (
        pc.index_in(duplicates["source"], pa.array(spans["offset"]))
        .fill_null(-1)
        .to_numpy()
    )
    offsets = np.append(spans["offset"], duplicates["offset"][source_idx >= 0]).astype(
        np.int64
    )
    spans = np.append(spans, spans[source_idx[source_idx >= 0]])
    return arrays.merge_spans(offsets + spans["start"], offsets + spans["end"])


def _remove_spans(rows: pa.Table, factors: pa.Table, whole_characters: bool) -> Columns:
    (data, bounds), (starts, ends) = _concat_texts(rows), _merge_covered_spans(factors)
    sizes = np.diff(bounds) - 1
    if whole_characters:
        for _ in range(3):
            starts = starts + (data[starts] >> 6 == 0b10)
            ends = ends - (data[ends] >> 6 == 0b10)
        starts, ends = starts[starts < ends], ends[starts < ends]
    row_idx = arrays.find_part_indices(bounds, starts)
    n_removed = np.bincount(row_idx, ends - starts, len(sizes)).astype(np.int64)
    segment_bounds = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(
        np.arange(len(segment_bounds) - 1) % 2 == 0, np.diff(segment_bounds)
    )
    keep_mask[bounds[1:] - 1] = False
    removed = pa.StructArray.from_arrays(
        [starts - bounds[row_idx], ends - bounds[row_idx]], ["start", "end"]
    )
    return corpus.to_column_dict(rows) | {
        "text": arrays.pack_cells(
            data[keep_mask], arrays.sizes_to_bounds(sizes - n_removed)
        ),
        "n_bytes": sizes,
        "n_removed": n_removed,
        "removed": pa.ListArray.from_arrays(np.searchsorted(starts, bounds), removed),
    }
