"""Remove word sequences that already occur in an earlier document, using iterative window doubling.

A window can be a duplicate only if both of its halves are. Each iteration therefore hashes the windows of
one length, keeps the passages in which every window also occurs in another document, and passes only
those to the next iteration, which doubles the length. Iteration stops when no candidate passages remain.

Only the first iteration scans the full corpus. It acts as a prefilter and shuffles 4 bytes per window.
Later iterations compare 64-bit hashes within a bucket selected by a different hash, so the collision
probability per window is about 1e-13 regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, flatten, lit, when, xxhash64

from spotheat.llm import arrays, corpus, exchange
from spotheat.llm.corpus import Columns, Scratch
from spotheat.llm.words import PRESERVE_CASE, Words
from spotheat.operators.scaling import broadcast_if_small

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_PASSAGE_SCHEMA = (
    f"doc_id long, digest long, first_word long, text binary, later {_SPANS_TYPE}"
)
_RESULT_SCHEMA = f"doc_id long, text binary, n_words long, n_removed long, removed {_SPANS_TYPE}, longest_repeat long"
_ALONE, _REPEATED, _SEEN_EARLIER = range(3)


def remove_repeated_words(
    docs: DataFrame,
    window: int = 50,
    keep: Sequence[str] = (),
    block_bytes: int = 6 << 20,
) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on the
    original input, and repeats within a single document are kept. Returns one row per input row:

    ``doc_id``, ``text``  the remaining words joined by single spaces
    ``n_words``, ``n_removed``
    ``removed``           the maximal removed word spans, zero-based with an exclusive ``end``
    ``longest_repeat``    the largest length (``window``, ``2 * window``, ``4 * window``, ...) at which the
                          text shares a window with any other document, earlier or later; 0 if there is none

    Null text is treated as empty. Rows with the same id count as one document and are not deduplicated
    against each other; rows with a null id count as one document that sorts last. Columns in ``keep`` are
    passed through unless they conflict with an output column. Each text is processed in a single task,
    regardless of length. Empty input produces an empty result.
    """
    if window < 2:
        raise ValueError("A window has at least two words.")
    texts = corpus.select_texts(docs, keep).withColumn("digest", xxhash64("text"))
    with Scratch.open(docs.sparkSession, "repeated-words") as scratch:
        full_texts = texts.select(
            "doc_id", "digest", lit(0).cast("long").alias("first_word"), "text"
        )
        passages = scratch.table(
            _find_repeats_at_length(
                full_texts, (window + 1) // 2, window, block_bytes, is_sieve=True
            )
        )
        matches_by_length, length = [
            passages.limit(0).withColumn("length", lit(0))
        ], window
        while not (
            candidates := passages.filter(col("text").isNotNull()).drop("later")
        ).isEmpty():
            passages = scratch.table(
                _find_repeats_at_length(candidates, length, 2 * length, block_bytes)
            )
            matches_by_length.append(passages.withColumn("length", lit(length)))
            length *= 2
        repeats_by_doc = broadcast_if_small(
            reduce(DataFrame.union, matches_by_length)
            .groupBy(
                col("doc_id").alias("marked_id"), col("digest").alias("marked_digest")
            )
            .agg(
                flatten(collect_set(when(col("length") == window, col("later")))).alias(
                    "later"
                ),
                F.max("length").alias("longest_repeat"),
            )
        )
    join_condition = col("doc_id").eqNullSafe(col("marked_id")) & (
        col("digest") == col("marked_digest")
    )
    result = corpus.map_texts(
        texts.join(repeats_by_doc, join_condition, "left"),
        _remove_spans,
        corpus.schema_with_passthrough(_RESULT_SCHEMA, texts),
    )
    return corpus.unpack_passthrough_columns(
        result.withColumn("text", col("text").cast("string"))
    )


def _find_repeats_at_length(
    passages: DataFrame,
    length: int,
    next_length: int,
    block_bytes: int,
    is_sieve: bool = False,
) -> DataFrame:
    """Find passages whose ``length``-word windows are all repeated. Text is null for those shorter than ``next_length``."""
    blocks = exchange.Blocks.of(passages, block_bytes)
    if is_sieve:
        replies = blocks.consult(
            lambda rows: _Windows(rows, length).rough_questions(),
            _flag_repeated_keys,
            np.uint32,
        )
    else:
        replies = blocks.consult(
            lambda rows: _Windows(rows, length).exact_questions(),
            _flag_first_occurrences,
            np.uint64,
            merge=_earliest,
        )
    return blocks.meet(
        replies,
        partial(_extract_repeated_passages, length=length, next_length=next_length),
        _PASSAGE_SCHEMA,
    )


class _Windows:
    """The fixed-length word windows of a block, grouped by hash."""

    def __init__(self, rows: pa.Table, length: int) -> None:
        self.length = length
        self.words = Words(corpus.as_bytes(rows["text"]), PRESERVE_CASE)
        window_counts = np.maximum(self.words.counts - length + 1, 0)
        self.starts = arrays.concat_ranges(self.words.bounds[:-1], window_counts)
        self.ranks = np.repeat(exchange.get_document_ranks(rows), window_counts)
        self._hashes = self.words.hashes()
        self.groups = arrays.HashGroups(
            arrays.window_hashes(self._hashes, length)[self.starts]
        )

    def rough_questions(self) -> exchange.LookupRequests:
        return exchange.LookupRequests(
            self.groups.keys, self.groups.keys.astype(np.uint32)
        )

    def exact_questions(self) -> exchange.LookupRequests:
        first_indices = self.groups.first
        secondary_hashes = arrays.window_hashes(
            arrays.mix64(self._hashes), self.length
        )[self.starts[first_indices]]
        return exchange.LookupRequests(
            self.groups.keys, secondary_hashes, self.ranks[first_indices]
        )

    def verdicts(self, remote_statuses: np.ndarray) -> np.ndarray:
        """Return each window's duplicate status, combining lookup results from other blocks with local matches."""
        min_ranks = self.ranks[self.groups.first]
        statuses = self.groups.spread(
            np.maximum(remote_statuses, min_ranks != self.ranks[self.groups.last])
        )
        statuses[self.ranks > self.groups.spread(min_ranks)] = _SEEN_EARLIER
        return statuses

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end word offsets of each run of consecutive windows selected by ``mask``."""
        starts, ends = arrays.merge_spans(self.starts[mask], self.starts[mask] + 1)
        return starts, ends + self.length - 1


def _flag_repeated_keys(questions: pa.Table) -> np.ndarray:
    groups = exchange.group_request_keys(questions, np.uint32)
    return groups.spread(np.where(groups.sizes > 1, _REPEATED, _ALONE).astype(np.uint8))


def _earliest(groups: arrays.HashGroups, questions: pa.Table) -> np.ndarray:
    return groups.reduce(
        np.minimum, arrays.unpack_cells(questions["details"], np.int64)[0]
    )


def _flag_first_occurrences(questions: pa.Table) -> np.ndarray:
    groups = exchange.group_request_keys(questions, np.uint64)
    ranks, _ = arrays.unpack_cells(questions["details"], np.int64)
    statuses = groups.spread(
        np.where(groups.sizes > 1, _REPEATED, _ALONE).astype(np.uint8)
    )
    statuses[ranks > groups.spread(_earliest(groups, questions))] = _SEEN_EARLIER
    return statuses


def _extract_repeated_passages(
    rows: pa.Table, replies: pa.Table, length: int, next_length: int
) -> Columns:
    windows = _Windows(rows, length)
    words = windows.words
    statuses = windows.verdicts(exchange.unpack_responses(replies, np.uint8))
    starts, ends = windows.runs(statuses != _ALONE)
    row_indices = arrays.find_part_indices(words.bounds, starts)
    doc_offsets = rows["first_word"].to_numpy()[row_indices] - words.bounds[row_indices]
    duplicate_bounds = windows.runs(statuses == _SEEN_EARLIER)
    span_offsets = doc_offsets[arrays.find_part_indices(starts, duplicate_bounds[0])]
    spans = pa.StructArray.from_arrays(
        [bound + span_offsets for bound in duplicate_bounds], ["start", "end"]
    )
    return {
        "doc_id": rows["doc_id"].take(row_indices),
        "digest": rows["digest"].take(row_indices),
        "first_word": starts + doc_offsets,
        "text": [
            words.passage(start, end) if end - start >= next_length else None
            for start, end in zip(starts, ends)
        ],
        "later": pa.ListArray.from_arrays(
            np.append(np.searchsorted(duplicate_bounds[0], starts), len(spans)), spans
        ),
    }


def _remove_spans(rows: pa.RecordBatch) -> Columns:
    cleaned_texts = []
    word_counts = []
    removed_spans = []
    for text, duplicate_spans in zip(
        corpus.as_bytes(rows["text"]), rows["later"].to_pylist()
    ):
        words, spans = text.split(), []
        word_counts.append(len(words))
        if duplicate_spans:
            starts, ends = (
                np.array([span[field] for span in duplicate_spans])
                for field in ("start", "end")
            )
            spans = list(zip(*arrays.merge_spans(starts, ends)))
        bounds = [0, *chain.from_iterable(spans), len(words)]
        cleaned_texts.append(
            b" ".join(
                chain.from_iterable(
                    words[start:end] for start, end in batched(bounds, 2)
                )
            )
        )
        removed_spans.append(spans)
    return corpus.to_column_dict(rows) | {
        "text": cleaned_texts,
        "n_words": word_counts,
        "n_removed": [
            sum(end - start for start, end in spans) for spans in removed_spans
        ],
        "removed": removed_spans,
        "longest_repeat": rows["longest_repeat"].fill_null(0),
    }
