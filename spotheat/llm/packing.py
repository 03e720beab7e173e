"""Pack documents, in order, into training sequences, choosing split points by dynamic programming.

Splitting after a document is free, splitting after a sentence has a small penalty, and splitting mid-sentence
has a large one. Each padding token costs 1. With ``best[j]`` the minimum cost of ending at split ``j``,

    best[j] = penalty[j] + length - position[j] + min(best[i] + position[i])

over the splits ``i`` at most ``length`` tokens back. This is a sliding window minimum, so a monotonic queue
computes each one in amortized constant time.
"""

from __future__ import annotations

import math
import os
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    rpad,
    spark_partition_id,
    struct,
    xxhash64,
)

from spotheat.llm import arrays, corpus
from spotheat.llm.corpus import Columns
from spotheat.llm.tokenizing import Encoder
from spotheat.operators.scaling import checkpoint

_PIECE_SCHEMA = "sequence_id long, offset long, doc_id long, start long, length long, doc_tokens long, ids binary"
_RANGED_TEXT_SCHEMA = "range int, doc_id long, checksum long, text binary"
_SORT_COLUMNS = ["doc_id", "checksum"]


@dataclass(frozen=True)
class PackingConfig:
    """Penalties are measured in padding tokens. Within a sentence, every ``forced_step``-th token is a candidate split."""

    length: int = 2048
    end_id: int = 1
    sentence_penalty: int = 16
    forced_penalty: int = 64
    forced_step: int = 32


def get_tokenizer_path(name: str) -> str:
    """Return the path of ``name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    rules: PackingConfig = PackingConfig(),
    range_bytes: int = 80 << 20,
) -> DataFrame:
    """Tokenize documents, append ``rules.end_id`` to each, and pack them into sequences. Returns one row per piece:

    ``sequence_id``, ``offset``         the piece's location; sequence ids increase with ``doc_id`` but have gaps
    ``doc_id``, ``start``, ``length``   the piece's span within its document's ``doc_tokens`` tokens
    ``ids``                             its token ids as little-endian unsigned 32-bit integers

    Documents are ordered by id and partitioned by cumulative size into ranges of about ``range_bytes``.
    Each task streams through its range and finds the optimal splits for a few megabytes at a time, always
    carrying over the last sequence, so only the final sequence of a range can be left underfilled. The result
    is deterministic: the same rows give the same pieces regardless of input partitioning. Ties in cost are
    broken in favor of the path whose last sequence starts latest. Texts are never truncated.

    A null or empty text yields only the end id. Every row is packed, including those with a null id (sorted
    first) or a duplicate id (in a deterministic order). Other columns are ignored, and empty input gives an
    empty result. ``tokenizer_path`` only needs to be readable on the driver.
    """
    if rules.length < 1 or rules.forced_step < 1:
        raise ValueError("The length and the step of forced cuts must be positive.")
    spark = docs.sparkSession
    build_table = corpus.make_table_builder(docs.sparkSession, _PIECE_SCHEMA)
    tokenizer_bc = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    # Break ties between duplicate ids by checksum; the text itself is too large for a sort key.
    texts = corpus.select_texts(docs).withColumn("checksum", xxhash64("text"))
    boundaries_bc = spark.sparkContext.broadcast(
        _compute_range_boundaries(texts, range_bytes)
    )

    def assign_ranges(batch: pa.RecordBatch) -> Columns:
        keys = map(
            _sort_key, batch["doc_id"].to_pylist(), batch["checksum"].to_pylist()
        )
        return corpus.to_column_dict(batch) | {
            "range": [bisect_left(boundaries_bc.value, key) for key in keys]
        }

    def pack_partition(batches):
        for range_id, range_batches in groupby(
            batches, lambda batch: batch["range"][0].as_py()
        ):
            for pieces in _TokenBuffer(
                Encoder(tokenizer_bc.value), rules, range_id << 32
            ).pack(range_batches):
                yield from build_table(pieces).to_batches()

    partitioned = corpus.map_texts(
        texts, assign_ranges, _RANGED_TEXT_SCHEMA
    ).repartitionById(max(len(boundaries_bc.value), 1), "range")
    return partitioned.sortWithinPartitions(*_SORT_COLUMNS).mapInArrow(
        pack_partition, _PIECE_SCHEMA
    )


def _sort_key(doc_id: int | None, checksum: int) -> tuple[bool, int, int]:
    return doc_id is not None, doc_id or 0, checksum


def _compute_range_boundaries(
    texts: DataFrame, range_bytes: int
) -> list[tuple[bool, int, int]]:
    """Return each range's last sort key. Sorts only keys and sizes; the sort's partitioning does not affect the result."""
    size = F.sum(octet_length("text").cast("long") + corpus.ROW_BYTES).alias("size")
    sorted_sizes = checkpoint(
        texts.groupBy(_SORT_COLUMNS)
        .agg(size)
        .orderBy(_SORT_COLUMNS)
        .withColumn("slice", spark_partition_id())
    )
    total_bytes = sorted_sizes.agg(F.sum("size")).first()[0] or 1
    target_bytes = math.ceil(total_bytes / math.ceil(total_bytes / range_bytes))

    partition_sizes = sorted_sizes.groupBy("slice").agg(F.sum("size").alias("size"))
    offsets = partition_sizes.select(
        "slice",
        (F.sum("size").over(Window.orderBy("slice")) - col("size")).alias("offset"),
    )
    running_total = col("offset") + F.sum("size").over(
        Window.partitionBy("slice").orderBy(*_SORT_COLUMNS)
    )
    cumulative_sizes = sorted_sizes.join(offsets, "slice").withColumn(
        "running", running_total
    )
    boundary_rows = cumulative_sizes.filter(
        (col("running") % target_bytes < col("size")) | (col("running") == total_bytes)
    )
    return sorted(
        _sort_key(*row) for row in boundary_rows.select(_SORT_COLUMNS).collect()
    )


def assemble_sequences(
    pieces: DataFrame, length: int = PackingConfig.length, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``doc_ids``, ``n_tokens`` and ``ids``, padded to ``length``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(concatenated_ids, 4 * length, lit(pad_id.to_bytes(4, "little")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        "n_tokens",
        padded_ids.alias("ids"),
    )


def find_optimal_splits(
    positions: list[int], penalties: list[int], length: int, is_final: bool = True
) -> list[int]:
    """Return the minimum-cost path from the first position to the last, in steps of at most ``length``.

    If ``is_final`` is false, more tokens will fill the last sequence, so its padding is excluded from the cost.
    """
    predecessors = [0] * len(positions)
    queue = deque([(positions[0], positions[0], 0)])
    for split in range(1, len(positions)):
        position = positions[split]
        while queue[0][1] < position - length:
            queue.popleft()
        if not is_final and split == len(positions) - 1:
            predecessors[split] = min(queue, key=lambda entry: entry[0] - entry[1])[2]
            break
        min_score, _, predecessors[split] = queue[0]
        score = min_score + length + penalties[split]
        while queue and queue[-1][0] >= score:
            queue.pop()
        queue.append((score, position, split))
    splits = [len(positions) - 1]
    while splits[-1]:
        splits.append(predecessors[splits[-1]])
    return [positions[split] for split in reversed(splits)]


class _TokenBuffer:
    """Buffers the tokens that a task has read but not yet emitted in a completed sequence."""

    def __init__(
        self, encoder: Encoder, rules: PackingConfig, first_sequence_id: int
    ) -> None:
        self._encoder = encoder
        self._rules = rules
        self._next_sequence = first_sequence_id
        self._ids = np.empty(0, np.uint32)
        self._doc_ids = pa.array([], pa.int64())
        # The first bound is negative when the first document started in a sequence that was already emitted.
        self._bounds = np.zeros(1, np.int64)

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield packed pieces, computing splits after every ``BATCH_BYTES`` of input regardless of batch boundaries."""
        bytes_read, current_chunk = 0, 0
        for batch in batches:
            bounds = bytes_read + arrays.sizes_to_bounds(
                pc.binary_length(batch["text"]).to_numpy() + corpus.ROW_BYTES
            )
            chunk_ids = bounds[:-1] // corpus.BATCH_BYTES
            bytes_read = bounds[-1]
            for start, end in pairwise([*arrays.run_starts(chunk_ids), len(batch)]):
                if (
                    chunk_ids[start] > current_chunk
                    and len(self._ids) > self._rules.length
                ):
                    yield self._close(self._cuts(is_final=False)[:-1])
                current_chunk = chunk_ids[start]
                self._add(batch[start:end])
                pa.default_memory_pool().release_unused()
        if len(self._ids):
            yield self._close(self._cuts(is_final=True))

    def _add(self, batch: pa.RecordBatch) -> None:
        token_ids, bounds = self._encoder.encode(corpus.as_bytes(batch["text"]))
        self._bounds = np.append(
            self._bounds, len(self._ids) + np.cumsum(np.diff(bounds) + 1)
        )
        self._ids = np.append(
            self._ids, np.insert(token_ids, bounds[1:], self._rules.end_id)
        )
        self._doc_ids = pa.concat_arrays([self._doc_ids, batch["doc_id"]])

    def _cuts(self, is_final: bool) -> np.ndarray:
        rules = self._rules
        step = min(self._rules.forced_step, self._rules.length)
        penalties = np.full(len(self._ids) + 1, -1, np.int32)
        penalties[1:][self._encoder.ends_sentence.take(self._ids, mode="clip")] = (
            rules.sentence_penalty
        )
        penalties[np.maximum(self._bounds, 0)] = 0
        natural_splits = np.flatnonzero(penalties >= 0)
        forced_counts = (np.diff(natural_splits) - 1) // step
        forced_splits = (
            np.repeat(natural_splits[:-1], forced_counts)
            + arrays.concat_ranges(np.ones_like(forced_counts), forced_counts) * step
        )
        penalties[forced_splits] = rules.forced_penalty
        positions = np.flatnonzero(penalties >= 0)
        return np.array(
            find_optimal_splits(
                positions.tolist(),
                penalties[positions].tolist(),
                rules.length,
                is_final,
            )
        )

    def _close(self, splits: np.ndarray) -> Columns:
        """Return the pieces of the sequences between ``splits`` and remove their tokens from the buffer."""
        doc_bounds, end = self._bounds, splits[-1]
        piece_bounds = arrays.distinct(
            np.append(splits, doc_bounds[(doc_bounds > 0) & (doc_bounds < end)])
        )
        doc_idx = arrays.find_part_indices(doc_bounds, piece_bounds[:-1])
        sequence_idx = arrays.find_part_indices(splits, piece_bounds[:-1])
        pieces = {
            "sequence_id": self._next_sequence + sequence_idx,
            "offset": piece_bounds[:-1] - splits[sequence_idx],
            "doc_id": self._doc_ids.take(doc_idx),
            "start": piece_bounds[:-1] - doc_bounds[doc_idx],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_idx],
            "ids": arrays.pack_cells(self._ids.astype("<u4", copy=False), piece_bounds),
        }
        first_pending = arrays.find_part_indices(doc_bounds, end)
        self._ids, self._bounds, self._doc_ids = (
            self._ids[end:],
            doc_bounds[first_pending:] - end,
            self._doc_ids[first_pending:],
        )
        self._next_sequence += len(splits) - 1
        return pieces
