"""Shuffle rows to co-locate them by output partition."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

# Below this estimated size, Python worker startup costs more than compression saves.
COMPRESSED_FROM_BYTES = 2 << 20
COMPRESSED_AT_ONCE = 32 << 20
SORT_BUFFER_BYTES = 64 << 20


def rebalance(
    df: DataFrame, partition_cols: Sequence[Column], repetitive: bool
) -> DataFrame:
    """Rebalance ``df`` by ``partition_cols``, shuffling large ``repetitive`` inputs as compressed per-key batches.

    Every hourly row repeats its run, name, coordinates and URL, which makes a row-level shuffle several times
    larger than the source files. Each task decompresses its largest output partitions first, so a write that
    exceeds the limit on concurrent file writers only has to sort the smallest ones.
    """
    if not repetitive or _estimate_size_bytes(df) < COMPRESSED_FROM_BYTES:
        key_cols = {
            f"_place{index}": column for index, column in enumerate(partition_cols)
        }
        return df.withColumns(key_cols).hint("rebalance", *key_cols).drop(*key_cols)

    # Nested functions are pickled by value, so executors do not need the package installed.
    def compress_by_key(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by("_place")
        for key, start, length in zip(
            *np.unique(
                table["_place"].to_numpy(), return_index=True, return_counts=True
            )
        ):
            group = table.slice(start, length).drop_columns("_place")
            sink = pa.BufferOutputStream()
            pq.write_table(group, sink, compression="zstd", write_statistics=False)
            yield pa.record_batch(
                {"place": [key], "batch": [sink.getvalue().to_pybytes()]}
            )

    def chunk_by_size(
        batches: Iterator[pa.RecordBatch], target_bytes: int
    ) -> Iterator[list[pa.RecordBatch]]:
        chunk, chunk_bytes = [], 0
        for batch in batches:
            chunk.append(batch)
            chunk_bytes += batch.nbytes
            if chunk_bytes >= target_bytes:
                yield chunk
                chunk, chunk_bytes = [], 0
        if chunk:
            yield chunk

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_size(batches, COMPRESSED_AT_ONCE):
            yield from compress_by_key(chunk)

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_size(batches, SORT_BUFFER_BYTES):
            buffers_by_key = defaultdict(list)
            for batch in chunk:
                for key, compressed in zip(batch["place"].to_pylist(), batch["batch"]):
                    buffers_by_key[key].append(compressed.as_buffer())
            for buffers in sorted(
                buffers_by_key.values(), key=lambda buffers: -sum(map(len, buffers))
            ):
                for compressed in buffers:
                    yield from pq.ParquetFile(pa.BufferReader(compressed)).iter_batches(
                        10_000, use_threads=False
                    )

    batch_df = df.withColumn("_place", xxhash64(*partition_cols)).mapInArrow(
        compress, "place long, batch binary"
    )
    return (
        batch_df.hint("rebalance", "place")
        .sortWithinPartitions("place")
        .mapInArrow(decompress, df.schema.toNullable())
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
