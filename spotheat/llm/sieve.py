"""A size-limited bitmap filter that lets tasks discard most keys without a key exchange lookup.

The filter has no false negatives and a false positive rate of at most about 1/8. It affects only
performance, never results, so it is skipped for tables that exceed the size limit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr, shiftright

from spotheat.llm import arrays
from spotheat.operators.scaling import BROADCAST_BYTES

SIEVE_BYTES_SETTING = "spark.spotheat.sieveBytes"


@dataclass(frozen=True)
class BitmapFilter:
    """An approximate membership filter backed by a bitmap indexed by each key's low-order bits."""

    bitmap: Broadcast[np.ndarray]

    @classmethod
    def of(cls, rows: DataFrame, hash_column: str) -> BitmapFilter | None:
        """Build a filter from a column of 64-bit hashes. Return None if one byte per hash exceeds ``SIEVE_BYTES_SETTING``."""
        spark = rows.sparkSession
        min_bytes = max(1 << rows.count().bit_length(), 8)
        max_bytes = int(spark.conf.get(SIEVE_BYTES_SETTING, str(BROADCAST_BYTES)))
        if not (
            size := next(
                (
                    size
                    for size in (4 * min_bytes, 2 * min_bytes, min_bytes)
                    if size <= max_bytes
                ),
                0,
            )
        ):
            return None
        bit_indices = rows.select(
            col(hash_column).bitwiseAND(8 * size - 1).alias("bit")
        )
        nonzero_words = (
            bit_indices.groupBy(shiftright("bit", 6))
            .agg(bit_or(expr("shiftleft(1L, bit % 64)")))
            .toArrow()
        )
        words = np.zeros(size // 8, "<i8")
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(spark.sparkContext.broadcast(words.view(np.uint8)))

    def passes(self, keys: np.ndarray) -> np.ndarray:
        bitmap = self.bitmap.value
        mask = np.empty(len(keys), np.uint8)
        for chunk in arrays.iter_cache_chunks(len(keys)):
            bit_indices = keys[chunk].view(np.int64) & (8 * len(bitmap) - 1)
            mask[chunk] = (
                bitmap.take(bit_indices >> 3) >> (bit_indices.astype(np.uint8) & 7) & 1
            )
        return mask.view(bool)
