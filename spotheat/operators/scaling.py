"""Utilities for avoiding single-task bottlenecks and recomputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    concat_ws,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from spotheat.session import FILE_COMPRESSION, new_scratch_path, get_shared_folder

BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 << 20


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    # A generator produces new attributes with no inferred constraints. Spark can otherwise fail to join a
    # checkpoint to its source table, or to use a checkpointed union in another union.
    return df.select(inline(array(struct("*")))).checkpoint()


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Like ``checkpoint``, but writes Parquet, which suits large results that benefit from column pruning."""
    path = path or new_scratch_path(df.sparkSession, "intermediate")
    df.write.parquet(path, compression=FILE_COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fits_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES
) -> bool:
    """Check a materialized DataFrame against both limits, estimating 8 bytes per value plus variable-length data."""
    var_length_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    strings = [
        col(field.name).cast("string")
        for field in df.schema
        if isinstance(field.dataType, var_length_types)
    ]
    row_count, var_length_bytes = df.agg(
        count("*"), F.sum(octet_length(concat_ws("", *strings)))
    ).first()
    return (
        row_count <= max_rows
        and (var_length_bytes or 0) + 8 * len(df.columns) * row_count <= max_bytes
    )


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint a join input and hint a broadcast join if it fits both limits, otherwise a sort-merge join.

    Spark estimates an aggregate's size from its input, so without a hint it would shuffle all of staging
    before discovering that the other side is small. Large inputs also benefit: adaptive query execution
    only splits skewed keys when both sides come directly from a shuffle, not from an aggregate.
    """
    lookup = checkpoint(lookup)
    return (
        broadcast(lookup)
        if fits_broadcast(lookup, max_rows, max_bytes)
        else lookup.hint("merge")
    )


class KeyBloomFilter:
    """A Bloom filter for join key sets too large to broadcast, stored as a table of up to ``num_words`` 64-bit words.

    There are no false negatives, so only rows that pass the filter need the exact join. The false positive
    rate is about 5% at ten keys per word and rises as the filter fills up.
    """

    def __init__(self, keys: DataFrame, num_words: int = BROADCAST_ROWS) -> None:
        key_hash = xxhash64(
            *(col(field.name).cast(field.dataType) for field in keys.schema)
        )
        # Shifting a long uses only the lowest six bits of the shift distance.
        mask1, mask2, mask3 = (
            call_function(
                "shiftleft",
                lit(1).cast("long"),
                shiftrightunsigned(key_hash, bit_offset).cast("int"),
            )
            for bit_offset in (46, 52, 58)
        )
        self._word = pmod(key_hash, num_words)
        self._bits = mask1.bitwiseOR(mask2).bitwiseOR(mask3)
        self._words = checkpoint(
            keys.groupBy(self._word.alias("_word")).agg(
                bit_or(self._bits).alias("_bits")
            )
        )

    def split(
        self, df: DataFrame, *other_filters: KeyBloomFilter
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df``, without a shuffle, into rows that pass this filter and all ``other_filters``, and the rest."""
        flagged = df.withColumn("_passes", lit(True))
        might_match = col("_passes")
        for bloom_filter in (self, *other_filters):
            all_bits_set = (
                col("_bits")
                .bitwiseAND(bloom_filter._bits)
                .eqNullSafe(bloom_filter._bits)
            )
            joined = flagged.join(
                broadcast(bloom_filter._words),
                bloom_filter._word == col("_word"),
                "left",
            )
            flagged = joined.select(
                *df.columns, (might_match & all_bits_set).alias("_passes")
            )
        return flagged.filter(might_match).select(df.columns), flagged.filter(
            ~might_match
        ).select(df.columns)


def split_by_duplicate_keys(
    df: DataFrame, key_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible duplicates on ``key_columns`` and rows known to be unique. Only keys are shuffled.

    When duplicates are rare, deduplication then shuffles and sorts only a few rows, however wide they are.
    """
    return KeyBloomFilter(
        df.groupBy(*key_columns).count().filter("count > 1").select(*key_columns)
    ).split(df)


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` ordered by ``order_by``, either globally or within each group.

    A ``row_number`` window would sort a whole group in one task. Instead, a range sort spreads each group
    across partitions. Each partition numbers its own rows, and offsets come from a window over the partition
    row counts only. The checkpoint ensures that both steps use the same sampled range boundaries.
    """
    numbered = checkpoint(
        df.orderBy(*within, *order_by).select(
            "*",
            (struct(*within) if within else lit(0)).alias("_group"),
            spark_partition_id().alias("_slice"),
            monotonically_increasing_id().alias("_row"),
        )
    )
    partition_stats = numbered.groupBy("_group", "_slice").agg(
        count("*").alias("size"), F.max("_row").alias("last")
    )
    last_position = F.sum("size").over(Window.partitionBy("_group").orderBy("_slice"))
    offsets = partition_stats.select(
        "_group", "_slice", (last_position - col("last")).alias("_offset")
    )
    return numbered.join(offsets, ["_group", "_slice"]).select(
        *df.columns, (col("_row") + col("_offset")).alias("position")
    )
