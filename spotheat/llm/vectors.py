"""Shared helpers for embedding operators: filtering valid vectors and processing them as batched matrices."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, forall, max_by, struct
from pyspark.sql.types import IntegralType

from spotheat.llm import corpus
from spotheat.llm.corpus import Columns

MAX_LONG = 2**63 - 1

_ROWS_PER_BATCH = 2048


def has_integer_elements(vectors: DataFrame) -> bool:
    return isinstance(vectors.schema["vector"].dataType.elementType, IntegralType)


def complete(vectors: DataFrame, width: int | None = None) -> DataFrame:
    """Keep rows whose ``vector`` has ``width`` components (at least one if unset), all non-null and finite."""

    def is_valid(component: Column) -> Column:
        return (
            component.isNotNull()
            if has_integer_elements(vectors)
            else F.abs(component) < math.inf
        )

    size = array_size("vector")
    return vectors.filter(
        (size > 0 if width is None else size == width) & forall("vector", is_valid)
    )


def get_most_common_width(vectors: DataFrame) -> int:
    """Return the most common width among valid vectors, or 0 if there are none. Ties go to the larger width."""
    width_counts_df = (
        complete(vectors).groupBy(array_size("vector").alias("width")).count()
    )
    return (
        width_counts_df.agg(max_by("width", struct("count", "width"))).first()[0] or 0
    )


def map_vectors(
    vectors: DataFrame,
    batch_fn: Callable[[np.ndarray], Columns],
    ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply ``batch_fn`` to each matrix of vectors. Return ``vec_id``, the ``ddl`` outputs and the ``keep`` columns."""
    passthrough_cols = [struct(*keep).alias(corpus.PASSTHROUGH_COLUMN)] if keep else []
    input_df = vectors.select(col("vec_id").cast("long"), "vector", *passthrough_cols)
    schema = corpus.schema_with_passthrough(f"vec_id long, {ddl}", input_df)
    build_table = corpus.make_table_builder(vectors.sparkSession, schema)

    def map_partition(batches):
        for batch in _slice_batches(batches):
            yield from build_table(
                corpus.to_column_dict(batch) | batch_fn(_to_matrix(batch))
            ).to_batches()

    return corpus.unpack_passthrough_columns(input_df.mapInArrow(map_partition, schema))


def sum_over_batches(
    vectors: DataFrame,
    batch_fn: Callable[[np.ndarray], np.ndarray],
    shape: Sequence[int],
    sql_type: str,
) -> np.ndarray:
    """Apply ``batch_fn`` to each matrix of vectors and sum the resulting arrays of ``shape`` as ``sql_type``.

    Each task pre-aggregates to at most one row per cell, regardless of partitioning. Only cell totals are collected.
    """
    schema = f"cell long, amount {sql_type}"
    build_table = corpus.make_table_builder(vectors.sparkSession, schema)

    def sum_partition(batches):
        partial_sum = np.ravel(
            sum(batch_fn(_to_matrix(batch)) for batch in _slice_batches(batches))
        )
        if len(cells := np.flatnonzero(partial_sum)):
            yield from build_table(
                {"cell": cells, "amount": partial_sum[cells]}
            ).to_batches()

    sums = (
        vectors.select("vector")
        .mapInArrow(sum_partition, schema)
        .groupBy("cell")
        .agg(F.sum("amount"))
        .toArrow()
    )
    cells, amounts = (column.to_numpy() for column in sums.columns)
    total = np.zeros(shape, amounts.dtype)
    total.flat[cells] = amounts
    return total


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _ROWS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
    )
