"""Exact top-k inner product search using norm buckets (Teflioudi, Gemulla and Mykytiuk, 2015).

Vectors are bucketed by norm and scanned in descending order. A query's current ``k``-th best score, divided
by its norm and the bucket's maximum norm, is the minimum cosine a vector in that bucket must reach. Above 1
the bucket is skipped. A high cosine restricts candidates to narrow ranges on the query's largest coordinates,
which enables *coordinate* pruning; otherwise *length* pruning only drops vectors whose norm is too small.
Inner products of the remaining candidates are computed exactly.

Items are materialized once, with each file sorted by descending norm. The highest-norm items seed an
initial threshold for every query. Queries are then broadcast in size-bounded batches. Each scan filters out
items whose norm is too small for every query in the batch, and only each task's top-k rows are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    lit,
    pmod,
    row_number,
    sqrt,
    transform,
    when,
    xxhash64,
)

from spotheat.llm import corpus
from spotheat.llm.corpus import Columns, Scratch
from spotheat.session import new_scratch_path

_SCORES_SCHEMA = "query_id long, vec_id long, score long"
_RANKED_SCHEMA = "query_id long, rank int, vec_id long, score long"
_SEEDED_QUERY_SCHEMA = "vec_id long, vector array<long>, norm double, threshold long"
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max
# An inner product is exact as a double or a long if the product of the two norms is below the respective limit.
_EXACT_AS_DOUBLE, _EXACT_AS_LONG = 2**52, 2**62
# Per-query broadcast overhead, excluding the vector's components.
_QUERY_BYTES = 32
# Slack applied to every bound so that rounding errors never prune a valid candidate.
_TOLERANCE = 1e-6
_FOCUS_COORDINATES = 3
_PAIRS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class SearchPlan:
    """Batch sizes and the local cosine threshold for coordinate pruning. These only affect performance."""

    batch_bytes: int = 32 << 20
    shard_vectors: int = 16384
    block_queries: int = 2048
    bucket_vectors: int = 512
    seed_vectors: int = 1024
    coordinate_cosine: float = 0.8


def quantize(embedding: Column | str, scale: int) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``, clamped to the long range. Non-finite values become null."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < math.inf, floor(value * scale))

    return transform(embedding, quantize_component)


def find_top_k_inner_products(
    queries: DataFrame, items: DataFrame, k: int, plan: SearchPlan = SearchPlan()
) -> DataFrame:
    """Return up to ``k`` top items per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Ties go to the smaller id, and an item with
    the same id as the query is excluded. Shorter vectors are zero-padded. Rows with a null id, vector or
    component are dropped. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    Scores are clamped to the long range. Other columns are ignored, and an empty input produces an
    empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = items.sparkSession
    results_path = new_scratch_path(items.sparkSession, "top-k")
    with Scratch.open(spark, "vector-search") as scratch:
        items = scratch.table(
            _prepare_vectors(items).sortWithinPartitions(desc("norm"), "vec_id")
        )
        seeded_df = scratch.table(
            _with_threshold(_prepare_vectors(queries), items, k, plan)
        )
        total_bytes = (
            seeded_df.agg(
                F.sum(8 * F.size("vector").cast("long") + _QUERY_BYTES)
            ).first()[0]
            or 1
        )
        num_batches = math.ceil(total_bytes / plan.batch_bytes)
        batched_df = seeded_df.withColumn(
            "batch", pmod(xxhash64("vec_id"), num_batches)
        )
        batched_df = scratch.table(
            batched_df.hint("rebalance", "batch").sortWithinPartitions("batch")
        )
        for batch_id in range(num_batches):
            batch = spark.sparkContext.broadcast(
                batched_df.filter(col("batch") == batch_id).toArrow()
            )
            corpus.stored(
                _ranked(_score_query_batch(batch, items, k, plan), k),
                f"{results_path}/{batch_id}",
            )
            batch.destroy()
    return spark.read.schema(_RANKED_SCHEMA).parquet(
        results_path, recursiveFileLookup=True
    )


def _score_query_batch(
    batch: Broadcast[pa.Table], items: DataFrame, k: int, plan: SearchPlan
) -> DataFrame:
    """Return the per-partition top-k for each query in the batch. Thresholds carry over between a task's shards."""
    build_table = corpus.make_table_builder(items.sparkSession, _SCORES_SCHEMA)
    min_norms = batch.value["threshold"].to_numpy() / (
        batch.value["norm"].to_numpy() * (1 + _TOLERANCE) + _TOLERANCE
    )

    def search_partition(batches):
        searches = [
            _TopKSearch(block, k, plan)
            for block in _slice_batches([batch.value], plan.block_queries)
        ]
        for shard in map(_VectorMatrix, _slice_batches(batches, plan.shard_vectors)):
            for search in searches:
                search.visit(shard)
        for search in searches:
            yield from build_table(search.best()).to_batches()

    candidates_df = items.filter(col("norm") >= float(min_norms.min(initial=math.inf)))
    return candidates_df.select("vec_id", "vector").mapInArrow(
        search_partition, _SCORES_SCHEMA
    )


def _ranked(scores: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, component: acc + F.pow(component, 2))
    )
    return (
        vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
        .filter(col("vec_id").isNotNull() & norm.isNotNull())
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("norm", norm)
    )


def _with_threshold(
    queries: DataFrame, items: DataFrame, k: int, plan: SearchPlan
) -> DataFrame:
    """Add each query's ``k``-th best score among the highest-norm items, a lower bound on its final threshold."""
    spark = items.sparkSession
    seeds_df = (
        items.orderBy(desc("norm"), "vec_id")
        .limit(plan.seed_vectors)
        .select("vec_id", "vector")
    )
    seeds_bc = spark.sparkContext.broadcast(seeds_df.toArrow())
    build_table = corpus.make_table_builder(spark, _SEEDED_QUERY_SCHEMA)

    def seed_thresholds(batches):
        for rows in _slice_batches(batches, plan.block_queries):
            search = _TopKSearch(
                build_table(
                    corpus.to_column_dict(rows)
                    | {"threshold": np.full(len(rows), _LOWEST)}
                ),
                k,
                plan,
            )
            search.visit(_VectorMatrix(seeds_bc.value))
            yield from build_table(
                corpus.to_column_dict(rows) | {"threshold": search.thresholds}
            ).to_batches()

    return queries.mapInArrow(seed_thresholds, _SEEDED_QUERY_SCHEMA)


def _slice_batches(
    batches: Iterable[pa.RecordBatch | pa.Table], size: int
) -> Iterator[pa.Table]:
    return (
        pa.table(batch.slice(start, size))
        for batch in batches
        for start in range(0, len(batch), size)
    )


def _pad_to_width(matrix: np.ndarray, width: int) -> np.ndarray:
    return (
        np.pad(matrix, [(0, 0), (0, width - matrix.shape[1])])
        if width > matrix.shape[1]
        else matrix
    )


class _VectorMatrix:
    """A batch of vectors as a dense matrix, with shorter vectors zero-padded."""

    def __init__(self, rows: pa.Table) -> None:
        vectors = rows["vector"].combine_chunks()
        sizes = vectors.value_lengths().to_numpy()
        self.matrix = np.zeros((len(sizes), sizes.max(initial=1)), np.int64)
        self.matrix[np.arange(self.matrix.shape[1]) < sizes[:, None]] = (
            vectors.flatten().to_numpy()
        )
        self.ids, self.norms = rows["vec_id"].to_numpy(), np.linalg.norm(
            self.matrix, axis=1
        )
        self.by_length = np.lexsort((self.ids, -self.norms))


class _TopKSearch:
    """Tracks the running top-k items for one block of queries."""

    def __init__(self, queries: pa.Table, k: int, plan: SearchPlan) -> None:
        self._k = k
        self._plan = plan
        query_vectors = _VectorMatrix(queries)
        self._queries = query_vectors.matrix
        self._query_ids = query_vectors.ids
        self._query_norms = query_vectors.norms
        self._focus = np.argsort(-np.abs(self._queries), axis=1)[
            :, :_FOCUS_COORDINATES
        ].copy()
        self.thresholds = queries["threshold"].to_numpy().copy()
        # Tie-breaker: an item whose score equals the threshold must have a smaller id than this.
        self._last_ids = np.full(len(queries), _HIGHEST)
        self._best = np.empty((3, 0), np.int64)

    def visit(self, shard: _VectorMatrix) -> None:
        self._queries = _pad_to_width(self._queries, shard.matrix.shape[1])
        self._items = _pad_to_width(shard.matrix, self._queries.shape[1])
        self._item_ids, self._norms = shard.ids, shard.norms
        for start in range(0, len(shard.ids), self._plan.bucket_vectors):
            bucket = shard.by_length[start : start + self._plan.bucket_vectors]
            min_cosines = self.thresholds / (
                self._query_norms * self._norms[bucket[0]] * (1 + _TOLERANCE)
                + _TOLERANCE
            )
            use_coordinate_pruning = min_cosines >= max(
                self._plan.coordinate_cosine, _TOLERANCE
            )
            self._by_length(
                np.flatnonzero(~use_coordinate_pruning & (min_cosines <= 1)),
                bucket,
                min_cosines,
            )
            self._by_coordinates(
                np.flatnonzero(use_coordinate_pruning & (min_cosines <= 1)),
                bucket,
                min_cosines,
            )

    def best(self) -> Columns:
        query_idx, item_ids, scores = self._best
        return {
            "query_id": self._query_ids[query_idx],
            "vec_id": item_ids,
            "score": scores,
        }

    def _by_length(
        self, active_queries: np.ndarray, bucket: np.ndarray, min_cosines: np.ndarray
    ) -> None:
        """Prune vectors whose norm is too small for any threshold, then score the rest in one matrix product."""
        if not len(active_queries):
            return
        max_norm = self._norms[bucket[0]]
        bucket = bucket[
            self._norms[bucket] >= min_cosines[active_queries].min() * max_norm
        ]
        scores = self._queries[active_queries].astype(np.float64) @ self._items[
            bucket
        ].T.astype(np.float64)
        if self._query_norms[active_queries].max() * max_norm < _EXACT_AS_DOUBLE:
            row, column = np.nonzero(scores >= self.thresholds[active_queries, None])
            self._offer(
                active_queries[row],
                bucket[column],
                scores[row, column].astype(np.int64),
            )
        else:
            upper_bounds = scores + _TOLERANCE * np.outer(
                self._query_norms[active_queries], self._norms[bucket]
            )
            self._verify(
                active_queries,
                bucket,
                upper_bounds.clip(_LOWEST) >= self.thresholds[active_queries, None],
            )

    def _by_coordinates(
        self, active_queries: np.ndarray, bucket: np.ndarray, min_cosines: np.ndarray
    ) -> None:
        """Prune by coordinate and verify the rest. Two vectors' angles to an axis differ by at most their mutual angle."""
        if not len(active_queries):
            return
        directions = self._items[bucket].T / np.maximum(self._norms[bucket], 1)
        item_angles = np.arccos(directions.clip(-1, 1))
        max_angles = np.arccos(min_cosines[active_queries, None]) + _TOLERANCE
        candidate_mask = np.ones((len(active_queries), len(bucket)), bool)
        for axis in self._focus[active_queries].T:
            query_angles = np.arccos(
                (
                    self._queries[active_queries, axis]
                    / self._query_norms[active_queries]
                ).clip(-1, 1)
            )
            candidate_mask &= (
                np.abs(item_angles[axis] - query_angles[:, None]) <= max_angles
            )
        self._verify(active_queries, bucket, candidate_mask)

    def _verify(
        self, active_queries: np.ndarray, bucket: np.ndarray, candidate_mask: np.ndarray
    ) -> None:
        """Score candidate pairs exactly, using arbitrary-precision integers where a long might overflow."""
        pairs = np.argwhere(candidate_mask)
        for start in range(0, len(pairs), _PAIRS_PER_BATCH):
            row, column = pairs[start : start + _PAIRS_PER_BATCH].T
            query_idx = active_queries[row]
            item_idx = bucket[column]
            scores = np.einsum(
                "ij,ij->i", self._queries[query_idx], self._items[item_idx]
            )
            may_overflow = (
                self._query_norms[query_idx] * self._norms[item_idx] >= _EXACT_AS_LONG
            )
            terms = self._queries[query_idx[may_overflow]].astype(object) * self._items[
                item_idx[may_overflow]
            ].astype(object)
            scores[may_overflow] = terms.sum(axis=1).clip(_LOWEST, _HIGHEST)
            self._offer(query_idx, item_idx, scores)

    def _offer(
        self, query_idx: np.ndarray, item_idx: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge exact scores into each query's top ``k`` and raise the thresholds."""
        ids = self._item_ids[item_idx]
        thresholds = self.thresholds[query_idx]
        qualifies = (
            (scores > thresholds)
            | (scores == thresholds) & (ids <= self._last_ids[query_idx])
        ) & (ids != self._query_ids[query_idx])
        if not qualifies.any():
            return
        best = np.hstack(
            [self._best, [query_idx[qualifies], ids[qualifies], scores[qualifies]]]
        )
        # Sort scores descending via bitwise complement; negation would overflow at the int64 minimum.
        best = best[:, np.lexsort((best[1], ~best[2], best[0]))]
        rank = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0]) + 1
        query_idx, kth_ids, kth_scores = best[:, rank == self._k]
        self.thresholds[query_idx], self._last_ids[query_idx] = kth_scores, kth_ids
        self._best = best[:, rank <= self._k]
