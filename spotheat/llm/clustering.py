"""K-means clustering of integer vectors, using exact arithmetic so results are reproducible on any Spark cluster.

Each iteration builds a vantage-point tree over the centroids and broadcasts it. Tasks use it to assign their
vectors and compute partial sums per centroid, so vectors are never shuffled and skewed cluster sizes add no
cost. Only the centroids are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    col,
    concat,
    count,
    lit,
    sha2,
)

from spotheat.llm import arrays
from spotheat.llm.corpus import Columns
from spotheat.llm.vantage_tree import VantageTree
from spotheat.llm.vectors import (
    MAX_LONG,
    sum_over_batches,
    get_most_common_width,
    complete,
    has_integer_elements,
    map_vectors,
)
from spotheat.operators.scaling import BROADCAST_BYTES

_ASSIGNMENT_SCHEMA = "cluster int, distance long"
_EXACT_SUM_TYPE = "decimal(38, 0)"


def fit_centroids(
    vectors: DataFrame, k: int, rounds: int, seed: int = 1, width: int | None = None
) -> np.ndarray:
    """Run up to ``rounds`` k-means iterations and return the ``k`` centroids, one per row.

    ``vectors`` needs a ``vec_id`` and an integer ``vector``; other columns are ignored. It is scanned once per
    iteration, so materialize it if it is expensive to compute. Only complete vectors of ``width`` (by default the
    most common) are used, and duplicate rows each count. The initial centroids are the ``k`` vectors with the
    smallest SHA-256 of ``<seed>:<vec_id>``, with ties broken by vector and null ids last. Fewer than ``k`` vectors
    give fewer centroids, and empty input gives none. Means are rounded down; an empty cluster keeps its centroid.
    """
    width = get_most_common_width(vectors) if width is None else width
    if k < 1 or rounds < 0:
        raise ValueError(
            "Needs at least one centroid, and no negative number of rounds."
        )
    _require_broadcastable(k, width)
    valid_vectors = _filter_valid_vectors(vectors, width).select("vec_id", "vector")
    sample_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    initial_rows = (
        valid_vectors.withColumn("draw", sample_hash)
        .orderBy(asc_nulls_last("draw"), "vector")
        .limit(k)
        .collect()
    )
    centroids = np.array([row.vector for row in initial_rows], np.int64).reshape(
        len(initial_rows), width
    )
    return refine_centroids(vectors, centroids, rounds)


def refine_centroids(
    vectors: DataFrame, centroids: np.ndarray, rounds: int
) -> np.ndarray:
    """Run up to ``rounds`` more iterations from ``centroids``, handling vectors and means as in ``fit_centroids``.

    Splitting iterations across calls gives the same result, so a long fit can be checkpointed and resumed.
    Cluster ids are preserved when refining on different vectors; empty input leaves the centroids unchanged.
    """
    valid_vectors = _filter_valid_vectors(vectors, centroids.shape[1])
    for _ in range(rounds if len(centroids) else 0):
        centroids, previous_centroids = (
            _update_centroids(valid_vectors, centroids),
            centroids,
        )
        if np.array_equal(centroids, previous_centroids):
            break
    return centroids


def assign_clusters(
    vectors: DataFrame, centroids: np.ndarray, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``vec_id``, the nearest centroid as ``cluster`` and the squared ``distance`` to it, without a shuffle.

    Every row with a complete vector of the centroids' width is assigned, even if its id is null or duplicated.
    Ties go to the lowest cluster id. Assignment is exact for all long values, but the reported distance is
    capped at ``MAX_LONG``. Columns in ``keep`` pass through unless they collide with an output column. The
    result is empty if there are no vectors or no centroids.
    """
    valid_vectors = _filter_valid_vectors(vectors, centroids.shape[1])
    if not len(centroids):
        return assign_clusters(valid_vectors.limit(0), np.zeros((1, 1), np.int64), keep)
    tree = _broadcast_tree(vectors.sparkSession, centroids)

    def assign_batch(matrix: np.ndarray) -> Columns:
        nearest = tree.value.nearest(matrix)
        return {
            "cluster": nearest.number,
            "distance": np.minimum(nearest.distance, MAX_LONG).astype(np.int64),
        }

    return map_vectors(valid_vectors, assign_batch, _ASSIGNMENT_SCHEMA, keep)


def describe_clusters(assignments: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return ``cluster``, ``centroid``, ``size`` and ``inertia`` (the exact sum of squared distances) per centroid."""
    inertia = F.sum(col("distance").cast(_EXACT_SUM_TYPE)).alias("inertia")
    totals = assignments.groupBy("cluster").agg(count("*").alias("size"), inertia)
    return (
        centroids_to_df(assignments.sparkSession, centroids)
        .join(totals, "cluster", "left")
        .fillna(0)
    )


def centroids_to_df(spark: SparkSession, centroids: np.ndarray) -> DataFrame:
    """Convert centroids to a DataFrame of ``cluster`` and ``centroid`` for writing or joining."""
    centroid_vectors = pa.array(centroids.tolist(), pa.list_(pa.int64()))
    cluster_ids = np.arange(len(centroids), dtype=np.int32)
    return spark.createDataFrame(
        pa.table({"cluster": cluster_ids, "centroid": centroid_vectors})
    )


def collect_centroids(df: DataFrame) -> np.ndarray:
    """Collect the centroids from ``centroids_to_df`` or ``describe_clusters`` output, after checking their size."""
    k, width = df.agg(count("*"), F.max(array_size("centroid"))).fillna(0).first()
    _require_broadcastable(k, width)
    rows = df.select("cluster", "centroid").toArrow().sort_by("cluster")
    if rows["cluster"].to_pylist() != list(range(k)):
        raise ValueError("Clusters must be numbered from 0, without gaps or repeats.")
    return np.array(rows["centroid"].to_pylist(), np.int64).reshape(k, width)


def _filter_valid_vectors(vectors: DataFrame, width: int) -> DataFrame:
    if not has_integer_elements(vectors):
        raise TypeError("Vectors must have integer components. Quantise them first.")
    return complete(vectors, width or None)


def _require_broadcastable(k: int, width: int) -> None:
    if 8 * k * width > BROADCAST_BYTES:
        raise ValueError(
            f"{k} centroids of {width} components are more than {BROADCAST_BYTES >> 20} MB."
        )


def _broadcast_tree(
    spark: SparkSession, centroids: np.ndarray
) -> Broadcast[VantageTree]:
    _require_broadcastable(*centroids.shape)
    return spark.sparkContext.broadcast(VantageTree(centroids))


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration. The last column of the sums holds each cluster's vector count."""
    tree = _broadcast_tree(vectors.sparkSession, centroids)
    shape = (len(centroids), centroids.shape[1] + 1)

    def sum_by_cluster(matrix: np.ndarray) -> np.ndarray:
        cluster_ids = tree.value.nearest(matrix).number
        order = np.argsort(cluster_ids)
        group_starts = arrays.run_starts(cluster_ids[order])
        fits_int64 = (
            max(int(matrix.max()), -int(matrix.min())) * len(matrix) <= MAX_LONG
        )
        augmented = np.column_stack(
            [matrix[order], np.ones(len(matrix), np.int64)]
        ).astype(np.int64 if fits_int64 else object)
        sums = np.zeros(shape, object)
        sums[cluster_ids[order[group_starts]]] = np.add.reduceat(
            augmented, group_starts
        )
        return sums

    totals = np.frompyfunc(int, 1, 1)(
        sum_over_batches(vectors, sum_by_cluster, shape, _EXACT_SUM_TYPE)
    )
    tree.destroy()
    sums, sizes = totals[:, :-1], totals[:, -1:]
    return np.where(sizes > 0, sums // np.maximum(sizes, 1), centroids).astype(np.int64)
