"""Tests for refitting a whitening transform from stored moments and for inverting it."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

from spotheat.llm.whitening import Mean, Moments, compute_moments, unwhiten, whiten

OFFSET = 10**12


def drawn(count: int, mean: int) -> np.ndarray:
    rng = np.random.default_rng(count)
    return (rng.normal(size=(count, 5)) @ rng.normal(scale=30, size=(5, 5))).astype(
        np.int64
    ) + mean


def table(spark, vectors: list):
    ids = pa.array(range(len(vectors)), pa.int64())
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "vector": pa.array(vectors, pa.list_(pa.int64()))})
    )


def test_merging_stored_moments_of_uneven_batches_matches_full_fit(spark, tmp_path):
    batches = [drawn(0, 0), drawn(200, 0), drawn(1, -900), drawn(37, 150)]
    stored_moments = []
    for batch_id, batch in enumerate(batches):
        vectors_df = table(spark, [*(batch + OFFSET).tolist(), None, [None] * 5])
        compute_moments(vectors_df).write(spark, f"{tmp_path}/{batch_id}")
        stored_moments.append(Moments.read(spark, f"{tmp_path}/{batch_id}"))

    all_vectors = np.vstack(batches)
    covariance = np.cov(all_vectors.T, bias=True)
    for ordered_moments in (stored_moments, stored_moments[::-1]):
        merged = reduce(Moments.merged, ordered_moments)
        assert (merged.mean.count, merged.mean.sums) == (
            238,
            (all_vectors + OFFSET).sum(axis=0).tolist(),
        )
        np.testing.assert_allclose(merged.covariance, covariance, rtol=1e-11)
        whitening = merged.whitening(5)
        np.testing.assert_allclose(
            whitening.variances, np.linalg.eigvalsh(covariance)[::-1], rtol=1e-10
        )
        np.testing.assert_allclose(
            np.cov(whitening.project(all_vectors + OFFSET).T, bias=True),
            np.eye(5),
            atol=1e-10,
        )


def test_merge_rejects_mismatched_dimensions():
    moments_1d, moments_2d = (
        Moments(Mean(1, [0] * dim), np.zeros((dim, dim))) for dim in (1, 2)
    )
    with pytest.raises(ValueError, match="one width"):
        moments_1d.merged(moments_2d)


def test_reconstruction_error_equals_variance_of_dropped_components(spark):
    matrix = drawn(120, 10**6)
    vectors_df = table(spark, matrix.tolist())
    moments = compute_moments(vectors_df)
    for num_components in (5, 2):
        whitening = moments.whitening(num_components)
        restored = (
            unwhiten(whiten(vectors_df, whitening), whitening)
            .toArrow()
            .sort_by("vec_id")
        )
        reconstruction_error = (
            ((np.array(restored["restored"].to_pylist()) - matrix) ** 2)
            .sum(axis=1)
            .mean()
        )
        assert reconstruction_error == pytest.approx(
            whitening.total_variance - whitening.variances.sum(), abs=1e-6
        )


def test_unwhiten_drops_incomplete_rows_and_keeps_passthrough_columns(spark):
    whitening = Moments(Mean(2, [20, 2]), np.diag([4.0, 0.0])).whitening(2)
    input_rows = [
        (None, [1.0], "a", 0),
        (None, [1.0], "a", 0),
        (1, None, "b", 0),
        (2, [None], "c", 0),
        (3, [], "d", 0),
    ]
    whitened_df = spark.createDataFrame(
        input_rows, "vec_id long, whitened array<double>, label string, vector int"
    )
    restored_df = unwhiten(whitened_df, whitening, keep=["label", "vector"])
    assert [tuple(row) for row in restored_df.collect()] == [
        (None, [12.0, 1.0], "a")
    ] * 2
    assert unwhiten(whitened_df.limit(0), whitening).isEmpty()
