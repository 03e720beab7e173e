"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

The first pass computes the mean and the second sums outer products of the centered vectors, which avoids
precision loss from a large common offset. Sums are pre-aggregated per partition. Only the covariance matrix
is collected to the driver, where ``spectral`` decomposes it; the projection is then broadcast. The mean and
covariance can be saved and merged as ``Moments``, allowing incremental refits without rereading older vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from spotheat.llm.corpus import Columns
from spotheat.llm.spectral import leading_eigenpairs
from spotheat.llm.vectors import (
    sum_over_batches,
    get_most_common_width,
    complete,
    has_integer_elements,
    map_vectors,
)

# Caps the collected and broadcast square matrix at 128 MB.
MAX_WIDTH = 4096
# Variances below this fraction of the largest are indistinguishable from rounding error in the covariance.
_MIN_VARIANCE_RATIO = 1e-11


class Mean:
    """The mean of ``count`` vectors, derived from per-dimension ``sums`` that are exact for integer vectors."""

    def __init__(self, count: int, sums: Sequence[int | float]) -> None:
        self.count, self.sums = count, list(sums)
        exact_mean = [Fraction(total) / count for total in sums]
        self._nearest = np.array([float(value) for value in exact_mean])
        self._rest = np.array(
            [float(value - Fraction(float(value))) for value in exact_mean]
        )

    @property
    def rounding(self) -> float:
        """The floating-point spacing at the mean. A smaller spread is indistinguishable from zero."""
        return float(np.linalg.norm(np.spacing(self._nearest)))

    def subtracted_from(self, matrix: np.ndarray) -> np.ndarray:
        """Subtract the rounded mean, then its residual, which may be large relative to the vectors' spread."""
        return matrix.astype(np.float64) - self._nearest - self._rest

    def added_to(self, centered: np.ndarray) -> np.ndarray:
        return centered + self._rest + self._nearest

    def as_columns(self) -> Columns:
        """Serialize to one row. Fraction strings are lossless for both doubles and sums that overflow a long."""
        sums = [str(Fraction(total)) for total in self.sums]
        return {"count": [self.count], "sums": pa.array([sums], pa.list_(pa.string()))}

    @classmethod
    def from_columns(cls, row: pa.Table) -> Mean:
        sums = [
            int(total) if total.is_integer() else float(total)
            for total in map(Fraction, row["sums"][0].as_py())
        ]
        return cls(row["count"][0].as_py(), sums)


@dataclass(frozen=True)
class WhiteningModel:
    """Unit ``components`` as columns, sorted by descending ``variances``. ``total_variance`` includes dropped ones."""

    mean: Mean
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def width(self) -> int:
        return len(self.components)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def project(self, matrix: np.ndarray) -> np.ndarray:
        return (
            self.mean.subtracted_from(matrix)
            @ self.components
            / np.sqrt(self.variances)
        )

    def restore(self, whitened: np.ndarray) -> np.ndarray:
        return self.mean.added_to(
            whitened * np.sqrt(self.variances) @ self.components.T
        )

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new Parquet directory so later vectors, such as queries, get the same projection."""
        double_list_type = pa.list_(pa.float64())
        columns = self.mean.as_columns() | {
            "variances": pa.array([self.variances], double_list_type),
            "components": pa.array([self.components.ravel()], double_list_type),
            "total_variance": [self.total_variance],
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> WhiteningModel:
        row = spark.read.parquet(path).limit(1).toArrow()
        variances, components = (
            row[name][0].values.to_numpy() for name in ("variances", "components")
        )
        mean = Mean.from_columns(row)
        total_variance = row["total_variance"][0].as_py()
        return cls(
            mean,
            variances,
            components.reshape(len(mean.sums), len(variances)),
            total_variance,
        )


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for fitting a whitening model: the mean and population covariance."""

    mean: Mean
    covariance: np.ndarray

    def merged(self, other: Moments) -> Moments:
        """Merge the moments of two datasets (Chan, Golub and LeVeque, 1979). A vector in both counts twice.

        The difference of means is computed from the exact sums, so a common offset causes no precision loss.
        """
        n_self = self.mean.count
        n_other = other.mean.count
        if not n_self or not n_other:
            return self if n_self else other
        if self.covariance.shape != other.covariance.shape:
            raise ValueError("Only vectors of one width can be fitted together.")
        sum_pairs = list(zip(self.mean.sums, other.mean.sums))
        count = n_self + n_other
        delta = np.array(
            [
                float(Fraction(self_sum) / n_self - Fraction(other_sum) / n_other)
                for self_sum, other_sum in sum_pairs
            ]
        )
        within_cov = (
            n_self / count * self.covariance + n_other / count * other.covariance
        )
        return Moments(
            Mean(count, list(map(sum, sum_pairs))),
            within_cov + n_self * n_other / count**2 * np.outer(delta, delta),
        )

    def whitening(self, components: int) -> WhiteningModel:
        """Fit a model from these moments, equivalent to ``fit_whitening`` on the underlying vectors."""
        if components < 1:
            raise ValueError("Needs at least one component.")
        if not self.mean.count:
            return WhiteningModel(self.mean, np.empty(0), np.empty((0, 0)), 0.0)
        if not np.isfinite(self.covariance).all():
            raise OverflowError(
                "The vectors are too large to be multiplied as doubles."
            )
        variances, eigenvectors = leading_eigenpairs(self.covariance, components)
        has_variance = variances > max(
            variances[0] * _MIN_VARIANCE_RATIO, self.mean.rounding**2
        )
        return WhiteningModel(
            self.mean,
            variances[has_variance],
            eigenvectors[:, has_variance].copy(),
            float(np.trace(self.covariance)),
        )

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the moments to a new Parquet directory."""
        covariance = pa.array([self.covariance.ravel()], pa.list_(pa.float64()))
        spark.createDataFrame(
            pa.table(self.mean.as_columns() | {"covariance": covariance})
        ).write.parquet(path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Moments:
        row = spark.read.parquet(path).limit(1).toArrow()
        mean = Mean.from_columns(row)
        return cls(
            mean,
            row["covariance"][0]
            .values.to_numpy()
            .reshape(len(mean.sums), len(mean.sums)),
        )


def compute_moments(vectors: DataFrame, width: int | None = None) -> Moments:
    """Compute the moments of the rows ``fit_whitening`` would use. Merging an empty input's moments is a no-op."""
    width = get_most_common_width(vectors) if width is None else width
    if width > MAX_WIDTH:
        raise ValueError(f"Needs vectors of at most {MAX_WIDTH} entries.")
    valid_df = complete(vectors, width)
    mean = _compute_mean(valid_df)
    return Moments(
        mean,
        (
            _compute_covariance(valid_df, mean.subtracted_from, width)
            if mean.count
            else np.empty((0, 0))
        ),
    )


def fit_whitening(
    vectors: DataFrame, components: int, width: int | None = None
) -> WhiteningModel:
    """Fit up to ``components`` principal components from the population covariance of all rows.

    Only the ``vector`` column is read, but in several passes, so materialize the input if it is expensive.
    Uses valid vectors of ``width``, which defaults to the most common. Duplicate rows each count; deduplicate
    first if they should carry no extra weight. Zero-variance directions cannot be scaled and are dropped, so
    an empty input or a single vector yields no components. Equal variances get an arbitrary orthonormal basis
    of their eigenspace. Each component's largest entry is positive.
    """
    return compute_moments(vectors, width).whitening(components)


def whiten(
    vectors: DataFrame, model: WhiteningModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``vec_id`` and a ``whitened`` array with one value per component, without a shuffle.

    Every row with a valid vector of the fitted width is transformed, even if its id is null or duplicated. An empty
    input produces an empty result. Columns in ``keep`` pass through unless they collide with an output column.
    """
    model_bc = vectors.sparkSession.sparkContext.broadcast(model)

    def project(matrix: np.ndarray) -> Columns:
        return {"whitened": _to_list_array(model_bc.value.project(matrix))}

    return map_vectors(
        complete(vectors, model.width), project, "whitened array<double>", keep
    )


def unwhiten(
    whitened_df: DataFrame, model: WhiteningModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Invert ``whiten``, returning ``vec_id`` and a ``restored`` array without a shuffle.

    With all components this recovers the original vector; with fewer, its closest reconstruction. Rows with an
    invalid ``whitened`` array are dropped, as are all rows if the model has no components. Ids, ``keep`` and
    empty inputs are handled as in ``whiten``, except that a column named ``vector`` cannot be passed through.
    """
    model_bc = whitened_df.sparkSession.sparkContext.broadcast(model)
    valid_df = complete(
        complete(whitened_df.withColumn("vector", col("whitened"))),
        len(model.variances),
    )

    def restore(matrix: np.ndarray) -> Columns:
        return {"restored": _to_list_array(model_bc.value.restore(matrix))}

    return map_vectors(
        valid_df,
        restore,
        "restored array<double>",
        [name for name in keep if name != "vector"],
    )


def identity_error(vectors: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the covariance of all whitened vectors and the identity.

    On the training vectors this measures rounding error; on other data, distribution drift.
    Returns 0 if the model has no components.
    """
    num_components = len(model.variances)
    if not num_components:
        return 0.0
    model_bc = vectors.sparkSession.sparkContext.broadcast(model)
    covariance = _compute_covariance(
        complete(vectors, model.width),
        lambda matrix: model_bc.value.project(matrix),
        num_components,
    )
    model_bc.destroy()
    return float(np.abs(covariance - np.eye(num_components)).max())


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _compute_mean(vectors: DataFrame) -> Mean:
    sql_type, python_type = (
        ("decimal(38, 0)", int) if has_integer_elements(vectors) else ("double", float)
    )
    exploded_df = vectors.select(posexplode("vector").alias("dimension", "entry"))
    totals = sorted(
        exploded_df.groupBy("dimension")
        .agg(F.count("*"), F.sum(col("entry").cast(sql_type)))
        .collect()
    )
    return Mean(
        totals[0][1] if totals else 0, [python_type(total) for _, _, total in totals]
    )


def _compute_covariance(
    vectors: DataFrame, center_fn: Callable[[np.ndarray], np.ndarray], width: int
) -> np.ndarray:
    """Compute the population covariance. A ones column yields the row count and the residual mean after centering."""

    def compute_gram_matrix(matrix: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([center_fn(matrix), np.ones(len(matrix))])
        return augmented.T @ augmented

    sums = sum_over_batches(
        vectors, compute_gram_matrix, (width + 1, width + 1), "double"
    )
    moments = sums / max(sums[-1, -1], 1)
    return moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
