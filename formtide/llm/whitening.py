"""PCA whitening: transform embeddings into uncorrelated components with unit variance.

Tasks compute partial sums for the mean, then for the outer products of the centered vectors. Only
these sums, whose size depends on the dimension alone, reach the driver. The driver eigendecomposes
the covariance and broadcasts the projection matrix, so whitening itself needs no shuffle.

A vector is valid if it is non-empty and all its elements are finite and non-null.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    desc,
    explode,
    forall,
    size,
    when,
)

from formtide.llm.arrays import sizes_to_offsets
from formtide.llm.qdwh import eigen_decomposition
from formtide.llm.tasks import sum_over_partitions

MAX_DIMENSION = 4_096

# A variance below this fraction of the largest is indistinguishable from rounding error.
_MIN_RELATIVE_VARIANCE = 1e-11
_VALUES_PER_MATMUL = 1 << 21


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model. Columns of ``axes`` are unit vectors, by descending variance."""

    n_vectors: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def explained(self) -> np.ndarray:
        """Return the explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1.0)

    def apply(self, df: DataFrame, vector_col: str = "embedding") -> DataFrame:
        """Add ``whitened``: the centered vector projected onto each axis, in standard deviations.

        The result is null if the vector is invalid or does not match the fitted dimension. All
        rows are preserved, including duplicates, and an existing ``whitened`` column is replaced.
        """
        sc = df.sparkSession.sparkContext
        broadcast_params = sc.broadcast(
            (self.mean, self.axes / np.sqrt(self.variances))
        )

        @arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            mean, projection = broadcast_params.value
            is_not_null = vectors.is_valid().to_numpy(zero_copy_only=False)
            points = vectors.flatten().to_numpy().reshape(is_not_null.sum(), len(mean))
            offsets = pa.array(
                sizes_to_offsets(is_not_null * projection.shape[1]), pa.int32()
            )
            values = ((points - mean) @ projection).ravel()
            return pa.ListArray.from_arrays(offsets, values, mask=vectors.is_null())

        return df.withColumn(
            "whitened", whiten(_valid_vector_or_null(vector_col, len(self.mean)))
        )

    def identity_error(self, df: DataFrame, vector_col: str = "embedding") -> float:
        """Return the largest absolute deviation of the whitened covariance from the identity."""
        n_components = len(self.variances)
        covariance = _compute_moments(
            self.apply(df, vector_col), "whitened", n_components
        )[2]
        return float(np.abs(covariance - np.eye(n_components)).max(initial=0))


def is_valid_vector(vector: Column) -> Column:
    """Return true for a non-empty vector of finite values, and null or false otherwise."""
    return (size(vector) > 0) & forall(
        vector, lambda value: F.abs(value) < float("inf")
    )


def fit_whitening(
    vectors: DataFrame, n_components: int | None = None, vector_col: str = "embedding"
) -> Whitening:
    """Fit a whitening model on valid vectors of the most common length (the shortest on ties).

    Uses the population covariance (divisor n). Every row counts, so deduplicate first if needed.
    Zero-variance directions are dropped: fewer than two distinct vectors yield no components. Axes
    with equal variance may be any orthogonal basis, and each axis is signed so its largest entry by
    magnitude is positive. Other columns are ignored. The input is scanned three times.
    """
    vector = col(vector_col).cast("array<double>")
    length_counts = (
        vectors.where(is_valid_vector(vector))
        .groupBy(size(vector).alias("length"))
        .count()
    )
    most_common = length_counts.orderBy(desc("count"), "length").first()
    dimension = most_common.length if most_common else 0
    if dimension > MAX_DIMENSION:
        raise ValueError(
            f"Vectors of over {MAX_DIMENSION} components are too long to whiten."
        )
    n_vectors, mean, covariance = _compute_moments(vectors, vector_col, dimension)
    if not np.isfinite(covariance).all():
        raise OverflowError(
            "The vectors are too large to be squared in double precision."
        )

    variances, axes = eigen_decomposition(covariance)
    has_variance = variances > _MIN_RELATIVE_VARIANCE * variances.max(initial=0)
    selected = np.flatnonzero(has_variance)[:n_components]
    signs = [np.sign(max(axis, key=abs)) for axis in axes.T[selected]]
    return Whitening(
        n_vectors,
        mean,
        axes[:, selected] * signs,
        variances[selected],
        np.trace(covariance),
    )


def _valid_vector_or_null(vector_col: str, dimension: int) -> Column:
    vector = col(vector_col).cast("array<double>")
    return when((size(vector) == dimension) & is_valid_vector(vector), vector)


def _compute_moments(
    df: DataFrame, vector_col: str, dimension: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, mean and covariance, centering first to avoid catastrophic cancellation."""
    vectors = df.select(
        explode(array(_valid_vector_or_null(vector_col, dimension))).alias("vector")
    ).dropna()

    def sum_terms(
        length: int, term_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            return sum(
                (term_fn(points) for points in _iter_vector_chunks(batches, dimension)),
                np.zeros(length),
            )

        return (
            sum_over_partitions(vectors, sum_partition, length)
            if dimension
            else np.zeros(length)
        )

    *sums, count = sum_terms(
        dimension + 1, lambda points: np.append(points.sum(axis=0), len(points))
    )
    mean = np.array(sums) / max(count, 1)
    products = sum_terms(
        dimension**2, lambda points: ((points - mean).T @ (points - mean)).ravel()
    )
    return int(count), mean, products.reshape(dimension, dimension) / max(count, 1)


def _iter_vector_chunks(
    batches: Iterator[pa.RecordBatch], dimension: int
) -> Iterator[np.ndarray]:
    chunk_size = _VALUES_PER_MATMUL // dimension
    for batch in batches:
        points = batch["vector"].flatten().to_numpy().reshape(-1, dimension)
        yield from (
            points[start : start + chunk_size]
            for start in range(0, len(points), chunk_size)
        )
