"""PCA whitening: centre, rotate and scale embeddings so that their covariance is the identity.

Spark aggregates the mean and covariance over all rows. Only these statistics, whose size depends on the dimensionality
alone, are collected to the driver, which runs the eigendecomposition and broadcasts the transformation.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import Columns, build_list_array, map_batches
from tallyhouse.llm.qdwh import leading_eigenpairs, eigenvalue_tolerance
from tallyhouse.llm.vectors import is_finite, to_padded_matrix
from tallyhouse.session import configure_session
from tallyhouse.sources.paths import StoragePath

# Limits the covariance matrix on the driver and the broadcast matrix to 128 MiB each.
MAX_DIMENSIONS = 4096
_DIMENSIONS = "dimensions"
_SUMMARY = "summary.json"


@dataclass(frozen=True)
class Moments:
    """The count, per-dimension sum and mean, and population covariance of a set of vectors."""

    count: int
    sums: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def identity_error(self) -> float:
        """The maximum absolute difference between the covariance and the identity matrix."""
        return float(np.abs(self.covariance - np.eye(len(self.mean))).max(initial=0))

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of vectors without rescanning either (Chan, Golub and LeVeque, 1979).

        All vectors in both sets must have the same number of dimensions.
        """
        if not (self.count and other.count):
            return self if self.count else other
        if len(self.mean) != len(other.mean):
            raise ValueError(
                f"vectors of {len(self.mean)} and of {len(other.mean)} dimensions cannot be pooled"
            )
        count = self.count + other.count
        delta = other.mean - self.mean
        weight = other.count / count
        within_cov = (1 - weight) * self.covariance + weight * other.covariance
        between_cov = weight * (1 - weight) * np.outer(delta, delta)
        return Moments(
            count,
            self.sums + other.sums,
            self.mean + weight * delta,
            within_cov + between_cov,
        )


@dataclass(frozen=True)
class Whitening:
    """Principal ``axes`` as columns, sorted by descending ``variances``. Variances within rounding error are zeroed."""

    fitted_on: Moments
    variances: np.ndarray
    axes: np.ndarray

    @classmethod
    def of(cls, moments: Moments, components: int | None = None) -> "Whitening":
        """Build a whitening transform from ``moments``, keeping the top ``components`` (all by default)."""
        variances, axes = leading_eigenpairs(moments.covariance, components)
        mean_error = (
            np.finfo(float).eps * np.sqrt(moments.count) * np.linalg.norm(moments.mean)
        )
        above_tolerance = (
            variances > eigenvalue_tolerance(moments.covariance) + mean_error**2
        )
        return cls(moments, np.where(above_tolerance, variances, 0), axes)

    def save(self, path: StoragePath) -> None:
        """Save the transform to a new directory so that later vectors, such as queries, are whitened identically."""
        moments = self.fitted_on
        rows = np.column_stack(
            (moments.sums, moments.mean, moments.covariance, self.axes)
        )
        table = pa.table(
            {
                "dimension": np.arange(len(rows)),
                "numbers": pa.array(list(rows), pa.list_(pa.float64())),
            }
        )
        path.spark.createDataFrame(table).write.parquet((path / _DIMENSIONS).uri)
        (path / _SUMMARY).write_json(
            {"count": moments.count, "variances": self.variances.tolist()}
        )

    @classmethod
    def load(cls, path: StoragePath) -> "Whitening":
        """Load a transform written by ``save``. The summary is written last, so a partial save cannot be loaded."""
        summary = (path / _SUMMARY).read_json()
        table = (
            path.spark.read.parquet((path / _DIMENSIONS).uri)
            .toArrow()
            .sort_by("dimension")
        )
        num_dims = len(table)
        variances = np.array(summary["variances"], float)
        rows = (
            table["numbers"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(num_dims, 2 + num_dims + len(variances))
        )
        sums, mean, covariance, axes = np.hsplit(rows, [1, 2, 2 + num_dims])
        return cls(
            Moments(summary["count"], sums.ravel(), mean.ravel(), covariance),
            variances,
            axes,
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, or zero if the total variance is zero."""
        return self.variances / (np.trace(self.fitted_on.covariance) or 1)

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix applied to centred vectors. Zero-variance components map to zero."""
        return self.axes / np.sqrt(np.where(self.variances > 0, self.variances, np.inf))


def _compute_scatter_matrix(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum the outer products of the centred vectors. Each task emits one upper triangle regardless of its row count."""

    def compute_partial_scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        scatter = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = to_padded_matrix(batch["vector"], mean) - mean
            scatter += centred.T @ centred
        flat_indices = np.flatnonzero(np.triu(scatter))
        yield {"cell": flat_indices, "product": scatter.flat[flat_indices]}

    partial_sums = map_batches(
        vectors, compute_partial_scatter, "cell int, product double"
    )
    cell_sums = (
        partial_sums.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    upper = np.zeros((len(mean), len(mean)))
    upper.flat[cell_sums["cell"].to_numpy()] = cell_sums["product"].to_numpy()
    return upper + np.triu(upper, 1).T


def compute_moments(df: DataFrame, vector_col: str = "embedding") -> Moments:
    """Compute the moments of all finite vectors, centring them first to avoid precision loss from a large mean."""
    configure_session(df.sparkSession)
    vectors = df.select(F.col(vector_col).cast("array<double>").alias("vector")).filter(
        is_finite("vector")
    )
    # Prepend 1.0 so that position 0 sums to the row count, including rows with empty vectors.
    elements = vectors.select(
        F.posexplode(F.array_prepend("vector", 1.0)).alias("place", "entry")
    )
    dimension_stats = (
        elements.groupBy("place").agg(F.sum("entry"), F.avg("entry")).orderBy("place")
    )
    stats = np.array(
        dimension_stats.drop("place").take(MAX_DIMENSIONS + 2) or [(0.0, 0.0)]
    )
    count, (sums, mean) = int(stats[0, 0]), stats[1:].T
    if len(mean) > MAX_DIMENSIONS:
        raise ValueError(
            f"vectors of over {MAX_DIMENSIONS} dimensions cannot be whitened"
        )
    return Moments(
        count, sums, mean, _compute_scatter_matrix(vectors, mean) / max(count, 1)
    )


def fit_whitening(
    df: DataFrame, components: int | None = None, vector_col: str = "embedding"
) -> Whitening:
    """Fit a whitening transform, keeping the top ``components`` (all by default).

    Null vectors and vectors with null or non-finite elements are skipped. Vectors shorter than the longest, including
    empty ones, are padded with the mean. Rows are not deduplicated. Components with equal variance form an arbitrary
    orthonormal basis of their eigenspace. Only ``vector_col`` is read, and empty input yields no components.
    """
    return Whitening.of(compute_moments(df, vector_col), components)


def whiten(
    df: DataFrame,
    whitening: Whitening,
    vector_col: str = "embedding",
    output: str = "whitened",
) -> DataFrame:
    """Add the whitened vector as column ``output``, replacing any existing column of that name.

    The result is null if the vector is null, non-finite or longer than the fitted vectors. No shuffle is required.
    """
    mean = whitening.fitted_on.mean
    broadcast_matrix = configure_session(df.sparkSession).sparkContext.broadcast(
        whitening.matrix
    )

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return build_list_array(
            (to_padded_matrix(vectors, mean) - mean) @ broadcast_matrix.value
        )

    def null_if_invalid(value: Column) -> Column:
        return F.when(is_finite(vector_col) & (F.size(vector_col) <= len(mean)), value)

    return df.withColumn(
        output,
        null_if_invalid(
            project(null_if_invalid(F.col(vector_col).cast("array<double>")))
        ),
    )
