"""PCA whitening: rotate and scale embeddings so that their covariance is the identity.

Each task reduces its vectors to a count, a mean and a centred scatter matrix, which are merged by
tree aggregation. The covariance eigenvectors are computed in float32 and refined to float64.

A vector is *valid* if it has the fitted dimension and all its elements are finite. Invalid vectors,
including nulls, are excluded from the fit and whiten to null. Rows are not deduplicated, and other
columns are preserved. Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace.
A zero-variance component (e.g. every component when fitting a single vector) whitens to zero and
explains no variance. Input with no valid vectors produces a model with no components.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    forall,
    lit,
    size,
    spark_partition_id,
    struct,
)

from pitchpace.llm.batches import Batches, map_batches, map_groups
from pitchpace.llm.eigen_refinement import compute_eigenpairs
from pitchpace.shipping import ship_package

# Maximum bytes of scatter matrices sent to one task or the driver, with a minimum fan-in of two.
MERGE_BYTES = 32 << 20

_MODEL_SCHEMA = "component long, n long, variance double, vector array<double>"
_MOMENTS_SCHEMA = "part long, n long, mean array<double>, scatter array<double>"


class Moments(NamedTuple):
    """Count, mean and scatter matrix (sum of outer products of deviations) of a set of vectors."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Moments:
        """Compute the moments, centring first to avoid precision loss from a large offset."""
        shifted = vectors - vectors[0]
        offset = shifted.mean(axis=0)
        centred = shifted - offset
        return cls(len(vectors), vectors[0] + offset, centred.T @ centred)

    def merge(self, other: Moments) -> Moments:
        n = self.n + other.n
        delta = other.mean - self.mean
        cross = np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            n, self.mean + delta * (other.n / n), self.scatter + other.scatter + cross
        )

    @property
    def covariance(self) -> np.ndarray:
        return self.scatter / max(self.n, 1)


@dataclass(frozen=True)
class WhiteningModel:
    """Fitted whitening model: leading unit eigenvectors (``components``) and their variances."""

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)

    def apply(
        self, rows: DataFrame, column: str = "embedding", output_col: str = "whitened"
    ) -> DataFrame:
        """Add or replace ``output_col`` with each vector's centred and scaled projections."""
        ship_package(rows.sparkSession)
        stddev = np.sqrt(np.where(self.variances > 0, self.variances, np.inf))
        return rows.withColumn(
            output_col,
            _affine_transform(col(column), self.mean, self.components / stddev, 0),
        )

    def restore(
        self, rows: DataFrame, column: str = "whitened", output_col: str = "restored"
    ) -> DataFrame:
        """Invert ``apply``. Discarded components are reconstructed as the mean."""
        ship_package(rows.sparkSession)
        scaled = (self.components * np.sqrt(self.variances)).T
        return rows.withColumn(
            output_col, _affine_transform(col(column), 0, scaled, self.mean)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory so that later batches are whitened consistently.

        The format is Parquet with one row per component. Row 0 holds the mean and total variance.
        """
        variances = [self.total_variance, *self.variances]
        columns = {
            "component": np.arange(len(variances)),
            "n": np.full(len(variances), self.n),
            "variance": variances,
            "vector": pa.array(
                [self.mean, *self.components.T.copy()], pa.list_(pa.float64())
            ),
        }
        spark.createDataFrame(pa.table(columns), _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WhiteningModel:
        """Load a model written by ``save``, with no loss of precision."""
        table = (
            spark.read.schema(_MODEL_SCHEMA)
            .parquet(path)
            .toArrow()
            .sort_by("component")
        )
        vectors = np.array([vector.values.to_numpy() for vector in table["vector"]])
        variances = table["variance"].to_numpy()
        return cls(
            table["n"][0].as_py(),
            vectors[0],
            vectors[1:].T,
            variances[1:],
            variances[0],
        )

    def identity_error(self, rows: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and identity."""
        k = len(self.variances)
        moments = compute_moments(
            self.apply(rows.select(column), column), "whitened", k
        )
        return float(np.abs(moments.covariance - np.eye(k)).max(initial=0))


def fit_whitening(
    rows: DataFrame,
    column: str = "embedding",
    n_components: int | None = None,
    dimension: int | None = None,
) -> WhiteningModel:
    """Fit on all valid vectors. ``dimension`` defaults to the most common finite-vector length."""
    dimension = infer_dimension(rows, column) if dimension is None else dimension
    moments = compute_moments(rows, column, dimension)
    if not np.isfinite(moments.scatter).all():
        raise OverflowError(f"the variance of {column} is beyond double precision")
    variances, components = compute_eigenpairs(moments.covariance)
    tolerance = variances.max(initial=0) * dimension * np.finfo(np.float64).eps
    variances = np.where(variances > tolerance, variances, 0)[:n_components]
    trace = float(np.trace(moments.covariance))
    return WhiteningModel(
        moments.n, moments.mean, components[:, :n_components], variances, trace
    )


def is_finite(vector: Column) -> Column:
    """Check that the vector is non-null and all its elements are finite."""
    return coalesce(forall(vector, lambda x: F.abs(x * 1.0) < math.inf), lit(False))


def infer_dimension(rows: DataFrame, column: str) -> int:
    """Return the most common length of non-empty finite vectors (longest on ties), or 0 if none."""
    lengths = rows.filter(is_finite(col(column))).select(size(column).alias("length"))
    length_counts = lengths.filter(col("length") > 0).groupBy("length").count()
    return length_counts.agg(F.max(struct("count", "length"))["length"]).first()[0] or 0


def compute_moments(rows: DataFrame, column: str, dimension: int) -> Moments:
    """Compute the moments of all valid vectors of the given dimension in a single pass."""
    vectors = rows.select(
        spark_partition_id().alias("part"), col(column).alias("vector")
    )
    parts = map_batches(
        vectors, partial(_compute_partition_moments, dimension), _MOMENTS_SCHEMA
    )
    n_parts = vectors.rdd.getNumPartitions()
    fan_in = max(2, MERGE_BYTES // (8 * dimension**2 + 1))
    while n_parts > fan_in:
        n_parts = math.ceil(n_parts / fan_in)
        rekeyed = parts.withColumn("part", col("part") % n_parts)
        parts = map_groups(
            rekeyed, "part", _merge_moment_rows, _MOMENTS_SCHEMA, n_parts
        )
    empty_moments = Moments(0, np.zeros(dimension), np.zeros((dimension, dimension)))
    return _merge_moments(_moments_from_rows(parts.toArrow())) or empty_moments


def _affine_transform(
    vector: Column,
    origin: np.ndarray | float,
    weights: np.ndarray,
    bias: np.ndarray | float,
) -> Column:
    """Return ``(vector - origin) @ weights + bias``, or null for an invalid vector."""

    @arrow_udf("array<double>")
    def transform(vectors: pa.Array) -> pa.Array:
        valid, matrix = _extract_valid_vectors(vectors, len(weights))
        offsets = np.concatenate([[0], np.cumsum(valid)]) * weights.shape[1]
        values = ((matrix - origin) @ weights + bias).ravel()
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), values, mask=pa.array(~valid)
        )

    return transform(vector)


def _extract_valid_vectors(
    vectors: pa.Array, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and a matrix with one row per valid vector."""
    valid = vectors.value_lengths().fill_null(-1).to_numpy() == dimension
    values = vectors.filter(valid).flatten().to_numpy(zero_copy_only=False)
    matrix = values.astype(np.float64).reshape(valid.sum(), dimension)
    finite = np.isfinite(matrix).all(axis=1)
    valid[valid] = finite
    return valid, matrix[finite]


def _compute_partition_moments(dimension: int, batches: Batches) -> Batches:
    part, total = None, None
    for batch in batches:
        _, matrix = _extract_valid_vectors(batch["vector"], dimension)
        if len(matrix):
            part = batch["part"][0].as_py()
            batch_moments = Moments.of(matrix)
            total = total.merge(batch_moments) if total else batch_moments
    if total:
        yield _moments_to_batch(part, total)


def _merge_moment_rows(parts: pa.Table) -> Batches:
    yield _moments_to_batch(
        parts["part"][0].as_py(), _merge_moments(_moments_from_rows(parts))
    )


def _merge_moments(parts: Iterable[Moments]) -> Moments | None:
    """Merge in sorted order so that floating-point rounding does not depend on row order."""
    sorted_parts = sorted(
        parts, key=lambda moments: (moments.n, moments.mean.tobytes())
    )
    return reduce(Moments.merge, sorted_parts) if sorted_parts else None


def _moments_to_batch(part: int, total: Moments) -> pa.RecordBatch:
    values = {
        "part": part,
        "n": total.n,
        "mean": total.mean,
        "scatter": total.scatter.ravel(),
    }
    return pa.record_batch({name: [value] for name, value in values.items()})


def _moments_from_rows(parts: pa.Table) -> Iterator[Moments]:
    for n, mean, scatter in zip(
        parts["n"], parts["mean"], parts["scatter"], strict=True
    ):
        scatter_matrix = scatter.values.to_numpy().reshape(len(mean), len(mean))
        yield Moments(n.as_py(), mean.values.to_numpy(), scatter_matrix)
