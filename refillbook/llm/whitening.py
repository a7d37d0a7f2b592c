"""PCA whitening: center vectors, project onto the principal components and scale to unit variance.

Each task computes a partial Gram matrix, and Spark sums these element-wise. Only one d x d matrix
is collected to the driver, regardless of the number of vectors or tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from refillbook.llm.eigen import EPSILON, compute_eigensystem
from refillbook.llm.ragged import Ragged
from refillbook.llm.tasks import prepare_text_tasks


def prepare_valid_vectors(df: DataFrame, column: str = "embedding") -> DataFrame:
    """Drop rows with invalid vectors and zero-pad the remaining vectors to the same length.

    A vector is invalid if it is null or contains a null or non-finite element.
    """
    is_finite = F.forall(column, lambda x: F.abs(x.cast("double")) < float("inf"))
    valid_df = df.filter(is_finite)
    min_dim, max_dim = valid_df.agg(
        F.min(F.size(column)), F.max(F.size(column))
    ).first()
    if min_dim == max_dim:
        return valid_df
    zero = F.lit(0).cast(df.schema[column].dataType.elementType)
    padding = F.array_repeat(zero, max_dim - F.size(column))
    return valid_df.withColumn(column, F.concat(column, padding))


class Centroid:
    """Vector ``count`` and per-dimension ``sums``. The sums are exact for integral types."""

    def __init__(self, df: DataFrame, column: str):
        is_integral = isinstance(df.schema[column].dataType.elementType, IntegralType)
        entry = F.col("entry").cast("decimal(28,0)" if is_integral else "double")
        by_dimension = df.select(F.posexplode(column).alias("at", "entry")).groupBy(
            "at"
        )
        totals = sorted(by_dimension.agg(F.count("*"), F.sum(entry)).collect())
        self.count = max((count for _, count, _ in totals), default=0)
        self.sums = [total for _, _, total in totals]
        # Store the mean as a double plus a residual to avoid losing precision at large offsets.
        means = [Fraction(total) / self.count for total in self.sums]
        self._mean = np.array(means, np.float64)
        self._rest = np.array(
            [mean - Fraction(float(mean)) for mean in means], np.float64
        )

    def subtract_from(self, vectors: pa.Array) -> np.ndarray:
        """Return the mean-centered vectors as a matrix with one vector per row."""
        matrix = vectors.flatten().to_numpy().reshape(len(vectors), len(self.sums))
        return matrix - self._mean - self._rest


def covariance(df: DataFrame, column: str, centroid: Centroid) -> np.ndarray:
    """Compute the population covariance (divisor n), centering the vectors before multiplying."""
    dim = len(centroid.sums)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            centered = centroid.subtract_from(batch[0])
            gram += centered.T @ centered
        indices = np.flatnonzero(np.triu(gram))
        yield pa.record_batch({"cell": indices, "product": gram.ravel()[indices]})

    prepare_text_tasks(df.sparkSession)
    by_cell = (
        df.select(column)
        .mapInArrow(compute_partial_gram, "cell long, product double")
        .groupBy("cell")
    )
    indices, totals = by_cell.sum("product").toArrow().columns
    upper = np.zeros((dim, dim))
    upper.ravel()[indices.to_numpy()] = totals.to_numpy()
    return (upper + np.triu(upper, 1).T) / max(centroid.count, 1)


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening model.

    ``components`` holds unit vectors as columns, ordered by descending ``variances``.
    ``total_variance`` also includes the components that were not retained.
    """

    centre: Centroid
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return (self.variances / self.total_variance).tolist()


def fit_whitening(
    df: DataFrame, column: str, n_components: int | None = None
) -> WhiteningModel:
    """Fit a whitening model on the output of :func:`prepare_valid_vectors`, duplicates included.

    Keeps the top ``n_components``, or all by default. Zero-variance directions can't be whitened
    and are always dropped, so an empty table or a single vector yields no components. Repeated
    eigenvalues get an arbitrary orthonormal basis of their eigenspace.
    """
    centroid = Centroid(df, column)
    cov = covariance(df, column, centroid)
    eigvals, eigvecs, _ = compute_eigensystem(cov)
    rank = np.count_nonzero(eigvals > len(eigvals) * EPSILON * eigvals.max(initial=0))
    top_indices = np.arange(rank)[:n_components]
    return WhiteningModel(
        centroid, eigvecs[:, top_indices], eigvals[top_indices], cov.trace()
    )


def whiten(df: DataFrame, column: str, model: WhiteningModel) -> DataFrame:
    """Add ``whitened``, with one value per component, to :func:`prepare_valid_vectors` output.

    All rows and columns are preserved, except that an existing ``whitened`` column is overwritten.
    """
    spark = df.sparkSession
    prepare_text_tasks(spark)
    # Safe to broadcast: the matrix is at most d x d, regardless of the row count.
    projection = spark.sparkContext.broadcast(
        model.components / np.sqrt(model.variances)
    )
    centroid = model.centre

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        values = centroid.subtract_from(vectors) @ projection.value
        return Ragged(values.ravel(), np.full(len(values), values.shape[1])).to_arrow()

    return df.withColumn("whitened", project(column))


def identity_error(whitened_df: DataFrame) -> float:
    """Return the maximum absolute deviation of the ``whitened`` covariance from the identity."""
    cov = covariance(whitened_df, "whitened", Centroid(whitened_df, "whitened"))
    return float(np.abs(cov - np.eye(len(cov))).max(initial=0))
