"""PCA whitening: project embeddings onto their principal axes and scale each axis to unit variance.

The covariance is computed with the polarisation identity. Vectors are quantised to integers, so the centred
sums of squares of each dimension, and of each pairwise sum of dimensions, are exact. Var(a + b) - Var(a) - Var(b)
then gives twice the covariance of a and b with no cancellation error, regardless of the vectors' distance from
the origin or the order in which tasks finish. Each entry is rounded once, just before the eigendecomposition.

Only distinct vectors are shuffled, and the driver collects one number per pair of dimensions.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, forall, lit, size, struct

from barflow.cluster import materialize
from barflow.llm.arrays import build_list_array

MAX_COORDINATE = 2**61

_LIMB_BITS = 62
_ENTRIES_PER_BATCH = 1 << 16
_DEVIATION_TYPE = pa.decimal128(38, 0)
_ARRAY_ELEMENT_TYPES = {
    "sums": _DEVIATION_TYPE,
    "covariance": pa.float64(),
    "variances": pa.float64(),
    "axes": pa.float64(),
}


def quantise(
    embeddings: DataFrame, scale: float, column: str = "embedding"
) -> DataFrame:
    """Quantise embeddings, returning `vec_id` and `vector`: each entry cast to double, times `scale`, floored.

    A row is dropped if its embedding is null, or has an entry that is null, non-finite or at least
    `MAX_COORDINATE` in magnitude after scaling.
    """
    scaled = F.transform(column, lambda entry: entry.cast("double") * scale)
    is_valid = forall(scaled, lambda entry: F.abs(entry) < float(MAX_COORDINATE))
    return embeddings.filter(is_valid).select(
        "vec_id", F.transform(scaled, lambda x: floor(x)).alias("vector")
    )


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted on `n_vectors` distinct vectors with per-dimension totals `sums`.

    `axes` has one unit column for each of the `variances`, which are in descending order. Each axis is signed so
    that its largest-magnitude entry is positive. `identity_error` is the maximum absolute difference between the
    covariance of the whitened training vectors and the identity matrix.
    """

    n_vectors: int
    sums: np.ndarray
    covariance: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    identity_error: float = 0.0

    @classmethod
    def fit(cls, vectors: DataFrame, n_components: int | None = None) -> "Whitening":
        """Fit the top `n_components` axes (default: all) of the integer `vector` column, using population covariance.

        Vectors are deduplicated so that a frequently repeated document cannot bias the axes. Only vectors of the
        most common length are used, with ties going to the longer one. Vectors that are null, empty or contain a
        null are skipped. Zero-variance axes cannot be scaled and are dropped, so an empty table or a single vector
        gives a model with no axes. Axes of equal variance form an arbitrary basis of their subspace.
        """
        length_counts = (
            vectors.filter(size("vector") > 0)
            .groupBy(size("vector").alias("length"))
            .count()
        )
        n_dims = length_counts.agg(F.max(struct("count", "length"))["length"]).first()[
            0
        ]
        if n_dims:
            distinct_vectors = materialize(
                _filter_complete_vectors(vectors, n_dims).select("vector").distinct()
            )
            *sums, n_vectors = _sum_exact(
                distinct_vectors, n_dims, n_dims + 1, _sums_and_count
            )
        if not n_dims or not n_vectors:
            return cls(
                0, np.zeros(0, object), np.zeros((0, 0)), np.zeros(0), np.zeros((0, 0))
            )

        sums = np.array(sums, object)
        covariance = _polarised_covariance(distinct_vectors, n_vectors, sums)
        variances, axes = np.linalg.eigh(covariance)
        top_idx = np.flatnonzero(
            variances > variances[-1] * n_dims * np.finfo(float).eps
        )[::-1][:n_components]
        axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(n_dims)])
        model = cls(n_vectors, sums, covariance, variances[top_idx], axes[:, top_idx])
        return (
            replace(model, identity_error=model._measure(distinct_vectors))
            if len(top_idx)
            else model
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a saved model with no loss of precision."""
        row = spark.read.parquet(path).first()
        sums = np.array([int(total) for total in row.sums], object)
        variances = np.array(row.variances)
        covariance = np.reshape(row.covariance, (len(sums), len(sums)))
        axes = np.reshape(row.axes, (len(sums), len(variances)))
        return cls(row.n_vectors, sums, covariance, variances, axes, row.identity_error)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory so that later batches and queries can use the same projection."""
        arrays = {
            name: pa.array([getattr(self, name).ravel()], pa.list_(dtype))
            for name, dtype in _ARRAY_ELEMENT_TYPES.items()
        }
        table = pa.table(
            {"n_vectors": [self.n_vectors], "identity_error": [self.identity_error]}
            | arrays
        )
        spark.createDataFrame(table).write.parquet(path)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / np.trace(self.covariance)

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Return `vec_id`, `whitened` and `deviation` for each row whose `vector` has the model's length and no nulls.

        `whitened` has one value per axis. `deviation` is the exact squared distance from the mean, times
        `n_vectors` squared, or null if it exceeds 38 digits. Duplicate rows and null ids are kept, and other
        columns are ignored.
        """
        n_dims, n_axes = self.axes.shape

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = _to_matrix(batch, n_dims)
                whitened = build_list_array(
                    self._whitened(rows).ravel(), np.arange(len(rows) + 1) * n_axes
                )
                yield pa.record_batch(
                    {
                        "vec_id": batch["vec_id"],
                        "whitened": whitened,
                        "deviation": self._deviations(rows),
                    }
                )

        valid_vectors = (
            _filter_complete_vectors(vectors, n_dims)
            .filter(lit(self.n_vectors > 0))
            .select("vec_id", "vector")
        )
        id_type = vectors.schema["vec_id"].dataType.simpleString()
        return valid_vectors.mapInArrow(
            whiten,
            f"vec_id {id_type}, whitened array<double>, deviation decimal(38, 0)",
        )

    def _whitened(self, rows: np.ndarray) -> np.ndarray:
        int_mean, remainders = _integer_mean(self.sums, self.n_vectors)
        centred = (rows - int_mean) - (remainders / self.n_vectors).astype(float)
        return centred @ (self.axes / np.sqrt(self.variances))

    def _deviations(self, rows: np.ndarray) -> pa.Array:
        int_mean, remainders = _integer_mean(self.sums, self.n_vectors)
        centred = rows - int_mean
        centred = _with_room(
            centred, (self.n_vectors * (_max_abs(centred) + 1)) ** 2 * len(int_mean)
        )
        scaled = centred * self.n_vectors - remainders.astype(centred.dtype)
        squared_norms = (scaled * scaled).sum(axis=1).tolist()
        return pa.array(
            [
                total if total < 10**_DEVIATION_TYPE.precision else None
                for total in squared_norms
            ],
            _DEVIATION_TYPE,
        )

    def _measure(self, distinct_vectors: DataFrame) -> float:
        """Whiten the training vectors and return the maximum absolute error of their covariance from the identity."""
        n_dims, n_axes = self.axes.shape

        def compute_gram_matrix(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            gram = np.zeros((n_axes, n_axes))
            for batch in batches:
                whitened = self._whitened(_to_matrix(batch, n_dims))
                gram += whitened.T @ whitened
            yield pa.record_batch(
                {"cell": np.arange(gram.size), "product": gram.ravel()}
            )

        cells = distinct_vectors.mapInArrow(
            compute_gram_matrix, "cell long, product double"
        ).groupBy("cell")
        on_diagonal = (col("cell") % (n_axes + 1) == 0).cast("int")
        errors = cells.agg(
            F.abs(F.sum("product") / self.n_vectors - on_diagonal).alias("error")
        )
        return errors.agg(F.max("error")).first()[0]


def _polarised_covariance(
    distinct_vectors: DataFrame, n_vectors: int, sums: np.ndarray
) -> np.ndarray:
    n_dims = len(sums)
    int_mean, remainders = _integer_mean(sums, n_vectors)
    i, j = np.triu_indices(n_dims, 1)

    def sum_squares(rows: np.ndarray) -> np.ndarray:
        centred = rows - int_mean
        centred = np.ascontiguousarray(
            _with_room(centred, (2 * _max_abs(centred)) ** 2 * len(centred)).T
        )
        pair_squares = (
            np.square(centred[dim] + centred[dim + 1 :]).sum(axis=1)
            for dim in range(n_dims - 1)
        )
        return np.concatenate([np.square(centred).sum(axis=1), *pair_squares])

    # Tasks centre on the integer part of the mean. Correcting for the remainder gives exactly n^2 times each variance.
    totals = np.array(
        _sum_exact(distinct_vectors, n_dims, n_dims + len(i), sum_squares), object
    )
    dim_vars = n_vectors * totals[:n_dims] - remainders**2
    pair_vars = n_vectors * totals[n_dims:] - (remainders[i] + remainders[j]) ** 2
    covariance = np.diag((dim_vars / n_vectors**2).astype(float))
    covariance[i, j] = covariance[j, i] = (pair_vars - dim_vars[i] - dim_vars[j]) / (
        2 * n_vectors**2
    )
    return covariance


def _sum_exact(
    vectors: DataFrame,
    n_dims: int,
    n_totals: int,
    aggregate_fn: Callable[[np.ndarray], np.ndarray],
) -> list[int]:
    """Sum the integers `aggregate_fn` returns for each chunk of rows, splitting them into limbs to avoid overflow."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_totals, object)
        chunk_size = max(256, _ENTRIES_PER_BATCH // n_dims)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                totals += aggregate_fn(
                    _to_matrix(batch.slice(start, chunk_size), n_dims)
                ).astype(object)
        signs = np.sign(totals)
        magnitudes = np.abs(totals)
        for shift in range(0, magnitudes.max().bit_length(), _LIMB_BITS):
            limbs = (signs * ((magnitudes >> shift) % 2**_LIMB_BITS)).astype(np.int64)
            yield pa.record_batch(
                {
                    "place": np.arange(n_totals),
                    "shift": np.full(n_totals, shift),
                    "limb": limbs,
                }
            )

    limbs = vectors.mapInArrow(
        sum_partition, "place long, shift long, limb long"
    ).groupBy("place", "shift")
    limb_sums = limbs.agg(F.sum(col("limb").cast("decimal(28, 0)"))).toArrow()
    totals = [0] * n_totals
    for idx, shift, limb in zip(*limb_sums.to_pydict().values()):
        totals[idx] += int(limb) << shift
    return totals


def _sums_and_count(rows: np.ndarray) -> np.ndarray:
    return np.append(
        _with_room(rows, _max_abs(rows) * len(rows)).sum(axis=0), len(rows)
    )


def _filter_complete_vectors(vectors: DataFrame, n_dims: int) -> DataFrame:
    return vectors.filter(
        (size("vector") == n_dims) & forall("vector", lambda entry: entry.isNotNull())
    )


def _to_matrix(batch: pa.RecordBatch, n_dims: int) -> np.ndarray:
    return (
        batch["vector"]
        .flatten()
        .to_numpy()
        .astype(np.int64, copy=False)
        .reshape(len(batch), n_dims)
    )


def _integer_mean(sums: np.ndarray, n_vectors: int) -> tuple[np.ndarray, np.ndarray]:
    return (sums // n_vectors).astype(np.int64), sums % n_vectors


def _max_abs(values: np.ndarray) -> int:
    return int(np.abs(values).max(initial=0))


def _with_room(values: np.ndarray, bound: int) -> np.ndarray:
    """Upcast to arbitrary-precision Python integers if a result as large as `bound` would overflow int64."""
    return values if bound < 2**63 else values.astype(object)
