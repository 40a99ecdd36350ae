"""Minimum covariance determinant (MCD) estimation for many cohorts at once, using only DataFrame functions.

The MCD estimate is the mean and covariance of the most tightly clustered fraction of a cohort's points. It is
found with concentration steps, or C-steps (Rousseeuw and Van Driessen, 1999): compute each point's distance from
the current estimate, then refit on the nearest points, which lowers the determinant. Every start gets two
C-steps, and the best candidates are iterated to convergence.

Each C-step is a single aggregation. Points are aggregated into narrow distance bins and only the bins are ranked,
so no cohort is sorted or collected, however large. Estimates stay in a DataFrame, and matrices are inverted in SQL.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from barflow.cluster import materialize
from barflow.operators.skew import KeyCensus, balanced_join

REWEIGHTING_QUANTILE = 0.975

_BANDS_PER_DOUBLING = 16
_TRIAL_STEPS, _FINALISTS = 2, 2
_POOL_SLOTS = 256
# Each point is joined to every start, so a task can handle far fewer points than ordinary rows.
_POINTS_PER_CHUNK = 1000
_NORMAL_IQR = 1.349


def chi_square_cdf(x: float, n_dimensions: int) -> float:
    """Return the probability that a normally distributed point has a squared Mahalanobis distance below `x`."""
    shape, half_x = n_dimensions / 2, x / 2
    indices = range(100 + 2 * int(x))
    return math.fsum(
        math.exp((shape + n) * math.log(half_x) - half_x - math.lgamma(shape + n + 1))
        for n in indices
    )


def chi_square_quantile(probability: float, n_dimensions: int) -> float:
    """Invert `chi_square_cdf` by bisection."""
    low, high = 0.0, 200.0 + 10 * n_dimensions
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, n_dimensions) < probability
            else (low, middle)
        )
    return high


@dataclass(frozen=True)
class RobustCovariance:
    """MCD estimator for points with one dimension per entry of `floors`, fitted on a `support` fraction of each cohort.

    Each floor is squared and added to its dimension's variance. Without this regularization, a cohort of mostly
    identical points would have a zero determinant, and any deviation an infinite distance. The search is
    initialized from the medians and from `n_starts` small hash-sampled subsets, and stops when no log-determinant
    decreases by more than `tolerance`. It may converge to a local minimum. Large, tight clusters of outliers close
    to the inliers require more starts.
    """

    floors: Sequence[float]
    support: float = 0.6
    n_starts: int = 16
    tolerance: float = 0.01

    def __post_init__(self):
        if (
            not 0.5 <= self.support < 1
            or min(*self.floors, self.n_starts, self.tolerance) <= 0
        ):
            raise ValueError(
                "support must be at least 0.5 and below 1, and all other settings positive"
            )

    def fit(self, points: DataFrame) -> DataFrame:
        """Estimate `centre`, `precision` (row-major) and `log_determinant` per `cohort` from the `point` column.

        Both input columns must be non-null, and `points` should be materialized because every step scans it.
        The standard reweighting step is applied last: the raw MCD estimate is refitted on all of its inliers.
        """
        census = KeyCensus.of(
            points, on=["cohort"], min_rows_per_piece=_POINTS_PER_CHUNK
        )
        joined = balanced_join(
            points, self.tightest(points, census), ["cohort"], census=census
        )
        inliers = joined.filter(
            f"{self.squared_distance} <= {chi_square_quantile(REWEIGHTING_QUANTILE, self._width)}"
        )
        moments = inliers.groupBy("cohort", "start", "centre").agg(*self._moments())
        return materialize(self._estimates(moments, REWEIGHTING_QUANTILE).drop("start"))

    def tightest(self, points: DataFrame, census: KeyCensus) -> DataFrame:
        """Return the minimum-determinant estimate for each cohort. Every C-step of every start uses all points."""
        candidates = materialize(
            self._median_starts(points).unionByName(self._drawn_starts(points))
        )
        for _ in range(_TRIAL_STEPS):
            candidates = materialize(self._concentrate(points, candidates, census))
        history = active = materialize(_select_best_estimates(candidates, _FINALISTS))
        while not active.isEmpty():
            previous = active.select(
                "cohort", "start", col("log_determinant").alias("before")
            )
            updated = materialize(
                self._concentrate(points, active, census).join(
                    previous, ["cohort", "start"]
                )
            )
            active = updated.filter(
                col("log_determinant") < col("before") - self.tolerance
            ).drop("before")
            history = history.unionByName(updated.drop("before"))
        return materialize(_select_best_estimates(history, 1))

    @property
    def squared_distance(self) -> str:
        """SQL expression for the squared Mahalanobis distance of `point` from the estimate in the same row."""
        return " + ".join(
            f"{1 if i == j else 2} * precision[{i * self._width + j}] * {_centred_coordinate_sql(i)} * {_centred_coordinate_sql(j)}"
            for i, j in self._pairs
        )

    @property
    def contributions(self) -> str:
        """SQL expression for the array of per-dimension contributions, which sum to `squared_distance`."""
        dims = range(self._width)
        row_dots = (
            " + ".join(
                f"precision[{i * self._width + j}] * {_centred_coordinate_sql(j)}"
                for j in dims
            )
            for i in dims
        )
        return f"array({', '.join(f'{_centred_coordinate_sql(i)} * ({row_dot})' for i, row_dot in enumerate(row_dots))})"

    @property
    def _width(self) -> int:
        return len(self.floors)

    @property
    def _pairs(self) -> list[tuple[int, int]]:
        return list(combinations_with_replacement(range(self._width), 2))

    def _median_starts(self, points: DataFrame) -> DataFrame:
        quartiles = ", ".join(
            f"percentile_approx(point[{i}], array(0.25, 0.5, 0.75))"
            for i in range(self._width)
        )
        variances = [
            (
                f"pow((quartiles[{i}][2] - quartiles[{i}][0]) / {_NORMAL_IQR}, 2)"
                if i == j
                else "0D"
            )
            for i, j in product(range(self._width), repeat=2)
        ]
        stats = points.groupBy("cohort").agg(
            lit(0).alias("start"), expr(f"array({quartiles}) AS quartiles")
        )
        return self._inverted(
            stats, [f"quartiles[{i}][1]" for i in range(self._width)], variances
        )

    def _drawn_starts(self, points: DataFrame) -> DataFrame:
        """Build initial estimates from the smallest subsets that span the space, so one is likely outlier-free."""
        point_hash = xxhash64("point")
        pool = points.groupBy("cohort", pmod(point_hash, lit(_POOL_SLOTS))).agg(
            min_by("point", point_hash).alias("point")
        )
        starts = pool.select(
            "cohort",
            "point",
            explode(sequence(lit(1), lit(self.n_starts))).alias("start"),
        )
        rank = row_number().over(
            Window.partitionBy("cohort", "start").orderBy(xxhash64("start", "point"))
        )
        subsets = starts.withColumn("turn", rank).filter(col("turn") <= self._width + 1)
        from_origin = subsets.withColumn("centre", lit([0.0] * self._width))
        return self._estimates(
            from_origin.groupBy("cohort", "start", "centre").agg(*self._moments()),
            self.support,
        )

    def _concentrate(
        self, points: DataFrame, estimates: DataFrame, census: KeyCensus
    ) -> DataFrame:
        """Run one C-step, refitting on the nearest points. Points in the cutoff bin share the remaining weight."""
        joined = balanced_join(points, estimates, ["cohort"], census=census)
        bin_id = expr(
            f"floor({_BANDS_PER_DOUBLING} * log2(greatest({self.squared_distance}, 1e-9)))"
        ).alias("band")
        bins = joined.groupBy("cohort", "start", "centre", bin_id).agg(*self._moments())

        window = Window.partitionBy("cohort", "start")
        n_points = col("n")
        n_remaining = self.support * F.sum(n_points).over(window) - (
            F.sum(n_points).over(window.orderBy("band")) - n_points
        )
        nearest = bins.withColumn(
            "weight", least(lit(1.0), n_remaining / n_points)
        ).filter("weight > 0")
        weighted_sums = (
            expr(f"sum(weight * {name})").alias(name) for name in bins.columns[4:]
        )
        return self._estimates(
            nearest.groupBy("cohort", "start", "centre").agg(*weighted_sums),
            self.support,
        )

    def _moments(self) -> list:
        """Return aggregates for the count, and the sums and cross-products of deviations from the current centre."""
        terms = {"n": "1D"} | {
            f"sum_{i}": _centred_coordinate_sql(i) for i in range(self._width)
        }
        terms |= {
            f"sum_{i}_{j}": f"{_centred_coordinate_sql(i)} * {_centred_coordinate_sql(j)}"
            for i, j in self._pairs
        }
        return [expr(f"sum({term}) AS {name}") for name, term in terms.items()]

    def _estimates(self, moments: DataFrame, fraction: float) -> DataFrame:
        """Build estimates from moments, correcting the covariance for a normal truncated to its nearest `fraction`."""
        consistency_factor = fraction / chi_square_cdf(
            chi_square_quantile(fraction, self._width), self._width + 2
        )
        covariance = [
            f"{consistency_factor}D * (sum_{min(i, j)}_{max(i, j)} / n - sum_{i} * sum_{j} / (n * n))"
            for i, j in product(range(self._width), repeat=2)
        ]
        return self._inverted(
            moments,
            [f"centre[{i}] + sum_{i} / n" for i in range(self._width)],
            covariance,
        )

    def _inverted(
        self, rows: DataFrame, centre: list[str], covariance: list[str]
    ) -> DataFrame:
        """Invert the covariance with the sweep operator, which yields -inverse. The pivots give the determinant."""
        n_dims = self._width
        regularized = [
            f"{entry} + {self.floors[i] ** 2}D" if i == j else entry
            for entry, (i, j) in zip(covariance, product(range(n_dims), repeat=2))
        ]
        pivot = f"swept.cells[k * {n_dims + 1}]"
        row = f"int(at div {n_dims})"
        column = f"(at % {n_dims})"
        sweep = f"""
            aggregate(
                sequence(0, {n_dims - 1}),
                named_struct('cells', array({", ".join(regularized)}), 'log_determinant', 0D),
                (swept, k) -> named_struct(
                    'cells', transform(swept.cells, (cell, at) -> CASE
                        WHEN {row} = k AND {column} = k THEN -1 / {pivot}
                        WHEN {row} = k OR {column} = k THEN cell / {pivot}
                        ELSE cell - swept.cells[{row} * {n_dims} + k] * swept.cells[k * {n_dims} + {column}] / {pivot}
                        END),
                    'log_determinant', swept.log_determinant + ln({pivot})))"""
        swept = rows.selectExpr(
            "cohort",
            "start",
            f"array({', '.join(centre)}) AS centre",
            f"{sweep} AS result",
        )
        precision = "transform(result.cells, cell -> -cell) AS precision"
        return swept.selectExpr(
            "cohort", "start", "centre", precision, "result.log_determinant"
        )


def _select_best_estimates(estimates: DataFrame, top_k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("cohort").orderBy("log_determinant", "start")
    )
    return (
        estimates.withColumn("place", rank).filter(col("place") <= top_k).drop("place")
    )


def _centred_coordinate_sql(coordinate: int) -> str:
    return f"(point[{coordinate}] - centre[{coordinate}])"
