"""Iterative calculations in which each step depends on the previous one, which window functions cannot express.

Spark collects each symbol's series into an array. Vectorised NumPy code then processes a whole Arrow
batch of those arrays at once, so Python never loops over symbols.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, arrow_udf, col, inline, inline_outer, size

from barflow.analytics.series import (
    convert_month_to_date,
    log_returns,
    get_monthly_prices,
    packed,
)
from barflow.cluster import register_pickle_by_value

register_pickle_by_value(__name__)

FAST_WEIGHT, SLOW_WEIGHT = 2 / 13, 2 / 27
OUTLIER_DEVIATIONS = 3
MIN_RETURNS_TO_CLIP = 12


def smoothed_midpoints(history: DataFrame) -> DataFrame:
    """Compute fast and slow exponential moving averages (EMAs) of each symbol's midpoint over its full series.

    Both are seeded with the first month's midpoint. Missing months are skipped without extra decay.
    """
    midpoints = col("series.value")
    fast_ema_udf = arrow_udf(
        lambda series: exponential_average(series, FAST_WEIGHT), "array<double>"
    )
    slow_ema_udf = arrow_udf(
        lambda series: exponential_average(series, SLOW_WEIGHT), "array<double>"
    )
    zipped = arrays_zip(
        col("series.month"), midpoints, fast_ema_udf(midpoints), slow_ema_udf(midpoints)
    )
    smoothed = packed(get_monthly_prices(history, "avg"), "avg").select(
        "symbol", zipped.alias("months")
    )
    return convert_month_to_date(
        smoothed.select(
            "symbol", inline("months").alias("month", "avg", "fast", "slow")
        )
    )


def clip_outlier_returns(history: DataFrame) -> DataFrame:
    """Find each symbol's outlier log returns by iterative sigma clipping. `flag_round` is the pass that flagged each.

    Each pass flags returns more than three standard deviations from the mean of those still unflagged. Passes repeat
    until nothing is flagged, because an extreme bad price inflates the standard deviation and masks smaller outliers.
    """
    returns = col("series.value")
    sigma_clip_udf = arrow_udf(flagging_passes, "array<int>")
    flagged = (
        packed(log_returns(history))
        .filter(size("series") >= MIN_RETURNS_TO_CLIP)
        .select(
            "symbol",
            arrays_zip(col("series.month"), returns, sigma_clip_udf(returns)).alias(
                "months"
            ),
        )
        .select(
            "symbol", inline_outer("months").alias("month", "log_return", "flag_round")
        )
    )
    return convert_month_to_date(flagged.filter(col("flag_round") > 0))


def exponential_average(series: pa.Array, weight: float) -> pa.Array:
    """Compute the EMA of every series in the batch, advancing all of them by one element per iteration."""
    values, offsets = _flatten_series(series)
    ema = values.copy()
    indices, ends = offsets[:-1] + 1, offsets[1:]
    while (is_active := indices < ends).any():
        indices = indices[is_active]
        ends = ends[is_active]
        ema[indices] = weight * values[indices] + (1 - weight) * ema[indices - 1]
        indices = indices + 1
    return pa.ListArray.from_arrays(offsets, ema)


def flagging_passes(series: pa.Array) -> pa.Array:
    """Return the sigma-clipping pass that flags each value, or 0. A series converges once a pass finds no outliers in it."""
    values, offsets = _flatten_series(series)
    series_ids = np.repeat(np.arange(len(series)), np.diff(offsets))
    flag_rounds = np.zeros(len(values), np.int32)
    remaining, iteration = np.arange(len(values)), 0
    while len(remaining):
        iteration += 1
        active_ids = series_ids[remaining]
        active_values = values[remaining]
        count = np.bincount(active_ids)[active_ids]
        deviation = (
            active_values - np.bincount(active_ids, active_values)[active_ids] / count
        )
        stddev = np.sqrt(
            np.bincount(active_ids, deviation**2)[active_ids] / np.maximum(count - 1, 1)
        )
        is_outlier = (count >= MIN_RETURNS_TO_CLIP) & (
            np.abs(deviation) > OUTLIER_DEVIATIONS * stddev
        )
        flag_rounds[remaining[is_outlier]] = iteration
        remaining = remaining[
            ~is_outlier & (np.bincount(active_ids, is_outlier)[active_ids] > 0)
        ]
    return pa.ListArray.from_arrays(offsets, flag_rounds)


def _flatten_series(series: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = series.offsets.to_numpy()
    return series.flatten().to_numpy(), (offsets - offsets[0]).astype(np.int32)
