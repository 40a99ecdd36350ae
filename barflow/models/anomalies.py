"""Anomaly scoring: estimate how likely each stored bar is to be a feed error."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    percentile,
    percentile_approx,
    when,
)

from barflow.analytics.series import symbol_window, get_monthly_bars
from barflow.cluster import materialize
from barflow.functions.labels import month_number
from barflow.functions.numbers import is_finite
from barflow.operators.skew import balanced_join
from barflow.reports.history import plausibility_rules, with_typed_columns

# A bar this many robust standard deviations from its symbol's baseline scores 0.5.
SCORE_MIDPOINT_DEVIATIONS = 10.0
# Months of history at which a symbol's own spread and the market spread are weighted equally.
PRIOR_MONTHS = 6

_FEATURES = ("move", "range", "activity", "jump")
_NORMAL_IQR = 1.349
# Floor the spread so that normal moves in low-variance features, such as the close-to-open gap, are not flagged.
_MIN_SPREAD = 0.05


def score_suspect_bars(history: DataFrame) -> DataFrame:
    """Add an anomaly `score` from 0 (normal) to 1 (certainly wrong) and its main `reason` to every stored row.

    Rows that violate a plausibility rule score 1. All others are compared with their symbol's baseline,
    which uses medians and quartiles to stay robust to the errors themselves. The features are
    `move` (open to close), `range` (low to high), trading `activity`, and `jump` (the gap from both
    adjacent months). A stock split creates a gap on only one side, so it scores low.
    Months with no trading also score low.
    """
    baselines = materialize(_compute_baselines(history))
    market_spreads = baselines.agg(
        *(percentile_approx(f"{name}_spread", 0.5, 1000) for name in _FEATURES)
    ).first()
    violated_rule = coalesce(
        *(when(is_violated, rule) for rule, is_violated in plausibility_rules().items())
    )
    bars = with_typed_columns(history).withColumns(
        {"month": month_number(col("day")), "broken_rule": violated_rule}
    )

    symbol_weight = col("n_months") / (col("n_months") + PRIOR_MONTHS)
    deviations = {}
    for name, market_spread in zip(_FEATURES, market_spreads):
        spread = symbol_weight * col(f"{name}_spread") + (1 - symbol_weight) * (
            market_spread or 0.0
        )
        deviations[name] = F.abs(col(name) - col(f"{name}_median")) / greatest(
            spread, lit(_MIN_SPREAD)
        )
    deviations_df = _with_features(
        balanced_join(bars, baselines, ["symbol", "month"], "left")
    ).withColumns(deviations)

    max_deviation = col("worst")
    odds = (max_deviation / SCORE_MIDPOINT_DEVIATIONS) ** 4
    return deviations_df.withColumn("worst", greatest(*_FEATURES, lit(0.0))).select(
        *history.columns,
        when(col("broken_rule").isNull(), 1 - 1 / (1 + odds))
        .otherwise(1.0)
        .alias("score"),
        coalesce(
            "broken_rule",
            *(when(col(name) == max_deviation, name) for name in _FEATURES),
        ).alias("reason"),
    )


def _with_features(bars: DataFrame) -> DataFrame:
    """Add log-scale features, which are comparable across price levels. Features that cannot be computed are null."""

    def log_ratio(start: str, end: str) -> Column:
        return log(end) - log(start)

    features = {
        "move": log_ratio("open", "close"),
        "range": log_ratio("low_price", "high_price"),
        "activity": log("shares"),
        "jump": least(
            F.abs(log_ratio("previous_close", "open")),
            F.abs(log_ratio("close", "next_open")),
        ),
    }
    return bars.withColumns(features).withColumns(
        {name: when(is_finite(col(name)), col(name)) for name in features}
    )


def _compute_baselines(history: DataFrame) -> DataFrame:
    """Return the adjacent prices for each symbol and month, plus the symbol's median and spread of each feature."""
    full_window = symbol_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    adjacent_prices = {
        "previous_close": lag("close").over(symbol_window()),
        "next_open": lead("open").over(symbol_window()),
    }
    monthly_bars = with_typed_columns(
        get_monthly_bars(history, "open", "high", "low", "volume", "week_from")
    )
    quartiles = {
        name: percentile(name, [0.25, 0.5, 0.75]).over(full_window)
        for name in _FEATURES
    }
    baseline_cols = [count("*").over(full_window).alias("n_months")]
    for name in _FEATURES:
        q1, median, q3 = (col(name)[i] for i in range(3))
        spread = (q3 - q1) / _NORMAL_IQR
        baseline_cols += [
            median.alias(f"{name}_median"),
            spread.alias(f"{name}_spread"),
        ]
    quartiles_df = _with_features(
        monthly_bars.withColumns(adjacent_prices)
    ).withColumns(quartiles)
    return quartiles_df.select("symbol", "month", *adjacent_prices, *baseline_cols)
