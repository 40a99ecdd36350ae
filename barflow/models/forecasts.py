"""One-month-ahead forecasts per symbol, backtested on the last year.

Each example holds a symbol's features at the end of one month, computed from that month and earlier
ones only, and `month` is the following (target) month. The test set covers the twelve months before
the history's latest month, which is still incomplete. Models train only on months before the test set.
"""

import logging
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, exp, lit, signum, when

from barflow.analytics.series import (
    symbol_window,
    convert_month_to_date,
    growth,
    get_monthly_bars,
    get_monthly_prices,
    lag_months,
    lead_month,
)
from barflow.cluster import materialize
from barflow.functions.nested import array_literal, dot
from barflow.functions.numbers import is_valid_price, to_finite, to_volume

log = logging.getLogger(__name__)

TEST_MONTHS = 12
LARGE_RISE, LARGE_FALL = 1.1, 0.9

# Feed errors and stock splits would dominate any average, so log changes in features are clipped to this magnitude.
_MAX_ABS_CHANGE = 0.4
# Typical monthly log range and absolute log return, used as defaults for symbols with no observations yet.
_TYPICAL_RANGE, _TYPICAL_MOVE = 0.12, 0.05


def forecast_volume(history: DataFrame) -> DataFrame:
    """Forecast log volume for each test month, returning the `actual`, `previous` and `predicted` values.

    Volume is mean-reverting, so a linear model estimates the rate of reversion to its trailing means.
    """
    level = col("previous")
    log_volume = F.log(to_volume(col("volume")))
    monthly_df = get_monthly_bars(history, "open", "high", "low", "volume").withColumn(
        "previous", log_volume
    )
    features = {
        f"gap_to_mean_{span}": _trailing_mean(level, span) - level
        for span in (3, 12, None)
    }
    change = lead_month(level) - level
    splits = _DatasetSplits(
        monthly_df, features, change, previous=level, actual=lead_month(level)
    )

    if splits.can_be_fitted():
        model = LinearRegression(regParam=0.001, solver="normal").fit(splits.training)
        log.info("volume model: %s", dict(zip(features, model.coefficients)))
        scored_df = model.transform(splits.test)
    else:
        scored_df = splits.test.withColumn("prediction", lit(splits.mean_label or 0.0))
    return convert_month_to_date(
        scored_df.select(
            "symbol",
            "month",
            "actual",
            level,
            (level + col("prediction")).alias("predicted"),
        )
    )


def predict_large_moves(history: DataFrame) -> DataFrame:
    """Predict the `probability` that a test month's close differs from the previous close by more than 10%.

    Volatility is persistent, so the features are past absolute returns and past high-low ranges.
    The ranges capture volatility even when the history is short.
    """
    high = to_finite(col("high"))
    low = to_finite(col("low"))
    monthly_df = get_monthly_bars(history, "high", "low").withColumns(
        {
            "range": when(
                is_valid_price(high) & is_valid_price(low),
                F.abs(_clip_change(F.log(high / low))),
            ),
            "move": F.abs(_clip_change(F.log(growth()))),
        }
    )
    defaults = {"range": _TYPICAL_RANGE, "move": _TYPICAL_MOVE}
    features = {
        f"{name}_{span}": F.log(
            coalesce(_trailing_mean(col(name), span), lit(default)) + default / 10
        )
        for name, default in defaults.items()
        for span in (3, 12, None)
    }
    is_large_move = ~(lead_month("close") / col("close")).between(
        LARGE_FALL, LARGE_RISE
    )
    splits = _DatasetSplits(monthly_df, features, is_large_move)
    scored_df = _with_probability(splits, splits.test)
    return convert_month_to_date(
        scored_df.select(
            "symbol",
            "month",
            col("label").cast("boolean").alias("large_move"),
            "probability",
        )
    )


def predict_next_direction(history: DataFrame) -> DataFrame:
    """Predict the probability that a month closes above the previous one, using trend and reversal features.

    Each symbol has a row per test month, where `went_up` is the actual outcome, and one for the month
    after the latest, where it is null. Prices are close to a random walk: check the test rows before
    trusting the forecasts, and expect accuracy little better than chance.
    """
    close, change = col("close"), col("change")
    monthly_df = get_monthly_prices(history).withColumn(
        "change", _clip_change(F.log(growth()))
    )
    features = {
        f"trend_{span}": _trailing_mean(change, span) for span in (1, 3, 12, None)
    } | {
        "share_of_rises": _trailing_mean(signum(change), 12),
        "below_high": _clip_change(
            F.log(close / F.max(close).over(symbol_window().rangeBetween(-11, 0)))
        ),
        "year_ago": lag_months(change, 11),
    }
    splits = _DatasetSplits(monthly_df, features, lead_month(close) > close)
    scored_df = _with_probability(splits, splits.test.unionByName(splits.upcoming))
    return convert_month_to_date(
        scored_df.select(
            "symbol",
            "month",
            col("probability").alias("probability_up"),
            (col("probability") > 0.5).alias("predicted_up"),
            col("label").cast("boolean").alias("went_up"),
        )
    )


class _DatasetSplits:
    """Features and labels, materialized once and split chronologically into `training`, `test` and `upcoming`."""

    def __init__(
        self,
        monthly_df: DataFrame,
        features: Mapping[str, Column],
        label: Column,
        **extra: Column,
    ):
        month = col("month")
        examples_df = materialize(
            monthly_df.select(
                "symbol",
                (month + 1).alias("month"),
                label.cast("double").alias("label"),
                *(
                    coalesce(value, lit(0.0)).alias(name)
                    for name, value in features.items()
                ),
                *(value.alias(name) for name, value in extra.items()),
            )
        )
        latest_month = (examples_df.agg(F.max(month)).first()[0] or 1) - 1
        assembled_df = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(examples_df)
        labelled_df = assembled_df.filter(col("label").isNotNull())
        self.training = labelled_df.filter(month < latest_month - TEST_MONTHS)
        self.test = labelled_df.filter(
            month.between(latest_month - TEST_MONTHS, latest_month - 1)
        )
        self.upcoming = assembled_df.filter(month > latest_month)

    def can_be_fitted(self) -> bool:
        """Return whether the training labels vary. The models are regularised, so no minimum sample size applies."""
        summary_df = self.training.agg(
            count("*"), avg("label"), F.min("label") < F.max("label")
        )
        self.n_training, self.mean_label, labels_differ = summary_df.first()
        if not labels_differ:
            log.warning(
                "the %d training rows all have the same label, so the forecast is a constant",
                self.n_training,
            )
        return bool(labels_differ)


def _with_probability(splits: _DatasetSplits, rows: DataFrame) -> DataFrame:
    if not splits.can_be_fitted():
        n_positive = splits.n_training * (splits.mean_label or 0)
        return rows.withColumn(
            "probability", lit((n_positive + 1) / (splits.n_training + 2))
        )
    model = LogisticRegression(regParam=0.02, maxIter=20, tol=1e-4).fit(splits.training)
    # Score manually: the model references its session, which is not serializable once any job has observed metrics in it.
    weights = array_literal(model.coefficients.toArray().tolist(), "double")
    log_odds = model.intercept + dot(vector_to_array(col("features")), weights)
    return rows.withColumn("probability", 1 / (1 + exp(-log_odds)))


def _trailing_mean(value: Column, n_months: int | None) -> Column:
    """Return the mean over the trailing `n_months` calendar months, including the current one, or all of them if None."""
    start = Window.unboundedPreceding if n_months is None else 1 - n_months
    return avg(value).over(symbol_window().rangeBetween(start, 0))


def _clip_change(change: Column) -> Column:
    return (
        when(change > _MAX_ABS_CHANGE, _MAX_ABS_CHANGE)
        .when(change < -_MAX_ABS_CHANGE, -_MAX_ABS_CHANGE)
        .otherwise(change)
    )
