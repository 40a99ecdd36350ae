"""Cross-sectional analytics that compare all symbols within each month.

A recent month contains nearly every symbol, so no step shuffles a whole month into one task. Only
DataFrames with one row per month, whose size is bounded by the calendar, are broadcast or collected.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    regr_intercept,
    regr_slope,
    row_number,
    signum,
    size,
    stddev_pop,
    transform,
    try_divide,
    when,
)

from barflow.analytics.series import (
    symbol_window,
    convert_month_to_date,
    log_returns,
    get_monthly_prices,
    lag_months,
    packed,
    simple_returns,
)
from barflow.cluster import checkpoint
from barflow.functions.nested import array_literal, dot, let
from barflow.operators.ordering import with_row_index

MIN_RETURNS_FOR_BETA = 12
QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

FACTOR_ITERATIONS = 10
FACTOR_RETURN_LIMIT = 0.5
LOADING_PRIOR = 0.01


def top_movers(history: DataFrame, n_symbols: int = 10) -> DataFrame:
    """Rank each month's biggest gainers and losers, breaking ties by ascending symbol.

    Spark applies the rank limit in each task before the shuffle, so few rows per month are shuffled.
    """
    monthly_return = col("value")
    moves = (
        simple_returns(history)
        .filter(monthly_return != 0)
        .withColumn("side", when(monthly_return > 0, "gain").otherwise("loss"))
    )
    rank = row_number().over(
        Window.partitionBy("month", "side").orderBy(
            F.abs(monthly_return).desc(), "symbol"
        )
    )
    ranked = moves.select(
        "month",
        "side",
        rank.alias("rank"),
        "symbol",
        monthly_return.alias("monthly_return"),
    )
    return convert_month_to_date(ranked.filter(col("rank") <= n_symbols))


def market_breadth(history: DataFrame) -> DataFrame:
    """Count each month's advancing, declining, unchanged and record-high symbols, and compute the exact median return."""
    close = col("close")
    prev_close = lag_months("close", 1)
    position = col("position")
    prior_max_close = F.max(close).over(
        symbol_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    moves = get_monthly_prices(history).select(
        "month",
        "symbol",
        (close / prev_close - 1).alias("value"),
        signum(close - prev_close).alias("direction"),
        (close > prior_max_close).alias("record"),
    )
    ordered = with_row_index(moves, ["month", "value", "symbol"])
    direction = col("direction")
    counts = ordered.groupBy("month").agg(
        count("*").alias("n_symbols"),
        count_if(direction > 0).alias("n_up"),
        count_if(direction < 0).alias("n_down"),
        count_if(direction == 0).alias("n_flat"),
        count_if("record").alias("n_records"),
        # Nulls sort first, so a month's non-null returns end at its last position.
        (2 * F.max(position) - count("value") + 1).alias("twice_middle"),
    )
    # A month with no returns matches only its last row, whose null value yields a null median.
    median_rows = ordered.select("month", "value", position).join(
        broadcast(counts), "month"
    )
    median_rows = median_rows.filter(F.abs(2 * position - col("twice_middle")) <= 1)
    return convert_month_to_date(
        median_rows.groupBy(*counts.drop("twice_middle").columns).agg(
            avg("value").alias("median_return")
        )
    )


def momentum_deciles(history: DataFrame) -> DataFrame:
    """Compute mean monthly growth by momentum decile.

    Each month, symbols are ranked by 12-1 momentum: their growth from twelve months earlier to one month earlier.
    Each decile is reported with its members' mean growth in the current month.
    """
    prev_close = lag_months("close", 1)
    signal = prev_close / lag_months("close", 12)
    growth = col("close") / prev_close
    signals = get_monthly_prices(history).select(
        "month", "symbol", signal.alias("signal"), growth.alias("growth")
    )
    ordered = with_row_index(
        signals.dropna(subset="signal"), ["month", "signal", "symbol"]
    )
    month_stats = ordered.groupBy("month").agg(
        F.min("position").alias("first_position"), count("*").alias("n_ranked")
    )
    decile = (expr("10 * (position - first_position) div n_ranked") + 1).cast("int")
    return convert_month_to_date(
        ordered.join(broadcast(month_stats), "month")
        .groupBy("month", decile.alias("decile"))
        .agg(
            count("*").alias("n_symbols"),
            F.min("signal").alias("min_signal"),
            F.max("signal").alias("max_signal"),
            avg("growth").alias("mean_growth"),
        )
    )


def approx_return_quantiles(history: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each month's return quantiles from mergeable sketches, with a relative rank error of at most 1/`accuracy`."""
    estimates = percentile_approx("value", list(QUANTILES.values()), accuracy).alias(
        "estimates"
    )
    month_stats = (
        simple_returns(history)
        .groupBy("month")
        .agg(count("*").alias("n_returns"), estimates)
    )
    quantiles = (col("estimates")[i].alias(name) for i, name in enumerate(QUANTILES))
    return convert_month_to_date(month_stats.select("month", "n_returns", *quantiles))


def market_beta(history: DataFrame) -> DataFrame:
    """Regress each symbol's log returns on the market return (the mean over all symbols) by ordinary least squares."""
    returns = log_returns(history)
    market_returns = returns.groupBy("month").agg(avg("value").alias("market"))
    regressions = (
        returns.join(broadcast(market_returns), "month")
        .groupBy("symbol")
        .agg(
            count("*").alias("n_months"),
            when(varies("market"), regr_slope("value", "market")).alias("beta"),
            when(varies("market"), regr_intercept("value", "market")).alias(
                "intercept"
            ),
            (correlation("value", "market") ** 2).alias("r_squared"),
        )
    )
    return regressions.filter(col("n_months") >= MIN_RETURNS_FOR_BETA)


def varies(column: str) -> Column:
    """Aggregate: whether the column is non-constant. Avoids variance, which rounding error can make nonzero."""
    return F.min(column) < F.max(column)


def correlation(x: str, y: str) -> Column:
    """Aggregate: the Pearson correlation, or null if either column is constant. Both must be null on the same rows."""
    return when(
        varies(x) & varies(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def common_return_factor(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit a single-factor model of returns, and return the per-symbol loadings and the monthly factors.

    Uses alternating least squares over observed returns only, so histories may differ in length.
    Each loading is derived from its symbol's row and the factors, and is never materialised. Each iteration
    is therefore a single scan that shuffles only per-month sums.
    """
    clipped_return = least(
        greatest("value", lit(-FACTOR_RETURN_LIMIT)), lit(FACTOR_RETURN_LIMIT)
    )
    return_series = checkpoint(
        packed(log_returns(history).withColumn("value", clipped_return))
    )
    loading = lit(1.0)
    for _ in range(FACTOR_ITERATIONS):
        factors = _estimate_factors(return_series.withColumn("loading", loading))
        loading = _estimate_loading(dict(factors.collect()))
    loadings = return_series.select(
        "symbol",
        size("series").cast("bigint").alias("n_returns"),
        loading.alias("loading"),
    )
    return loadings, convert_month_to_date(factors)


def _estimate_factors(return_series: DataFrame) -> DataFrame:
    loading = col("loading")
    factor = coalesce(
        try_divide(F.sum(loading * col("value")), F.sum(loading * loading)), lit(0.0)
    )
    return (
        return_series.select(loading, inline("series"))
        .groupBy("month")
        .agg(factor.alias("factor"))
    )


def _estimate_loading(factors: dict[int, float]) -> Column:
    first_month = min(factors, default=0)
    last_month = max(factors, default=0)
    factor_lookup = array_literal(
        map(factors.get, range(first_month, last_month + 1)), "double"
    )
    aligned_factors = transform(
        "series.month", lambda month: factor_lookup[month - first_month]
    )
    returns = col("series.value")
    return let(
        aligned_factors,
        lambda x: (LOADING_PRIOR + dot(x, returns)) / (LOADING_PRIOR + dot(x, x)),
    )
