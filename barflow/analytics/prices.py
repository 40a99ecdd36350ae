"""Per-symbol time series analytics."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    desc,
    floor,
    inline,
    last,
    lead,
    lit,
    log,
    max_by,
    min_by,
    posexplode,
    product,
    row_number,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from barflow.analytics.series import (
    symbol_window,
    convert_month_to_date,
    growth,
    get_monthly_bars,
    get_monthly_prices,
    lag_months,
    lead_month,
    filter_valid_rows,
)
from barflow.cluster import checkpoint
from barflow.functions.labels import month_start
from barflow.functions.numbers import is_valid_price, to_finite, to_volume

MIN_SPLIT = 2
MAX_SPLIT = 20
SPLIT_TOLERANCE = 0.02
MONTHS_PER_GRAIN = {"quarter": 3, "year": 12}


def latest_bars(history: DataFrame) -> DataFrame:
    """Return each symbol's latest valid bar and how many days it lags the latest bar overall."""
    bar = struct("day", "week_from", "close", "open", "high", "low", "volume", "avg")
    latest = checkpoint(
        filter_valid_rows(history)
        .groupBy("symbol")
        .agg(F.max(bar).alias("bar"))
        .select("symbol", "bar.*")
    )
    days_behind = datediff(latest.agg(F.max("day")).scalar(), "day").alias(
        "days_behind"
    )
    return latest.select(
        "symbol",
        "week_from",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "avg",
        days_behind,
    )


def fill_missing_months(history: DataFrame) -> DataFrame:
    """Forward-fill the close for missing months between each symbol's first and last month."""
    month = col("month")
    fill_end = coalesce(lead(month).over(symbol_window()) - 1, month)
    filled = (
        get_monthly_prices(history)
        .withColumn("until", fill_end)
        .select(
            "symbol",
            "close",
            posexplode(sequence(month, "until")).alias("months_carried", "month"),
        )
    )
    return convert_month_to_date(filled).select(
        "symbol", "month", "close", "months_carried"
    )


def monthly_returns(history: DataFrame) -> DataFrame:
    """Compute one-month, twelve-month and year-to-date returns for each symbol and month.

    A return is null if its exact base month is missing.
    """
    month, close = col("month"), col("close")
    preceding_window = symbol_window().rowsBetween(Window.unboundedPreceding, -1)
    last_december = last(
        when(month % 12 == 11, struct(month, close)), ignorenulls=True
    ).over(preceding_window)
    prev_year_close = when(
        last_december["month"] == month - month % 12 - 1, last_december["close"]
    )
    returns = {
        "return_1m": growth() - 1,
        "return_12m": close / lag_months(close, 12) - 1,
        "return_ytd": close / prev_year_close - 1,
    }
    return convert_month_to_date(get_monthly_prices(history).withColumns(returns))


def rolling_statistics(history: DataFrame) -> DataFrame:
    """Compute close statistics over a trailing window of twelve calendar months. Missing months shrink the window.

    `volatility` is the annualised sample standard deviation of the window's log returns.
    """
    trailing_window = symbol_window().rangeBetween(-11, 0)
    statistics = (
        get_monthly_prices(history)
        .withColumn("log_return", log(growth()))
        .select(
            "symbol",
            "month",
            count("close").over(trailing_window).cast("int").alias("n_months"),
            avg("close").over(trailing_window).alias("mean_close"),
            F.min("close").over(trailing_window).alias("min_close"),
            F.max("close").over(trailing_window).alias("max_close"),
            (stddev_samp("log_return").over(trailing_window) * math.sqrt(12)).alias(
                "volatility"
            ),
        )
    )
    return convert_month_to_date(statistics)


def rollup_bars(history: DataFrame) -> DataFrame:
    """Aggregate monthly bars into quarterly and yearly bars, ignoring non-numeric values."""
    month = col("month")
    bars = get_monthly_bars(history, "open", "high", "low", "volume").withColumns(
        {
            "high": to_finite(col("high")),
            "low": to_finite(col("low")),
            "volume": to_volume(col("volume")),
        }
    )
    periods = array(
        *(
            struct(
                lit(grain).alias("grain"),
                (month - month % n_months).alias("period_start"),
            )
            for grain, n_months in MONTHS_PER_GRAIN.items()
        )
    )
    aggregated = (
        bars.select("*", inline(periods))
        .groupBy("symbol", "grain", "period_start")
        .agg(
            min_by("open", month).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", month).alias("close"),
            F.sum("volume").alias("volume"),
            count("*").cast("int").alias("n_months"),
        )
    )
    return aggregated.withColumn("period_start", month_start(col("period_start")))


def split_adjusted_closes(history: DataFrame) -> DataFrame:
    """Detect stock splits and back-adjust earlier closes to be comparable with the latest.

    A k-for-1 split is detected when a month opens at about 1/k of the previous close, and a
    reverse split when it opens at about k times the previous close.
    """
    open_price = col("open")
    gap_ratio = col("gap")
    split = _round_split_ratio(gap_ratio)
    reverse_split = 1 / _round_split_ratio(try_divide(lit(1), gap_ratio))
    following_window = (
        Window.partitionBy("symbol")
        .orderBy(desc("month"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    adjusted = (
        get_monthly_bars(history, "open")
        .withColumn(
            "gap",
            when(
                is_valid_price(open_price),
                try_divide(lag_months("close", 1), open_price),
            ),
        )
        .withColumn("split_ratio", coalesce(split, reverse_split, lit(1.0)))
        .withColumn(
            "later_splits",
            coalesce(product("split_ratio").over(following_window), lit(1.0)),
        )
        .withColumn("adjusted_close", try_divide("close", "later_splits"))
    )
    return convert_month_to_date(adjusted).select(
        "symbol", "month", "close", "split_ratio", "adjusted_close"
    )


def _round_split_ratio(ratio: Column) -> Column:
    rounded = floor(ratio + 0.5).cast("double")
    within_tolerance = F.abs(ratio - rounded) <= SPLIT_TOLERANCE * rounded
    return when(rounded.between(MIN_SPLIT, MAX_SPLIT) & within_tolerance, rounded)


def max_drawdown(history: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery months. Ties go to the earliest month."""
    month = col("month")
    close = col("close")
    worst = col("worst")
    negated_month = (-month).alias("earliness")
    running_window = symbol_window().rowsBetween(Window.unboundedPreceding, 0)
    full_window = symbol_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    drawdown = struct(
        (1 - close / col("peak.close")).alias("drawdown"), negated_month, "peak"
    )
    is_recovered = (month > -worst["earliness"]) & (close >= worst["peak"]["close"])
    max_drawdowns = (
        get_monthly_prices(history)
        .withColumn("peak", F.max(struct(close, negated_month)).over(running_window))
        .withColumn("worst", F.max(drawdown).over(full_window))
        .groupBy("symbol", worst)
        .agg(F.min(when(is_recovered, month)).alias("recovery"))
    )
    month_columns = {
        "peak_month": -worst["peak"]["earliness"],
        "trough_month": -worst["earliness"],
        "recovery_month": col("recovery"),
    }
    return max_drawdowns.select(
        "symbol",
        worst["drawdown"].alias("drawdown"),
        *(
            when(worst["drawdown"] > 0, month_start(column)).alias(name)
            for name, column in month_columns.items()
        ),
    )


def trading_halts(history: DataFrame) -> DataFrame:
    """Find each run of consecutive calendar months in which a symbol was quoted with zero volume.

    These months repeat the last price, which understates risk until trading resumes. `return_on_resuming`
    is the next month's return, or null if that month is missing.
    """
    month = col("month")
    halted_months = (
        get_monthly_bars(history, "open", "high", "low", "volume")
        .withColumn("next_return", lead_month("close") / col("close") - 1)
        .filter(to_volume(col("volume")) == 0)
    )
    # Gaps and islands: month number minus row number is constant within a run of consecutive months.
    runs = halted_months.withColumn(
        "stretch", month - row_number().over(symbol_window())
    ).groupBy("symbol", "stretch")
    return runs.agg(
        month_start(F.min(month)).alias("first_month"),
        month_start(F.max(month)).alias("last_month"),
        count("*").cast("int").alias("n_months"),
        max_by("next_return", month).alias("return_on_resuming"),
    ).drop("stretch")
