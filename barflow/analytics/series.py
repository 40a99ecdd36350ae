"""Cleaned monthly series that every analysis builds on.

The stored history contains duplicate rows, mid-month labels and invalid prices. It is deduplicated to one
row per symbol and month by aggregation, so a hot symbol's rows are combined map-side before the shuffle.
The remaining rows per symbol are bounded by the calendar, so they are safe to use in a window or an array.

`month` is a month number in all of these DataFrames, and is converted to a date only in final results.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lag,
    lead,
    log,
    max_by,
    sort_array,
    struct,
    when,
)

from barflow.functions.labels import label_date, month_number, month_start
from barflow.functions.numbers import is_valid_price


def filter_valid_rows(history: DataFrame, price_col: str = "close") -> DataFrame:
    """Keep rows whose label parses as a date, added as `day`, and whose `price_col` is finite and positive."""
    return history.withColumn("day", label_date(col("week_from"))).filter(
        col("day").isNotNull() & is_valid_price(col(price_col))
    )


def get_monthly_prices(history: DataFrame, price_col: str = "close") -> DataFrame:
    """Return `symbol`, `month` and `price_col`, taking the highest price under each month's latest label."""
    daily_prices = (
        filter_valid_rows(history, price_col)
        .groupBy("symbol", "day")
        .agg(F.max(price_col).alias(price_col))
    )
    # Repartition by symbol so that this aggregation and downstream windows share one shuffle.
    by_month = daily_prices.repartition("symbol").groupBy(
        "symbol", month_number(col("day")).alias("month")
    )
    return by_month.agg(max_by(price_col, "day").alias(price_col))


def get_monthly_bars(history: DataFrame, *columns: str) -> DataFrame:
    """Return `symbol`, `month`, `close` and `columns`, all from a single row with the month's latest label.

    Ties are broken by the highest close, then by the highest values of `columns` in the order given.
    """
    by_month = filter_valid_rows(history).groupBy(
        "symbol", month_number(col("day")).alias("month")
    )
    latest = by_month.agg(F.max(struct("day", "close", *columns)).alias("bar"))
    return latest.select(
        "symbol", "month", *(f"bar.{name}" for name in ("close", *columns))
    )


def symbol_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("month")


def lag_months(value: Column | str, n_months: int) -> Column:
    """Return the symbol's `value` exactly `n_months` calendar months earlier, or null if that month is missing."""
    if n_months == 1:
        return when(
            lag("month").over(symbol_window()) == col("month") - 1,
            lag(value).over(symbol_window()),
        )
    return F.max(value).over(symbol_window().rangeBetween(-n_months, -n_months))


def lead_month(value: Column | str) -> Column:
    """Return the symbol's `value` in the next calendar month, or null if that month is missing."""
    return when(
        lead("month").over(symbol_window()) == col("month") + 1,
        lead(value).over(symbol_window()),
    )


def growth() -> Column:
    """Return the ratio of the close to the previous calendar month's close."""
    return col("close") / lag_months("close", 1)


def simple_returns(history: DataFrame) -> DataFrame:
    """Return `symbol`, `month` and the simple return as `value`, omitting months with no close in the previous month."""
    return (
        get_monthly_prices(history)
        .select("symbol", "month", (growth() - 1).alias("value"))
        .dropna(subset="value")
    )


def log_returns(history: DataFrame) -> DataFrame:
    """Like `simple_returns`, but `value` is the natural log return."""
    return (
        get_monthly_prices(history)
        .select("symbol", "month", log(growth()).alias("value"))
        .dropna(subset="value")
    )


def packed(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Collect each symbol's rows into `series`, an array of (`month`, `value`) structs sorted by month."""
    entry = struct("month", col(value_col).alias("value"))
    return df.groupBy("symbol").agg(sort_array(collect_list(entry)).alias("series"))


def convert_month_to_date(df: DataFrame) -> DataFrame:
    """Convert `month` from a month number to the date of the month's first day."""
    return df.withColumn("month", month_start(col("month")))
