"""Trading rule backtests. Each symbol's monthly series is small, so it is simulated as an array in a single row."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    greatest,
    inline,
    lit,
    product,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from barflow.analytics.series import symbol_window, get_monthly_prices
from barflow.functions.labels import month_start

BREAKOUT_MONTHS = 6
STOP_SHARE = 0.85
KEPT_PER_ORDER = 0.999

_TRADES_SCHEMA = "array<struct<entry_month: int, entry_close: double, exit_month: int, exit_close: double, peak: double>>"


def breakout_trades(
    history_df: DataFrame,
    lookback: int = BREAKOUT_MONTHS,
    stop_ratio: float = STOP_SHARE,
    fee_multiplier: float = KEPT_PER_ORDER,
) -> DataFrame:
    """Backtest a breakout strategy with a trailing stop, returning one row per trade.

    Buy when the close exceeds the previous `lookback` closes, and sell at the first close below `stop_ratio`
    times the peak since entry. Missing months are skipped, and each month has at most one order. An open
    position has a null `exit_month` and is valued at the last close. `growth` is net of transaction costs
    (`fee_multiplier` is applied once per order), and `equity` is the symbol's cumulative product of `growth`.
    Prices are not adjusted for splits.
    """
    close = col("close")
    lookback_window = symbol_window().rowsBetween(-lookback, -1)
    is_breakout = (count(close).over(lookback_window) == lookback) & (
        close > F.max(close).over(lookback_window)
    )
    monthly_df = get_monthly_prices(history_df).withColumn("breaks_out", is_breakout)
    series_df = monthly_df.groupBy("symbol").agg(
        sort_array(collect_list(struct("month", close, "breaks_out"))).alias("series")
    )

    def update_trades(trades: Column, bar: Column) -> Column:
        last_trade = try_element_at(trades, lit(-1))
        price = bar["close"]
        exit_month = when(price < stop_ratio * last_trade["peak"], bar["month"])
        updated_trade = struct(
            last_trade["entry_month"],
            last_trade["entry_close"],
            exit_month,
            price,
            greatest(last_trade["peak"], price),
        )
        new_trade = struct(bar["month"], price, lit(None), price, price)
        is_holding = last_trade.isNotNull() & last_trade["exit_month"].isNull()
        return (
            when(
                is_holding,
                concat(
                    F.slice(trades, 1, size(trades) - 1),
                    array(updated_trade).cast(_TRADES_SCHEMA),
                ),
            )
            .when(
                bar["breaks_out"], concat(trades, array(new_trade).cast(_TRADES_SCHEMA))
            )
            .otherwise(trades)
        )

    trades_df = series_df.select(
        "symbol",
        inline(aggregate("series", array().cast(_TRADES_SCHEMA), update_trades)),
    )
    total_fee_multiplier = when(col("exit_month").isNull(), fee_multiplier).otherwise(
        fee_multiplier**2
    )
    growth = col("exit_close") / col("entry_close") * total_fee_multiplier
    return trades_df.select(
        "symbol",
        *(month_start(col(name)).alias(name) for name in ("entry_month", "exit_month")),
        "entry_close",
        "exit_close",
        growth.alias("growth"),
        product(growth)
        .over(Window.partitionBy("symbol").orderBy(trades_df["entry_month"]))
        .alias("equity"),
    )
