"""Query entry points that run each analysis on the price history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from barflow.analytics import baskets, identity, market, prices, recurrences, trading
from barflow.sources.datasets import read_dataset, read_datasets
from barflow.sources.tables import Warehouse


def latest_bar_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest bar and its lag in days."""
    return prices.latest_bars(read_dataset(spark, data_dir, "price_history"))


def fill_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each symbol's close across missing months."""
    return prices.fill_missing_months(read_dataset(spark, data_dir, "price_history"))


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-month, twelve-month and year-to-date returns."""
    return prices.monthly_returns(read_dataset(spark, data_dir, "price_history"))


def rolling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's trailing twelve-month average, range and volatility."""
    return prices.rolling_statistics(read_dataset(spark, data_dir, "price_history"))


def rollup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly bars into quarterly and yearly bars."""
    return prices.rollup_bars(read_dataset(spark, data_dir, "price_history"))


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stock splits and back-adjust earlier closes."""
    return prices.split_adjusted_closes(read_dataset(spark, data_dir, "price_history"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery month."""
    return prices.max_drawdown(read_dataset(spark, data_dir, "price_history"))


def trading_halts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive months in which a symbol was quoted with zero volume."""
    return prices.trading_halts(read_dataset(spark, data_dir, "price_history"))


def smoothed_midpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of each symbol's midpoint."""
    return recurrences.smoothed_midpoints(
        read_dataset(spark, data_dir, "price_history")
    )


def clip_outlier_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each symbol's outlier returns using iterative sigma clipping."""
    return recurrences.clip_outlier_returns(
        read_dataset(spark, data_dir, "price_history")
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each month's top ten gainers and losers."""
    return market.top_movers(read_dataset(spark, data_dir, "price_history"))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's advances, declines and record highs, and compute its median return."""
    return market.market_breadth(read_dataset(spark, data_dir, "price_history"))


def momentum_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean monthly growth by momentum decile."""
    return market.momentum_deciles(read_dataset(spark, data_dir, "price_history"))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each month's returns."""
    return market.approx_return_quantiles(
        read_dataset(spark, data_dir, "price_history")
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's beta against the market."""
    return market.market_beta(read_dataset(spark, data_dir, "price_history"))


def common_return_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a single-factor model, write the monthly factors to a scratch table, and return each symbol's loading."""
    loadings, factors = market.common_return_factor(
        read_dataset(spark, data_dir, "price_history")
    )
    Warehouse.scratch(spark).table("monthly_factors").replace(factors)
    return loadings


def watchlist_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted index for each watchlist."""
    return baskets.watchlist_index(
        *read_datasets(spark, data_dir, "watchlist", "price_history")
    )


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise return correlations for symbols that share a watchlist."""
    return baskets.watchlist_correlations(
        *read_datasets(spark, data_dir, "watchlist", "price_history")
    )


def watchlist_tail_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist's value at risk, expected shortfall and per-member contributions."""
    return baskets.watchlist_tail_risk(
        *read_datasets(spark, data_dir, "watchlist", "price_history")
    )


def backtest_breakout_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying at a new high and selling on a trailing stop, and list the trades with results net of costs."""
    return trading.breakout_trades(read_dataset(spark, data_dir, "price_history"))


def link_renamed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols that refer to the same instrument, based on shared bars."""
    return identity.link_renamed_symbols(read_dataset(spark, data_dir, "price_history"))


def stitch_renamed_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the closes of an instrument's old and new symbols into one series."""
    return identity.stitch_close_histories(
        read_dataset(spark, data_dir, "price_history")
    )
