"""Watchlist-level analytics: index levels, pairwise correlations and tail risk.

Both join keys are skewed: a popular symbol appears in a large share of all watchlists, and a long
watchlist holds a large share of all entries. Joins on either key therefore use `balanced_join`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    array_min,
    array_position,
    array_repeat,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    product,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from barflow.analytics.market import correlation
from barflow.analytics.series import (
    convert_month_to_date,
    log_returns,
    packed,
    simple_returns,
)
from barflow.cluster import checkpoint
from barflow.operators.skew import KeyCensus, balanced_join

BASE_LEVEL = 100
MIN_COMMON_MONTHS = 12
MEMBERS_PER_BLOCK = 128
PAIRS_PER_TASK = 500_000
MIN_RISK_MONTHS, MONTHS_PER_TAIL_MONTH = 20, 20

# Each member row carries a full return series, so a task fits far fewer of them than ordinary rows.
_MEMBERS_PER_PIECE = 5_000


def _get_watchlist_members(watchlist: DataFrame) -> DataFrame:
    return checkpoint(watchlist.select("list_id", "symbol").dropna().distinct())


def _join_return_series(
    rows: DataFrame,
    series: DataFrame,
    on: str = "symbol",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Skew-join `rows` to `series`. If given, `counted` is a cheaper DataFrame with the same keys, used for key counts."""
    key_stats = KeyCensus.of(
        rows if counted is None else counted,
        on=[on],
        min_rows_per_piece=_MEMBERS_PER_PIECE,
    )
    return balanced_join(rows, series, [on], census=key_stats)


def watchlist_index(watchlist: DataFrame, history: DataFrame) -> DataFrame:
    """Compute an equal-weighted, monthly rebalanced index of each watchlist's distinct symbols."""
    members = _join_return_series(
        _get_watchlist_members(watchlist), packed(simple_returns(history))
    )
    monthly_growth = (
        members.select("list_id", inline("series"))
        .groupBy("list_id", "month")
        .agg(count("*").alias("n_members"), (1 + avg("value")).alias("growth"))
    )
    level = BASE_LEVEL * product("growth").over(
        Window.partitionBy("list_id").orderBy("month")
    )
    return convert_month_to_date(monthly_growth.withColumn("level", level))


def watchlist_correlations(
    watchlist: DataFrame, history: DataFrame, block_size: int = MEMBERS_PER_BLOCK
) -> DataFrame:
    """Correlate the log returns of each symbol pair that shares a watchlist and at least twelve months of returns.

    The output is quadratic in watchlist size. Pairs are generated and counted before the return series
    are joined, so each pair is correlated only once, however many watchlists contain it.
    """
    series = checkpoint(_build_dense_return_arrays(history))
    members = balanced_join(
        _get_watchlist_members(watchlist),
        series.select("symbol"),
        ["symbol"],
        "left_semi",
    )
    pairs, n_partitions = _pairs(checkpoint(members), block_size)
    # Pairs are small but expensive to process, so partition by pair count rather than data size.
    pairs = pair_keys = checkpoint(
        pairs.repartition(n_partitions, "symbol_a", "symbol_b")
    )
    for side in "ab":
        pairs = _join_return_series(
            pairs,
            series.toDF(f"symbol_{side}", side),
            f"symbol_{side}",
            counted=pair_keys,
        )
    first_month_a = col("a.first_month")
    first_month_b = col("b.first_month")
    start = greatest(first_month_a, first_month_b)
    end = least("a.last_month", "b.last_month")
    x = col("a.returns")[col("month") - first_month_a]
    y = col("b.returns")[col("month") - first_month_b]
    aligned_returns = (
        pairs.filter(end - start + 1 >= MIN_COMMON_MONTHS)
        .withColumn("month", explode(sequence(start, end)))
        .select("symbol_a", "symbol_b", "n_lists", x.alias("x"), y.alias("y"))
        .dropna()
    )
    correlations = aligned_returns.groupBy("symbol_a", "symbol_b", "n_lists").agg(
        count("*").alias("n_months"), correlation("x", "y").alias("correlation")
    )
    return correlations.filter(col("n_months") >= MIN_COMMON_MONTHS)


def watchlist_tail_risk(watchlist: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each equal-weighted watchlist's tail risk over its worst 5% of months, attributed to its members.

    Returns one row per member for watchlists with at least twenty months. `value_at_risk` is the smallest tail loss,
    `expected_shortfall` the mean tail loss, and `contribution` the member's part of that mean. Ties go to earlier months.
    """
    members = _get_watchlist_members(watchlist)
    symbol_key_stats = KeyCensus.of(
        members, on=["symbol"], min_rows_per_piece=_MEMBERS_PER_PIECE
    )
    holdings = balanced_join(
        members,
        checkpoint(packed(simple_returns(history))),
        ["symbol"],
        "left",
        symbol_key_stats,
    )
    outcome_struct = struct(
        avg("value").alias("value"), "month", count("*").alias("n_members")
    ).alias("outcome")
    monthly_outcomes = (
        holdings.select("list_id", inline("series"))
        .groupBy("list_id", "month")
        .agg(outcome_struct)
    )
    sorted_outcomes = monthly_outcomes.groupBy("list_id").agg(
        count("*").alias("n_months"), sort_array(collect_list("outcome")).alias("tail")
    )
    tail = F.slice("tail", 1, ceil(col("n_months") / MONTHS_PER_TAIL_MONTH).cast("int"))
    tails = checkpoint(
        sorted_outcomes.filter(col("n_months") >= MIN_RISK_MONTHS).withColumn(
            "tail", tail
        )
    )

    def mean_tail_loss(get_return: Callable[[Column], Column]) -> Column:
        return aggregate(
            "tail", lit(0.0), lambda acc, outcome: acc - get_return(outcome)
        ) / size("tail")

    def get_weighted_return(outcome: Column) -> Column:
        position = array_position("series.month", outcome["month"]).cast("int")
        return coalesce(
            get("series", position - 1)["value"] / outcome["n_members"], lit(0.0)
        )

    list_key_stats = KeyCensus.of(
        members, on=["list_id"], min_rows_per_piece=_MEMBERS_PER_PIECE
    )
    return balanced_join(holdings, tails, ["list_id"], census=list_key_stats).select(
        "list_id",
        "symbol",
        "n_months",
        (0 - element_at("tail", -1)["value"]).alias("value_at_risk"),
        mean_tail_loss(lambda outcome: outcome["value"]).alias("expected_shortfall"),
        mean_tail_loss(get_weighted_return).alias("contribution"),
    )


def _build_dense_return_arrays(history: DataFrame) -> DataFrame:
    """Build a log return array per symbol, null-padding missing months so that arrays can be aligned by index."""
    series = packed(log_returns(history)).filter(size("series") >= MIN_COMMON_MONTHS)
    months = col("series.month")

    def pad_preceding_gap(entry: Column, i: Column) -> Column:
        gap = coalesce(entry["month"] - get("series", i - 1)["month"] - 1, lit(0))
        return array_append(array_repeat(lit(None).cast("double"), gap), entry["value"])

    dense_series = struct(
        array_min(months).alias("first_month"),
        array_max(months).alias("last_month"),
        flatten(transform("series", pad_preceding_gap)).alias("returns"),
    )
    return series.select("symbol", dense_series.alias("member"))


def _pairs(members: DataFrame, block_size: int) -> tuple[DataFrame, int]:
    """Return each symbol pair with its watchlist count, and the number of partitions needed to process the pairs.

    Uses a blocked self-join: each watchlist is hashed into blocks, and each pair of blocks (a tile) has its own join key.
    """
    list_sizes = checkpoint(members.groupBy("list_id").count())
    n_pairs = list_sizes.agg(F.sum(F.pow("count", 2) / 2)).first()[0] or 0
    n_partitions = max(
        members.sparkSession.sparkContext.defaultParallelism,
        int(n_pairs // PAIRS_PER_TASK),
    )
    block_counts = list_sizes.select(
        "list_id", ceil(col("count") / block_size).cast("int").alias("n_blocks")
    )
    bucketed = balanced_join(members, block_counts, ["list_id"]).withColumn(
        "block", pmod(F.hash("symbol"), "n_blocks")
    )
    all_blocks = explode(sequence(lit(0), col("n_blocks") - 1))
    block = col("block")
    symbol = col("symbol")
    left = bucketed.select(
        "list_id",
        block.alias("row"),
        all_blocks.alias("column"),
        symbol.alias("symbol_a"),
    )
    right = bucketed.select(
        "list_id",
        all_blocks.alias("row"),
        block.alias("column"),
        symbol.alias("symbol_b"),
    )
    join_keys = ["list_id", "row", "column"]
    joined = (
        left.repartition(n_partitions, *join_keys)
        .hint("merge")
        .join(right.repartition(n_partitions, *join_keys), join_keys)
    )
    pairs = joined.filter(col("symbol_a") < col("symbol_b")).groupBy(
        "symbol_a", "symbol_b"
    )
    return pairs.agg(count("*").alias("n_lists")), n_partitions
