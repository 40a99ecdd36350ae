"""Entity resolution for symbols that refer to the same instrument.

Matching operates on `holdings` DataFrames. Each row records that a `symbol` has a set of `bars`,
with their `labels` in ascending order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    element_at,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    struct,
)

from barflow.analytics.series import convert_month_to_date, get_monthly_prices
from barflow.cluster import checkpoint
from barflow.operators.components import connected_components
from barflow.operators.skew import balanced_join
from barflow.schemas import BAR_VALUE_COLUMNS

MIN_SHARED_LABELS = 3
HOLDERS_OF_A_RARE_BAR = 32


def link_renamed_symbols(
    history: DataFrame, rare_holders: int = HOLDERS_OF_A_RARE_BAR
) -> DataFrame:
    """Group symbols linked, directly or transitively, by identical bars under three or more labels.

    Returns each symbol with its group's minimum symbol and size. Zero-volume bars are ignored.
    `rare_holders` is a performance setting and does not affect the result.
    """
    linked = _find_component_roots(_find_shared_bars(history), rare_holders).toDF(
        "symbol", "group_symbol"
    )
    group_sizes = linked.groupBy("group_symbol").agg(
        (count("*") + 1).alias("group_size")
    )
    root_members = group_sizes.withColumn("symbol", col("group_symbol"))
    members = balanced_join(linked, group_sizes, ["group_symbol"]).unionByName(
        root_members
    )
    symbols = history.select("symbol").distinct()
    return symbols.join(members, "symbol", "left").select(
        "symbol",
        coalesce("group_symbol", "symbol").alias("group_symbol"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def stitch_close_histories(history: DataFrame) -> DataFrame:
    """Merge the monthly closes of linked symbols into one series per `instrument`, preserving history across renames.

    The instrument is named after its most recently quoted symbol, with ties going to the greatest symbol.
    Overlapping months use the close of the more recently quoted symbol, reported as `source_symbol`.
    """
    closes = get_monthly_prices(history).withColumn(
        "last_month", F.max("month").over(Window.partitionBy("symbol"))
    )
    group_closes = (
        closes.join(link_renamed_symbols(history), "symbol")
        .groupBy("group_symbol", "month")
        .agg(F.max(struct("last_month", "symbol", "close")).alias("source"))
    )
    instrument = (
        F.max("source")
        .over(Window.partitionBy("group_symbol"))["symbol"]
        .alias("instrument")
    )
    return convert_month_to_date(
        group_closes.select(
            instrument,
            "month",
            "source.close",
            col("source.symbol").alias("source_symbol"),
        )
    )


def _find_shared_bars(history: DataFrame) -> DataFrame:
    """Assign an ID to each bar shared by multiple symbols, and return one holdings row per symbol and bar."""
    bar_keys = ["week_from", *BAR_VALUE_COLUMNS]
    traded = history.filter(col("volume") != "0").select("symbol", *bar_keys)
    shared = (
        traded.groupBy(*bar_keys)
        .agg((F.min("symbol") != F.max("symbol")).alias("shared"))
        .filter("shared")
    )
    bar_ids = checkpoint(
        shared.select(*bar_keys, monotonically_increasing_id().alias("bar"))
    )
    symbol_bars = (
        balanced_join(traded, bar_ids, bar_keys)
        .select("symbol", "week_from", "bar")
        .distinct()
    )
    return checkpoint(
        symbol_bars.select(
            "symbol", array("bar").alias("bars"), array("week_from").alias("labels")
        )
    )


def _find_component_roots(single_bars: DataFrame, rare_holders: int) -> DataFrame:
    """Map each linked symbol to the minimum symbol of its connected component.

    Each symbol is first compared with the minimum symbol of each of its bars, which resolves nearly
    all links. For rare bars that still span several components, symbols are compared pairwise.
    Any remaining link depends on three frequent bars, whose symbols are never compared pairwise. Instead,
    both steps are repeated on sets of two frequent bars. Only when two of those sets are also frequent
    are they merged into a set of three, whose symbols are linked by definition.
    """
    roots = connected_components(_link_to_min_symbol(single_bars))
    holdings = _filter_linkable_symbols(_filter_unresolved_bar_sets(single_bars, roots))
    frequent_bars = None
    for _ in range(MIN_SHARED_LABELS - 1):
        if holdings.isEmpty():
            break
        rare_flags = holdings.groupBy("bars").agg(
            (count("*") <= rare_holders).alias("is_rare")
        )
        flagged = checkpoint(balanced_join(holdings, rare_flags, ["bars"]))
        rare, frequent = (
            flagged.filter(col("is_rare") == is_rare).drop("is_rare")
            for is_rare in (True, False)
        )
        frequent_bars = frequent if frequent_bars is None else frequent_bars
        edges = _link_by_rare_bars(rare, frequent_bars).union(roots)
        if frequent.isEmpty():
            return connected_components(edges)
        extended_sets = _with_one_more_bar(frequent)
        roots = connected_components(_link_to_min_symbol(extended_sets).union(edges))
        holdings = _filter_unresolved_bar_sets(extended_sets, roots)
    return roots


def _link_to_min_symbol(holdings: DataFrame) -> DataFrame:
    min_symbols = holdings.groupBy("bars").agg(F.min("symbol").alias("least"))
    return (
        balanced_join(holdings, min_symbols, ["bars"])
        .filter(col("symbol") != col("least"))
        .select("symbol", "least", explode("labels").alias("label"))
        .groupBy("symbol", "least")
        .agg(count_distinct("label").alias("n_labels"))
        .filter(col("n_labels") >= MIN_SHARED_LABELS)
        .select("symbol", "least")
    )


def _link_by_rare_bars(rare: DataFrame, frequent: DataFrame) -> DataFrame:
    """Return symbol pairs that share a rare bar set and enough labels in total, including those of frequent bars."""
    symbols_by_set = rare.groupBy("bars", col("labels")[0].alias("label")).agg(
        collect_list("symbol").alias("holders")
    )
    candidates = symbols_by_set.withColumn("one", explode("holders")).withColumn(
        "other", explode("holders")
    )
    pairs = (
        candidates.filter(col("one") < col("other"))
        .groupBy("one", "other")
        .agg(collect_set("label").alias("labels"))
    )
    frequent_by_symbol = frequent.groupBy("symbol").agg(
        collect_list(struct("bars", col("labels")[0].alias("label")))
    )
    for side in ("one", "other"):
        pairs = pairs.join(
            frequent_by_symbol.toDF(side, f"{side}_crowded"), side, "left"
        )
    frequent_labels = coalesce(
        array_intersect("one_crowded", "other_crowded")["label"],
        array().cast("array<string>"),
    )
    return pairs.filter(
        size(array_union("labels", frequent_labels)) >= MIN_SHARED_LABELS
    ).select("one", "other")


def _filter_unresolved_bar_sets(holdings: DataFrame, roots: DataFrame) -> DataFrame:
    """Keep the bar sets whose symbols still span more than one component."""
    component = coalesce("root", "symbol")
    unresolved = (
        balanced_join(
            holdings, roots.withColumnRenamed("node", "symbol"), ["symbol"], "left"
        )
        .groupBy("bars")
        .agg((F.min(component) != F.max(component)).alias("divided"))
        .filter("divided")
    )
    return checkpoint(balanced_join(holdings, unresolved, ["bars"], "left_semi"))


def _filter_linkable_symbols(single_bars: DataFrame) -> DataFrame:
    """Drop symbols with too few remaining labels to form another link."""
    label_counts = single_bars.groupBy("symbol").agg(
        count_distinct("labels").alias("n_labels")
    )
    linkable = label_counts.filter(col("n_labels") >= MIN_SHARED_LABELS)
    return checkpoint(balanced_join(single_bars, linkable, ["symbol"], "left_semi"))


def _with_one_more_bar(holdings: DataFrame) -> DataFrame:
    """Extend bar sets Apriori-style, merging each pair of a symbol's sets that differ only in the last bar and its label."""
    with_prefix = holdings.withColumn("stem", F.slice("bars", 1, size("bars") - 1))
    last_bar, last_label = (element_at(name, -1) for name in ("bars", "labels"))
    suffixes = with_prefix.select(
        "symbol", "stem", last_bar.alias("next_bar"), last_label.alias("next_label")
    )
    extended = balanced_join(with_prefix, suffixes, ["symbol", "stem"]).filter(
        col("next_label") > last_label
    )
    bars = array_append("bars", col("next_bar"))
    labels = array_append("labels", col("next_label"))
    return checkpoint(
        extended.select("symbol", bars.alias("bars"), labels.alias("labels"))
    )
