"""Watchlist reports: coverage, fetch scheduling and symbol quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    btrim,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    max_by,
    translate,
)

from barflow.cluster import checkpoint
from barflow.functions.labels import label_date
from barflow.operators.ordering import with_row_index
from barflow.operators.responses import is_accepted, parse_responses
from barflow.operators.skew import balanced_join

REQUESTS_PER_DAY = 100

_PADDING_CHARS = " \t\N{NO-BREAK SPACE}"
_LOWER_CASE = "abcdefghijklmnopqrstuvwxyz"


def _get_listed_symbols(watchlist: DataFrame) -> DataFrame:
    return (
        watchlist.filter(col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            F.min("entry_id").alias("entry_id"),
            count_distinct("list_id").alias("n_lists"),
        )
    )


def _get_latest_dates(history: DataFrame) -> DataFrame:
    return history.groupBy("symbol").agg(
        F.max(label_date(col("week_from"))).alias("newest_date")
    )


def find_symbols_to_refetch(watchlist: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the watchlist symbols that have no accepted response, including those never requested.

    Each row carries the symbol's lowest `entry_id`, so the result can be used as a watchlist for the next fetch.
    """
    attempts = (
        parse_responses(responses)
        .groupBy("symbol")
        .agg(
            bool_or(is_accepted()).alias("fetched"),
            count("*").alias("n_attempts"),
            max_by("status", "request_id").alias("last_status"),
        )
    )
    return (
        _get_listed_symbols(watchlist)
        .join(attempts, "symbol", "left")
        .filter(~col("fetched").eqNullSafe(True))
        .select(
            "entry_id",
            "symbol",
            "n_lists",
            coalesce("n_attempts", lit(0)).alias("n_attempts"),
            "last_status",
        )
    )


def build_fetch_schedule(
    watchlist: DataFrame, history: DataFrame, requests_per_day: int = REQUESTS_PER_DAY
) -> DataFrame:
    """Assign each watchlist symbol a fetch day in priority order, staying within the service's daily quota.

    Symbols without history come first, followed by those with the stalest history. Ties are broken by
    watchlist count (descending), then by symbol (ascending). `priority` and `day` are 1-based.
    """
    ranked_symbols = with_row_index(
        _get_listed_symbols(watchlist)
        .join(_get_latest_dates(history), "symbol", "left")
        .withColumn("fewer_lists", -col("n_lists")),
        ["newest_date", "fewer_lists", "symbol"],
    )
    priority = col("position") + 1
    day = expr(f"position div {requests_per_day:d}") + 1
    return ranked_symbols.select(
        "entry_id",
        "symbol",
        "n_lists",
        "newest_date",
        priority.alias("priority"),
        day.alias("day"),
    )


def compute_watchlist_coverage(watchlist: DataFrame, history: DataFrame) -> DataFrame:
    """Count each watchlist's symbols: in total, with any history, and with a bar on the history's latest date."""
    newest_date = col("newest_date")
    loaded_symbols = checkpoint(_get_latest_dates(history))
    max_history_date = loaded_symbols.agg(F.max(newest_date)).first()[0]
    entry_counts = checkpoint(watchlist.groupBy("list_id", "symbol").count())
    return (
        balanced_join(
            entry_counts,
            loaded_symbols.withColumn("loaded", lit(True)),
            ["symbol"],
            "left",
        )
        .groupBy("list_id")
        .agg(
            F.sum("count").alias("n_entries"),
            count("symbol").alias("n_symbols"),
            count("loaded").alias("n_loaded"),
            count_if(newest_date == lit(max_history_date)).alias("n_current"),
            F.min(newest_date).alias("oldest_date"),
        )
    )


def find_symbol_variants(watchlist: DataFrame, history: DataFrame) -> DataFrame:
    """Find watchlist or history symbols that are padded, contain lower case, or have several such variants.

    Keys are matched exactly, so each variant has a separate history. Only ASCII letters are case-normalised.
    """
    symbol = col("symbol")
    is_listed = col("listed")
    occurrences = watchlist.select(symbol, lit(True).alias("listed")).unionByName(
        history.select(symbol, lit(False).alias("listed"))
    )
    canonical = translate(
        btrim(symbol, lit(_PADDING_CHARS)), _LOWER_CASE, _LOWER_CASE.upper()
    )
    variants = checkpoint(
        occurrences.filter(symbol.isNotNull())
        .groupBy(symbol)
        .agg(
            count_if(is_listed).alias("n_entries"), count_if(~is_listed).alias("n_rows")
        )
        .withColumn("canonical", canonical)
    )
    # At most one variant per group is canonical, so this filter also keeps every group with multiple variants.
    irregular_groups = (
        variants.groupBy("canonical")
        .agg(
            count("*").alias("n_spellings"),
            bool_or(symbol != col("canonical")).alias("irregular"),
        )
        .filter("irregular")
    )
    flagged_variants = balanced_join(variants, irregular_groups, ["canonical"])
    return flagged_variants.select(
        symbol, "canonical", "n_spellings", "n_entries", "n_rows"
    )
