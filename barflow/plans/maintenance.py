"""Repairs and migrations for a stored history. Each one replaces the history atomically."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, split, struct, when, year

from barflow.cluster import materialize
from barflow.functions.bars import bar_key
from barflow.functions.labels import label_date
from barflow.functions.numbers import to_finite, to_volume
from barflow.operators.audit import audit_key
from barflow.operators.skew import KeyCensus
from barflow.operators.upsert import delete_matching
from barflow.reports.history import find_stale_labels
from barflow.schemas import HISTORY_SCHEMA, KEY_COLUMN
from barflow.sources.tables import AppendOnlyTable, VersionedTable, rebalance_for_write

log = logging.getLogger(__name__)


def deduplicate_history(history: VersionedTable) -> DataFrame:
    """Deduplicate by symbol and label and rebuild the keys. Return the rows with their original count as `n_rows`.

    If duplicates conflict, the greatest row is kept intact, so the result does not depend on row order.
    """
    history_df = history.read()
    max_bar = F.max(struct("close", "open", "high", "low", "volume", "avg"))
    deduplicated_df = (
        history_df.groupBy("symbol", "week_from")
        .agg(max_bar.alias("bar"), count("*").alias("n_rows"))
        .select("symbol", "week_from", "bar.*", bar_key().alias(KEY_COLUMN), "n_rows")
    )
    draft = history.draft(
        deduplicated_df.select(*HISTORY_SCHEMA.names, "n_rows"),
        KeyCensus.of(history_df, on=[KEY_COLUMN]),
    )
    history.publish(draft, f"SELECT {', '.join(HISTORY_SCHEMA.names)} FROM {{version}}")
    audit = audit_key(history.read()).first()
    log.info(
        "%s has %d keys, %d of them duplicates: %s",
        history.name,
        audit.n_keys,
        audit.n_duplicates,
        audit.status,
    )
    return draft.rows


def drop_stale_month_labels(history: VersionedTable) -> DataFrame:
    """Delete rows whose label is superseded by a later one in the same month, and return what was removed."""
    history_df = history.read()
    stale_df = materialize(find_stale_labels(history_df))
    if not stale_df.isEmpty():
        history.replace(
            delete_matching(history_df, stale_df, ["symbol", "week_from"]),
            KeyCensus.of(history_df, on=[KEY_COLUMN]),
        )
    return stale_df


def purge_unlisted_symbols(
    history: VersionedTable, watchlist_df: DataFrame, archive: AppendOnlyTable
) -> DataFrame:
    """Move the rows of symbols that are on no watchlist to `archive`, and return a per-symbol summary of them.

    The archive part is named after the history's version and row count, and only symbols found in that
    part are deleted. Retrying an interrupted purge therefore neither loses nor duplicates rows.
    """
    history_df = history.read()
    symbol_stats = KeyCensus.of(history_df, on=["symbol"])
    part = f"{history.version()}-{symbol_stats.n_rows}"
    archive.add(
        part,
        rebalance_for_write(
            delete_matching(history_df, watchlist_df, ["symbol"], symbol_stats)
        ),
    )
    archived_df = archive.read_part(part)
    history.replace(
        delete_matching(history_df, archived_df, ["symbol"], symbol_stats),
        KeyCensus.of(history_df, on=[KEY_COLUMN]),
    )
    return archived_df.groupBy("symbol").agg(
        count("*").alias("n_rows"),
        F.min("week_from").alias("first_label"),
        F.max("week_from").alias("last_label"),
    )


def migrate_to_typed(
    history_df: DataFrame, typed_table: VersionedTable, quarantine: VersionedTable
) -> DataFrame:
    """Rewrite the history with its string columns cast to date and numeric types, and return the new table.

    `typed_table` should be partitioned by `bar_year`. Rows that fail to cast are written to `quarantine`
    unchanged, along with their `faulty_columns`. Prices are not checked for plausibility.
    """
    casts = {
        "week_from": label_date(col("week_from")),
        "high": to_finite(col("high")),
        "low": to_finite(col("low")),
        "volume": to_volume(col("volume")),
    }
    failed_casts = concat_ws(
        ",", *(when(value.isNull(), name) for name, value in casts.items())
    )
    quarantine.replace(
        rebalance_for_write(
            history_df.filter(failed_casts != "").withColumn(
                "faulty_columns", split(failed_casts, ",")
            )
        )
    )

    typed_df = (
        history_df.withColumns(casts)
        .dropna(subset=list(casts))
        .withColumnRenamed("week_from", "bar_date")
    )
    columns = [
        "symbol",
        "bar_date",
        "bar_year",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "avg",
        KEY_COLUMN,
    ]
    return typed_table.replace(
        typed_df.withColumn("bar_year", year("bar_date")).select(*columns)
    ).select(*columns)
