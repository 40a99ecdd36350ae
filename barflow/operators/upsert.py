"""Upsert staged rows into a history table.

Keys are compared exactly and null keys never match. Either side may have duplicate keys: all history
rows with a staged key are deleted, and all staged rows are inserted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count_if, lit, trunc, when

from barflow.functions.labels import label_date
from barflow.operators.constraints import conform_to_history_schema
from barflow.operators.skew import KeyCensus, balanced_join
from barflow.schemas import HISTORY_SCHEMA, KEY_COLUMN


def delete_matching(
    history_df: DataFrame,
    stage_df: DataFrame,
    on: Sequence[str] = (KEY_COLUMN,),
    census: KeyCensus | None = None,
) -> DataFrame:
    """Return the history rows whose key is not staged.

    Pass a `census` that covers the history's keys to avoid recomputing key statistics.
    """
    staged_keys_df = stage_df.select(*on).distinct()
    return balanced_join(history_df, staged_keys_df, on, "left_anti", census).select(
        *history_df.columns
    )


def upsert(
    history_df: DataFrame, rows: DataFrame, census: KeyCensus | None = None
) -> DataFrame:
    """Return the history with `rows` replacing all rows that share their keys. Both must have the same columns.

    Unless there is a hot key, `rows` are repartitioned to match the history's buckets and the result
    keeps that partitioning. A bucketed history is then read, joined and rewritten without a shuffle.
    If given, `census` must cover the keys of both sides.
    """
    census = census or KeyCensus.of(history_df, rows, on=[KEY_COLUMN])
    if not census.fits_buckets:
        return delete_matching(history_df, rows, census=census).unionByName(rows)
    rows = rows.repartition(census.n_buckets, KEY_COLUMN)
    # Force a sort-merge join: a broadcast join would scan the history by file instead of by bucket.
    unmatched_df = history_df.join(
        rows.select(KEY_COLUMN).distinct().hint("merge"), KEY_COLUMN, "left_anti"
    )
    return unmatched_df.select(*history_df.columns).unionByName(rows)


def upsert_by_month(history_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Like `upsert`, but match rows on symbol and calendar month.

    The service labels an incomplete month with its latest day, so an upsert by key leaves one stale
    row behind per run. A label that is not a valid date is treated as its own period.
    """
    label = col("week_from")
    # The first of the month is a valid date, so it cannot collide with a non-date label.
    period = coalesce(trunc(label_date(label), "month").cast("string"), label)
    history_periods_df = history_df.withColumn("period", period)
    staged_periods_df = rows.withColumn("period", period)
    return (
        delete_matching(history_periods_df, staged_periods_df, ["symbol", "period"])
        .drop("period")
        .unionByName(rows)
    )


def plan_changes(history_df: DataFrame, stage_df: DataFrame) -> DataFrame:
    """Return the action an upsert would take for each key, without validating or writing anything.

    `action` is `insert` if the key is only in the stage, `keep` if it is only in the history,
    `unchanged` if both have the same distinct rows for it, and `replace` otherwise.
    """
    n_old, n_new = col("n_old"), col("n_new")
    combined_df = history_df.select(
        *HISTORY_SCHEMA.names, lit(False).alias("staged")
    ).unionByName(conform_to_history_schema(stage_df).withColumn("staged", lit(True)))
    row_counts_df = (
        combined_df.filter(col(KEY_COLUMN).isNotNull())
        .groupBy(*HISTORY_SCHEMA.names)
        .agg(count_if(~col("staged")).alias("n_old"), count_if("staged").alias("n_new"))
    )
    key_counts_df = row_counts_df.groupBy(KEY_COLUMN).agg(
        bool_and((n_old > 0) & (n_new > 0)).alias("same_rows"),
        F.sum(n_old).alias("n_old"),
        F.sum(n_new).alias("n_new"),
    )
    action = (
        when(n_old == 0, "insert")
        .when(n_new == 0, "keep")
        .when(col("same_rows"), "unchanged")
        .otherwise("replace")
    )
    return key_counts_df.select(KEY_COLUMN, action.alias("action"), n_old, n_new)
