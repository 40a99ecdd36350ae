"""Reconcile landed bars against the history to detect silent data loss.

The refresh's own counts cover only the rows it processed. This audit starts from the landed rows instead,
and checks each bar against the received bars, the lineage claims on its key and the history table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    stack,
    when,
    xxhash64,
)

from barflow.cluster import materialize
from barflow.operators.bars import with_derived_columns, with_key
from barflow.operators.constraints import conform_to_history_schema
from barflow.operators.skew import KeyCensus, balanced_join, can_broadcast
from barflow.plans.changes import ChangeLog
from barflow.plans.lineage import NO_RUN, holders, is_outranked, read_effective_claims
from barflow.plans.refresh import get_pending_bars
from barflow.plans.tables import LoadTables
from barflow.schemas import BAR_VALUE_COLUMNS, HISTORY_SCHEMA, KEY_COLUMN

BAR_DISPOSITIONS = WAITING, QUARANTINED, OVERRIDDEN, SUPERSEDED, HELD, MISSING = (
    "waiting",
    "quarantined",
    "overridden",
    "superseded",
    "held",
    "missing",
)

_BAR_ID_COLUMNS = ("snapshot_id", "request_id", "symbol", "week_from")


def classify_landed_bars(landed_bars_df: DataFrame, tables: LoadTables) -> DataFrame:
    """Classify flat bars by how `refresh` and `load_backlog` handled them. Redelivered duplicates count once.

    Each row represents `n_bars` identical bars of one `snapshot_id`, `symbol` and `week_from`, with their
    disposition in `fate`:

    - `waiting`: not yet applied by any load.
    - `quarantined`: received but invalid.
    - `overridden`, `superseded`: the key is owned by a direct load or a later run, respectively.
    - `held`: present in the history with identical values.
    - `missing`: expected in the history but absent, for example after a purge, a repair or an undo.

    Values are shuffled as 64-bit hashes. Identical bars are aggregated before joining on the key, and any
    remaining hot key is salted.
    """
    change_log = ChangeLog(tables)
    run_id = col("snapshot_id")
    n_bars = col("n_bars")
    grouped_bars = _with_ingestion_status(landed_bars_df, tables, change_log).groupBy(
        run_id, "symbol", "week_from", "digest", "fate"
    )
    bar_counts_df = with_key(materialize(grouped_bars.agg(count("*").alias("n_bars"))))

    census = KeyCensus.of(bar_counts_df, on=[KEY_COLUMN])
    owners_df = holders(read_effective_claims(change_log))
    history_counts_df = (
        tables.history.read()
        .groupBy(KEY_COLUMN, _row_hash())
        .agg(count("*").alias("n_stored"))
    )
    if not can_broadcast(change_log.totals().n_distinct):
        owners_df = owners_df.hint("merge")
        history_counts_df = history_counts_df.hint("merge")
    joined_df = balanced_join(bar_counts_df, owners_df, [KEY_COLUMN], "left", census)
    outranked_disposition = when(
        col("stage_rank") >= coalesce("run", lit(NO_RUN)), OVERRIDDEN
    ).otherwise(SUPERSEDED)
    disposition = coalesce(
        "fate", when(is_outranked(run_id), outranked_disposition), lit(HELD)
    )
    n_missing = when(
        disposition == HELD, greatest(n_bars - coalesce("n_stored", lit(0)), lit(0))
    ).otherwise(0)
    stacked_counts = stack(
        lit(2), disposition, n_bars - n_missing, lit(MISSING), n_missing
    ).alias("fate", "n_bars")
    return (
        joined_df.join(history_counts_df, [KEY_COLUMN, "digest"], "left")
        .select(run_id, "symbol", "week_from", stacked_counts)
        .filter(n_bars > 0)
    )


def count_dispositions(classified_df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate the output of `classify_landed_bars` into a count per disposition and their total, `n_landed`."""
    counts = (
        F.sum(when(col("fate") == disposition, col("n_bars")).otherwise(0)).alias(
            f"n_{disposition}"
        )
        for disposition in BAR_DISPOSITIONS
    )
    return classified_df.groupBy(*group_cols).agg(
        F.sum("n_bars").alias("n_landed"), *counts
    )


def _row_hash() -> Column:
    return xxhash64(*HISTORY_SCHEMA.names).alias("digest")


def _with_ingestion_status(
    landed_bars_df: DataFrame, tables: LoadTables, change_log: ChangeLog
) -> DataFrame:
    """Return each distinct landed bar with its `digest` and `fate`: waiting, quarantined, or null once applied."""
    # xxhash64 skips nulls, so include null indicators in the hash.
    raw_hash = xxhash64(
        *BAR_VALUE_COLUMNS, *(isnull(name) for name in BAR_VALUE_COLUMNS)
    ).alias("texts")
    conformed_df = conform_to_history_schema(
        with_derived_columns(landed_bars_df.withColumn("texts", raw_hash)),
        keep=[*_BAR_ID_COLUMNS[:2], "texts"],
    )
    combined_df = conformed_df.select(*_BAR_ID_COLUMNS, "texts", _row_hash())
    if last_part := tables.received_bars.last_part():
        for source_df, is_unapplied in (tables.received_bars.read(), False), (
            get_pending_bars(tables, change_log, last_part),
            True,
        ):
            if source_df is not None:
                flagged_df = source_df.select(
                    *_BAR_ID_COLUMNS,
                    raw_hash,
                    "invalid",
                    lit(is_unapplied).alias("unapplied"),
                )
                combined_df = combined_df.unionByName(
                    flagged_df, allowMissingColumns=True
                )
        disposition = when(bool_or("invalid"), QUARANTINED).when(
            ~bool_or("unapplied").eqNullSafe(False), WAITING
        )
    else:
        disposition = lit(WAITING)
    bars_df = combined_df.groupBy(*_BAR_ID_COLUMNS, "texts").agg(
        F.max("digest").alias("digest"), disposition.alias("fate")
    )
    return bars_df.filter(col("digest").isNotNull())
