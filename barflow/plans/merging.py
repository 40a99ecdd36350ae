"""Merge a batch into the history by key, writing only the keys whose rows change.

A merge reads only the key ranges of the sorted history that overlap the batch, and aggregates both sides to one
row per key. This small diff is stored as the load's claims, and its metrics are observed during the write.
The batch rows for changed keys are written next, and everything is committed as one atomic change.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    when,
    xxhash64,
)

from barflow.cluster import observe_metrics
from barflow.operators.skew import (
    MIN_ROWS_PER_PIECE,
    KeyCensus,
    balanced_join,
    hot_keys,
    can_broadcast,
    selective_join,
    apply_bloom_filter,
)
from barflow.plans.changes import ChangeLog
from barflow.plans.lineage import (
    FROM_RUN,
    FROM_STAGE,
    NO_RUN,
    holders,
    is_outranked,
    newest_run,
    read_effective_claims,
)
from barflow.schemas import HISTORY_SCHEMA, KEY_COLUMN

ADDED = "added"
REPLACED = "replaced"
UNCHANGED = "unchanged"

_MAX_NARROW_BATCH_FRACTION = 0.05
_MAX_KEY_RANGES = 64


@dataclass(frozen=True)
class MergeBatch:
    """A batch of `n_rows` valid rows in the history schema, with keys between `least_key` and `greatest_key`.

    The rows are read twice, so they should be materialized or cheap to recompute.
    """

    load_id: str
    rows: DataFrame
    n_rows: int
    least_key: str | None
    greatest_key: str | None


def merge_stage(
    changes: ChangeLog, batch: MergeBatch, replace: bool = True, outranks: int = NO_RUN
) -> dict:
    """Upsert the batch by key, or append it if `replace` is false. Return the load record.

    Rows from runs the history has already seen, or from any run up to `outranks`, can no longer change these keys.
    """
    rank = max(outranks, newest_run(changes))
    # With no digest to compare, column pruning reads only the history's key column.
    digest = col("digest") if replace else lit(None)
    incoming_df = _aggregate_by_key(batch.rows).withColumns(
        {"step": lit(rank), "replaces": lit(replace), "digest": digest}
    )
    return _merge(changes, batch, incoming_df, FROM_STAGE, rank)


def claim_keys(
    changes: ChangeLog, batch: MergeBatch, delete: bool, outranks: int = NO_RUN
) -> dict:
    """Like `merge_stage`, but insert nothing: either `delete` the keys' rows or record a load that was a full rewrite."""
    rank = max(outranks, newest_run(changes))
    claim_columns = {
        "n": lit(0),
        "digest": lit(None),
        "step": lit(rank),
        "replaces": lit(delete),
    }
    incoming_df = batch.rows.select(KEY_COLUMN).distinct().withColumns(claim_columns)
    return _merge(
        changes,
        batch,
        incoming_df,
        FROM_STAGE,
        rank,
        lambda counts: counts | {"was_rewrite": not delete},
    )


def merge_runs(
    changes: ChangeLog,
    batch: MergeBatch,
    runs: range,
    build_record_fields: Callable[[dict], dict],
    **sections: DataFrame,
) -> dict:
    """Merge bars from any of `runs`, with the run ID in their `step` column. No bar may have been merged before.

    Only the highest run is used for each key. Its bars replace the existing rows, are appended if those are from the
    same run, and are ignored if those rank higher. The result is therefore independent of batch boundaries and
    batch order. `build_record_fields` maps the merge counts to additional fields of the load record.
    """
    step = col("step")
    incoming_df = _aggregate_by_key(batch.rows, "step").groupBy(KEY_COLUMN)
    incoming_df = incoming_df.agg(
        F.max(step).alias("step"),
        *(max_by(name, step).alias(name) for name in ("n", "digest")),
    )
    # Bars that rank above all previous loads always take precedence, so look up key owners only for the rest.
    late_df = batch.rows.filter(
        step <= max((record["rank"] for record in changes.loads), default=NO_RUN)
    )
    owners_df = holders(
        apply_bloom_filter(
            read_effective_claims(changes, runs.start), late_df, [KEY_COLUMN]
        )
    )
    accepted_df = incoming_df.join(owners_df, KEY_COLUMN, "left").filter(
        ~is_outranked(step)
    )
    incoming_df = accepted_df.select(
        *incoming_df.columns, (~step.eqNullSafe(col("run"))).alias("replaces")
    )
    return _merge(
        changes, batch, incoming_df, FROM_RUN, runs[-1], build_record_fields, **sections
    )


def read_candidate_rows(changes: ChangeLog, batch: MergeBatch) -> DataFrame:
    """Return a superset of the history rows whose keys appear in the batch.

    Files are sorted by key, so Parquet predicate pushdown skips data outside the given key ranges. For a batch that
    is small relative to the history, such as a retry of a few symbols, computing one range per symbol is worth a scan.
    """
    history_df = changes.history.read().filter(
        col(KEY_COLUMN).between(batch.least_key, batch.greatest_key)
    )
    if batch.n_rows > _MAX_NARROW_BATCH_FRACTION * changes.totals().n_rows:
        return history_df
    key_ranges = (
        batch.rows.groupBy("symbol")
        .agg(F.min(KEY_COLUMN), F.max(KEY_COLUMN))
        .head(_MAX_KEY_RANGES + 1)
    )
    if 0 < len(key_ranges) <= _MAX_KEY_RANGES:
        return history_df.filter(
            reduce(
                or_,
                (
                    col(KEY_COLUMN).between(min_key, max_key)
                    for _, min_key, max_key in key_ranges
                ),
            )
        )
    return balanced_join(
        history_df,
        batch.rows.select(KEY_COLUMN).distinct(),
        [KEY_COLUMN],
        "left_semi",
        changes.census(),
    )


def row_hash_aggregate() -> Column:
    """Return an aggregate that yields the 64-bit row hash if all of a key's rows are identical, and null otherwise."""
    digest = xxhash64(*HISTORY_SCHEMA.names)
    return when(F.min(digest) == F.max(digest), F.min(digest)).alias("digest")


def _aggregate_by_key(rows: DataFrame, *extra_group_columns: str) -> DataFrame:
    return rows.groupBy(KEY_COLUMN, *extra_group_columns).agg(
        count("*").alias("n"), row_hash_aggregate()
    )


def _merge(
    changes: ChangeLog,
    batch: MergeBatch,
    incoming_df: DataFrame,
    source: str,
    rank: int,
    build_record_fields: Callable[[dict], dict] = dict,
    **sections: DataFrame,
) -> dict:
    change = changes.draft(batch.n_rows)
    part = change.part()
    has_key = col(KEY_COLUMN).isNotNull()
    metadata_columns = {
        "part": lit(part),
        "source": lit(source),
        "load_id": lit(batch.load_id),
    }

    existing_df = _aggregate_by_key(read_candidate_rows(changes, batch)).toDF(
        KEY_COLUMN, "n_held", "held_digest"
    )
    existing_df = (
        existing_df
        if can_broadcast(changes.totals().n_distinct)
        else existing_df.hint("merge")
    )
    diff_df = incoming_df.join(existing_df, KEY_COLUMN, "left").fillna({"n_held": 0})
    n_incoming = col("n")
    n_existing = col("n_held")
    action = col("action")
    n_deleted = when(col("replaces"), n_existing).otherwise(0)
    n_after = n_existing - n_deleted + n_incoming
    is_unchanged = (n_incoming == n_deleted) & (
        (n_incoming == 0) | (col("digest") == col("held_digest"))
    )
    claims_df, observation = observe_metrics(
        diff_df.withColumn(
            "action",
            when(is_unchanged, UNCHANGED)
            .when(n_deleted == 0, ADDED)
            .otherwise(REPLACED),
        ),
        n_inserted=_sum_or_zero(n_incoming),
        n_deleted=_sum_or_zero(n_deleted),
        n_written=_sum_or_zero(when(action != UNCHANGED, n_incoming)),
        n_changed_keys=count_if(action != UNCHANGED),
        n_keyless=_sum_or_zero(when(~has_key, n_incoming)),
        n_new_keys=count_if(has_key & (n_after > 0)) - count_if(n_existing > 0),
        hot=hot_keys(col(KEY_COLUMN), n_after),
    )
    change.note(keys=claims_df.withColumns(metadata_columns | {"delta": n_incoming}))
    counts = observation.get
    n_null_key_rows, n_new_keys, skewed_keys = (
        counts.pop(name) for name in ("n_keyless", "n_new_keys", "hot")
    )

    output_df = batch.rows.withColumns(metadata_columns)
    if n_null_key_rows:
        sections["keyless"] = output_df.filter(~has_key)
    if counts["n_changed_keys"]:
        # Outranked rows are excluded from the per-key counts, so a large number of them could hide a hot key.
        may_be_skewed = counts["n_written"] and (
            skewed_keys or batch.n_rows - counts["n_inserted"] > MIN_ROWS_PER_PIECE
        )
        key_stats = (
            KeyCensus.of(output_df, on=[KEY_COLUMN])
            if may_be_skewed
            else KeyCensus.even([KEY_COLUMN])
        )
        changed_keys_df = change.noted("keys").filter(action != UNCHANGED)
        if not counts["n_written"]:
            output_df = output_df.limit(0)
        elif counts["n_written"] < batch.n_rows:
            join_keys = [KEY_COLUMN, "step"] if source == FROM_RUN else [KEY_COLUMN]
            output_df = selective_join(
                output_df,
                changed_keys_df.select(*join_keys),
                counts["n_changed_keys"],
                join_keys,
                "left_semi",
                key_stats,
            )
            output_df = (
                output_df.unionByName(sections["keyless"])
                if n_null_key_rows
                else output_df
            )
        change.write(output_df, changed_keys_df.filter(action == REPLACED), key_stats)

    totals = changes.totals().after(
        counts["n_inserted"] - counts["n_deleted"],
        n_new_keys,
        n_null_key_rows,
        skewed_keys,
    )
    record = change.record(
        part,
        totals,
        load_id=batch.load_id,
        source=source,
        rank=rank,
        **build_record_fields(counts),
    )
    changes.commit(change.finish(**sections), part)
    return record


def _sum_or_zero(column: Column) -> Column:
    return coalesce(F.sum(column), lit(0))
