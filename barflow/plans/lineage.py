"""Track which load owns each history key, so that late-arriving rows never overwrite a newer load.

Every load records a claim for each key it writes, even if the key's rows are unchanged. A run's claims are ranked by
its `snapshot_id`. A direct load from the staging table has no snapshot ID, so it ranks just above a run, by default
the latest one the history had seen. A late row is applied only if no claim on its key outranks its own run.

Each daily run claims nearly every key again. A summary keeps only the effective claims, at most two per key, and is
read instead of all earlier loads. The cost of late rows and reports then no longer grows with the history's age.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from barflow.operators.skew import balanced_join, can_broadcast, replicate_rows
from barflow.plans.changes import ChangeLog
from barflow.schemas import HISTORY_SCHEMA, KEY_COLUMN

FROM_HISTORY = "history"
FROM_RUN = "run"
FROM_STAGE = "stage"
NO_RUN, EVERY_RUN = -(2**63), 2**63 - 1


def newest_run(changes: ChangeLog) -> int:
    return max(
        (record["rank"] for record in changes.loads if record["source"] == FROM_RUN),
        default=NO_RUN,
    )


def read_claims(
    changes: ChangeLog, records: list[dict], from_rank: int = NO_RUN
) -> DataFrame:
    """Return the given loads' claims ranked at or above `from_rank`. Lower-ranked loads are not read.

    Each claim contains the key, its `source` and `load_id`, its rank as `step`, and its row count as `delta`.
    """
    return _read_claims_from_parts(
        changes, _get_claim_parts(records, from_rank), from_rank
    )


def read_effective_claims(changes: ChangeLog, from_rank: int = NO_RUN) -> DataFrame:
    """Return claims that yield the same `holders` as all loads, using the latest summary in place of earlier loads.

    A summary does not retain a key's previous owners. If a summarised run later retracts claims,
    this falls back to reading the individual loads until the next summary is written.
    """
    loads = changes.loads
    summary_index = max(
        (index for index, record in enumerate(loads) if record.get("is_summary")),
        default=0,
    )
    summarised_loads = loads[:summary_index]
    later_loads = loads[summary_index + 1 :]
    if len(_get_claim_parts(summarised_loads, from_rank)) < 2:
        return read_claims(changes, loads, from_rank)
    summarised_ids = {record["load_id"] for record in summarised_loads}
    corrections = [
        record for record in later_loads if record["load_id"] in summarised_ids
    ]
    if (
        corrections
        and not read_claims(changes, corrections, from_rank)
        .filter(col("delta") < 0)
        .isEmpty()
    ):
        return read_claims(changes, loads, from_rank)
    return _read_claims_from_parts(
        changes,
        [loads[summary_index]["part"], *_get_claim_parts(later_loads, from_rank)],
        from_rank,
    )


def summarise_claims(changes: ChangeLog) -> None:
    """Append a summary of all claims to the change log, unless it would save no reads. No rows are changed or deleted."""
    if len(_get_claim_parts(changes.loads, NO_RUN)) < 2 or changes.loads[-1].get(
        "is_summary"
    ):
        return
    unpivot_expr = f"stack(2, '{FROM_RUN}', run, NULL, '{FROM_STAGE}', stage_rank, stage_load) AS (source, step, load_id)"
    claims_df = (
        holders(read_effective_claims(changes))
        .selectExpr(KEY_COLUMN, unpivot_expr, "1 AS delta")
        .filter(col("step").isNotNull())
    )
    change = changes.draft(0)
    part = change.part()
    change.record(
        part,
        changes.totals(),
        load_id=f"claims-{part}",
        source=FROM_RUN,
        rank=NO_RUN,
        is_summary=True,
    )
    changes.commit(change.finish(keys=claims_df), part)


def _get_claim_parts(records: list[dict], from_rank: int) -> list[str]:
    loads = (record for record in records if not record.get("is_summary"))
    return sorted({record["part"] for record in loads if record["rank"] >= from_rank})


def _read_claims_from_parts(
    changes: ChangeLog, parts: list[str], from_rank: int
) -> DataFrame:
    predicate = (
        col("part").isin(parts)
        & (col("step") >= from_rank)
        & col(KEY_COLUMN).isNotNull()
    )
    return changes.section("keys").filter(predicate)


def holders(claims_df: DataFrame) -> DataFrame:
    """Aggregate claims to one row per key: the highest `run`, the highest `stage_rank` and the latest `stage_load`."""
    is_direct_load = col("source") == FROM_STAGE
    step = col("step")
    # A run that is later rejected retracts its claims with negative deltas.
    # Each key has about one claim per load, so there is no skew, and one shuffle by key serves both aggregations.
    active_claims_df = (
        claims_df.repartition(KEY_COLUMN)
        .groupBy(KEY_COLUMN, "source", step)
        .agg(
            F.sum("delta").alias("n_rows"),
            F.max(struct("part", "load_id")).alias("load"),
        )
        .filter(is_direct_load | (col("n_rows") > 0))
    )
    return active_claims_df.groupBy(KEY_COLUMN).agg(
        F.max(when(~is_direct_load, step)).alias("run"),
        F.max(when(is_direct_load, step)).alias("stage_rank"),
        F.max(when(is_direct_load, col("load")))["load_id"].alias("stage_load"),
    )


def is_outranked(run_id: Column) -> Column:
    """Return a non-null boolean column that is true where the joined key owner ranks above `run_id`."""
    return ((run_id < col("run")) | (run_id <= col("stage_rank"))).eqNullSafe(True)


def get_history_with_lineage(changes: ChangeLog) -> DataFrame:
    """Return the history annotated with the load that last wrote each row's key.

    `source` is `run` with its `snapshot_id`, `stage` with its `load_id`, or `history` for a key that no load
    has written. Rows with a null key are append-only, so they are matched on their column values.
    """
    history_df = changes.history.read()
    is_direct_load = col("stage_rank") >= coalesce("run", lit(NO_RUN))
    owners_df = holders(read_effective_claims(changes)).select(
        KEY_COLUMN,
        when(is_direct_load, FROM_STAGE).otherwise(FROM_RUN).alias("source"),
        when(is_direct_load, None).otherwise(col("run")).alias("snapshot_id"),
        when(is_direct_load, col("stage_load")).alias("load_id"),
    )
    owners_df = (
        owners_df
        if can_broadcast(changes.totals().n_distinct)
        else owners_df.hint("merge")
    )
    keyed_df = balanced_join(
        history_df.filter(col(KEY_COLUMN).isNotNull()),
        owners_df,
        [KEY_COLUMN],
        "left",
        changes.census(),
    )
    null_key_df = _get_null_key_lineage(
        history_df.filter(col(KEY_COLUMN).isNull()), changes.section("keyless")
    )
    lineage_df = keyed_df.unionByName(null_key_df, allowMissingColumns=True).fillna(
        {"source": FROM_HISTORY}
    )
    return lineage_df.select(*HISTORY_SCHEMA.names, "source", "snapshot_id", "load_id")


def _get_null_key_lineage(rows: DataFrame, added_df: DataFrame) -> DataFrame:
    """Attribute copies of each row to direct loads, up to the number they added, using the latest such load's ID."""
    combined_df = rows.unionByName(
        added_df.select(*HISTORY_SCHEMA.names, "load_id", "part"),
        allowMissingColumns=True,
    )
    counts_df = combined_df.groupBy(*HISTORY_SCHEMA.names).agg(
        count_if(col("part").isNull()).alias("n_stored"),
        count("part").alias("n_added"),
        max_by("load_id", "part").alias("last_load"),
    )
    unpivot_expr = f"""stack(2,
        '{FROM_STAGE}', last_load, least(n_stored, n_added),
        '{FROM_HISTORY}', NULL, n_stored - n_added) AS (source, load_id, n_copies)"""
    return replicate_rows(
        counts_df.selectExpr(*HISTORY_SCHEMA.names, unpivot_expr),
        "n_copies",
        spread=True,
    )
