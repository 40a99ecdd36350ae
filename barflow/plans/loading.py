"""Load the staging table into the history, the second phase of a run.

Rows are always validated before the history is modified, and deletes and inserts are committed as one
atomic change, so a failed load never leaves a gap. Loads are idempotent: each change is recorded under
its load ID, and a load whose ID is already recorded is a no-op.
"""

import logging
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, when

from barflow.cluster import materialize
from barflow.errors import TableError
from barflow.operators.constraints import (
    conform_to_history_schema,
    get_invalid_rows,
    is_invalid,
    valid_rows,
)
from barflow.operators.skew import KeyCensus
from barflow.operators.upsert import upsert_by_month
from barflow.plans.changes import ChangeLog
from barflow.plans.lineage import NO_RUN
from barflow.plans.merging import MergeBatch, claim_keys, merge_stage
from barflow.plans.tables import LoadTables
from barflow.schemas import HISTORY_SCHEMA, KEY_COLUMN, MAX_TEXT_LENGTH
from barflow.sources.tables import VersionedTable, rebalance_for_write

log = logging.getLogger(__name__)

LOADED, REFUSED = "loaded", "refused"


@dataclass(frozen=True)
class LoadResult:
    status: str
    n_staged: int = 0
    n_invalid: int = 0
    n_deleted: int = 0
    n_inserted: int = 0


def stage_metrics(
    rows: DataFrame, is_staged: Column, strict: bool = False
) -> dict[str, Column]:
    """Return the named aggregates a load needs from the staging table. They can be observed while it is written."""
    key = when(length(KEY_COLUMN) <= MAX_TEXT_LENGTH, col(KEY_COLUMN))
    return {
        "n_staged": count_if(is_staged),
        "n_invalid": count_if(is_staged & is_invalid(rows, strict)),
        "least_key": F.min(key),
        "greatest_key": F.max(key),
    }


def validate_stage(
    tables: LoadTables, load_id: str, strict: bool = False
) -> tuple[MergeBatch, int]:
    """Return the valid staged rows and the invalid row count, quarantining invalid rows with the rules they violate.

    Metrics are recomputed only in strict mode or if the staging table was published without them.
    """
    staged_df = tables.stage.read()
    version = tables.stage.version()
    metrics = None if strict else tables.stage.marks().get("measures", {}).get(version)
    if not metrics:
        aggregates = stage_metrics(staged_df, lit(True), strict)
        metrics = dict(zip(aggregates, staged_df.agg(*aggregates.values()).first()))
    n_staged = metrics["n_staged"]
    n_invalid = metrics["n_invalid"]
    if n_invalid:
        tables.quarantine.add(
            version, rebalance_for_write(get_invalid_rows(staged_df, strict))
        )
        log.warning(
            "%d of %d staged rows are invalid, see %s",
            n_invalid,
            n_staged,
            tables.quarantine.name,
        )
    valid_df = (
        valid_rows(staged_df, strict)
        if n_invalid
        else conform_to_history_schema(staged_df)
    )
    return (
        MergeBatch(
            load_id,
            valid_df,
            n_staged - n_invalid,
            metrics["least_key"],
            metrics["greatest_key"],
        ),
        n_invalid,
    )


def load_stage(
    tables: LoadTables,
    skip_invalid: bool = False,
    by_month: bool = False,
    *,
    strict: bool = False,
    load_id: str | None = None,
    outranks: int = NO_RUN,
    changes: ChangeLog | None = None,
) -> LoadResult:
    """Upsert the staging table into the history, then drop it. A missing staging table is treated as empty.

    Any invalid row rejects the whole load, and the staging table is kept for repair. With `skip_invalid`,
    invalid rows are skipped and replace nothing. Only keys whose rows change are written. With `by_month`,
    rows are matched on symbol and calendar month instead of the key, which rewrites the history.

    `load_id` defaults to the staging table's version. Late rows from runs seen so far, or from any run up to
    `outranks`, will not overwrite the staged keys. Pass `changes` to reuse a change log that is already open.
    """
    changes = changes or ChangeLog(tables)
    load_id = load_id or tables.stage.version()
    if not tables.stage.exists() or _is_load_committed(changes, load_id):
        tables.stage.drop()
        return LoadResult(LOADED)
    batch, n_invalid = validate_stage(tables, load_id, strict)
    n_staged, n_deleted = batch.n_rows + n_invalid, 0
    if n_invalid and not skip_invalid:
        log.error("refused %s; %s is unchanged", tables.stage.name, tables.history.name)
        return LoadResult(REFUSED, n_staged, n_invalid)

    if batch.n_rows and by_month:
        history_df = tables.history.read()
        key_stats = KeyCensus.of(history_df, batch.rows, on=[KEY_COLUMN])
        tables.history.replace(upsert_by_month(history_df, batch.rows), key_stats)
        n_deleted = (
            key_stats.n_rows
            - claim_keys(changes, batch, delete=False, outranks=outranks)["n_rows"]
        )
    elif batch.n_rows:
        n_deleted = merge_stage(changes, batch, outranks=outranks)["n_deleted"]
    tables.stage.drop()
    log.info(
        "%s, load %s: %d rows deleted, %d inserted",
        tables.history.name,
        load_id,
        n_deleted,
        batch.n_rows,
    )
    return LoadResult(LOADED, n_staged, n_invalid, n_deleted, batch.n_rows)


def append_stage(tables: LoadTables, load_id: str | None = None) -> DataFrame:
    """Atomically append the valid staged rows to the history, without replacing any, and return the history.

    Retrying with the same `load_id` is idempotent, regardless of where the first attempt stopped.
    With a different ID, or none, the call is a new append and inserts the rows again.
    """
    changes = ChangeLog(tables)
    load_id = load_id or f"append-{uuid4().hex}"
    if not _is_load_committed(changes, load_id):
        merge_stage(changes, validate_stage(tables, load_id)[0], replace=False)
    return tables.history.read()


def initialise_history(tables: LoadTables) -> DataFrame:
    """Create the history if it does not exist and seed it with any valid staged rows.

    A non-empty history is left unchanged, so this is safe to rerun, even after an interruption.
    """
    tables.history.create_if_absent(HISTORY_SCHEMA)
    if tables.stage.exists() and tables.history.read().isEmpty():
        batch, _ = validate_stage(tables, tables.stage.version())
        tables.history.replace(
            batch.rows, KeyCensus.of(tables.stage.read(), on=[KEY_COLUMN])
        )
    return tables.history.read()


def import_history(history: VersionedTable, rows: DataFrame) -> DataFrame:
    """Create a history table from an external source. `rows` is read only once."""
    if history.exists():
        raise TableError(f"{history.name} exists already")
    return history.replace(materialize(conform_to_history_schema(rows)))


def delete_staged_keys(tables: LoadTables, load_id: str | None = None) -> DataFrame:
    """Delete history rows matching any staged key, valid or not, and return the history. Only keys are written."""
    changes = ChangeLog(tables)
    load_id = load_id or f"delete-{uuid4().hex}"
    staged_df = tables.stage.read()
    if not _is_load_committed(changes, load_id):
        batch_stats = staged_df.agg(
            count("*"), F.min(KEY_COLUMN), F.max(KEY_COLUMN)
        ).first()
        claim_keys(
            changes,
            MergeBatch(load_id, conform_to_history_schema(staged_df), *batch_stats),
            delete=True,
        )
    return tables.history.read()


def _is_load_committed(changes: ChangeLog, load_id: str) -> bool:
    if record := changes.record_of(load_id):
        log.info("%s has had the load %s already", changes.history.name, load_id)
    return bool(record)
