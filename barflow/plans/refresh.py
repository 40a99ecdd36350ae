"""Incremental daily refresh that ingests all landed data, so a late, partial or failed day never blocks the next."""

import logging
from collections import defaultdict
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, to_date

from barflow.functions.bars import bar_key
from barflow.operators.bars import with_derived_columns
from barflow.operators.constraints import conform_to_history_schema
from barflow.plans.changes import ChangeLog
from barflow.plans.feeds import FLAT, Feed, get_file_ledger
from barflow.plans.lineage import FROM_RUN, NO_RUN
from barflow.plans.merging import MergeBatch, merge_runs
from barflow.plans.tables import LoadTables
from barflow.schemas import REFRESHES_SCHEMA
from barflow.sources.landing import find_pending_batch, is_read_failure, landed_by

log = logging.getLogger(__name__)


def refresh(
    landed: str | DataFrame,
    tables: LoadTables,
    day: date | None = None,
    inspect: bool = False,
    *,
    feed: Feed = FLAT,
    files_per_change: int | None = None,
) -> None:
    """Ingest all pending bars from `feed` as one atomic change, limited to those landed by the end of `day` if given.

    Prefer a directory path for `landed`, so the file ledger can skip files that are already processed. A
    DataFrame is compared in full with the bars received so far. Either way, each bar is ingested exactly once,
    regardless of how late it arrives or how old its timestamps are.

    Afterwards, each key contains the valid bars of its highest run so far, unless a direct load outranks that run.
    Late bars from the same run are appended, and those from earlier runs are ignored. Invalid bars are
    quarantined. Counts are added to the record for `day` (default today), or for the last refresh date if later.

    A corrupt file does not block other files. It is recorded in the ledger and ingested once it is readable. New files
    are inspected only after a read failure. Set `inspect` to check them up front if a feed often sends corrupt files.

    With `files_per_change`, a directory's backlog is committed in batches of that many files, so an interruption loses
    only the current batch. The final history is the same, but the day's counts include bars that later batches replace.
    """
    if files_per_change is not None and files_per_change < 1:
        raise ValueError("a change must take in one file at least")
    refresh_batch = partial(
        _refresh,
        landed,
        feed,
        tables,
        ChangeLog(tables),
        day,
        max_files=files_per_change,
    )
    found_files = _retry_with_file_inspection(refresh_batch, inspect)
    while found_files and files_per_change:
        found_files = _retry_with_file_inspection(refresh_batch, inspect)


def catch_up(
    landed: str | DataFrame, tables: LoadTables, feed: Feed = FLAT
) -> DataFrame:
    """Refresh once per landing date, in chronological order, and return all refresh records."""
    changes = ChangeLog(tables)
    for day in _retry_with_file_inspection(
        partial(_get_pending_days, landed, feed, changes)
    ):
        _retry_with_file_inspection(
            partial(_refresh, landed, feed, tables, changes, day)
        )
    return changes.records(REFRESHES_SCHEMA)


def _retry_with_file_inspection(operation: Callable, inspect: bool = False):
    """Run an idempotent operation. On a read failure, retry it with file inspection unless that was already enabled."""
    try:
        return operation(inspect=inspect)
    except Exception as exc:
        if inspect or not is_read_failure(exc):
            raise
        log.warning("a file could not be read; inspecting all that are waiting")
        return operation(inspect=True)


def _get_pending_days(
    landed: str | DataFrame, feed: Feed, changes: ChangeLog, inspect: bool
) -> list[date]:
    if isinstance(landed, str):
        if not (
            file_batch := find_pending_batch(
                landed, feed.schema, get_file_ledger(feed, changes), inspect=inspect
            )
        ):
            return []
        landed = file_batch.rows
    last_refresh_date = _get_last_refresh_date(changes)
    landing_dates = landed.select(to_date("landed_at")).distinct().collect()
    if inspect and not landing_dates:
        # No rows are pending, but corrupt files still need to be recorded in the ledger.
        return [last_refresh_date]
    return sorted(
        {max(day or last_refresh_date, last_refresh_date) for (day,) in landing_dates}
    )


def _refresh(
    landed: str | DataFrame,
    feed: Feed,
    tables: LoadTables,
    changes: ChangeLog,
    day: date | None,
    inspect: bool,
    max_files: int | None = None,
) -> bool:
    """Commit at most one change, and return whether any files were recorded in the ledger."""
    refresh_date = max(day or date.today(), _get_last_refresh_date(changes))
    cutoff_date = refresh_date if day else date.max
    ledger_sections = {}
    if not isinstance(landed, str):
        feed.receive(landed.filter(landed_by(cutoff_date)), tables)
    elif file_batch := find_pending_batch(
        landed,
        feed.schema,
        get_file_ledger(feed, changes),
        cutoff_date,
        inspect,
        max_files,
    ):
        feed.receive(file_batch.rows, tables)
        ledger_sections = {
            "files": file_batch.entries.withColumn("source", lit(feed.member))
        }

    latest_part = tables.received_bars.last_part()
    pending_df = get_pending_bars(tables, changes, latest_part)
    if pending_df is not None and (
        record := _merge_pending_bars(
            pending_df, changes, refresh_date, latest_part, ledger_sections
        )
    ):
        log.info("refreshed %s", record)
    elif ledger_sections:
        change = changes.draft(0)
        change.record(
            change.part(),
            changes.totals(),
            load_id=f"files-{change.part()}",
            source=FROM_RUN,
            rank=NO_RUN,
        )
        changes.commit(change.finish(**ledger_sections), change.part())
    return bool(ledger_sections)


def get_pending_bars(
    tables: LoadTables, changes: ChangeLog, latest_part: str
) -> DataFrame | None:
    """Return the received bars that no load has applied yet, including any left over from a failed refresh."""
    watermark = _get_last_refresh(changes).get("through", "")
    if latest_part == watermark:
        return None
    backlog_runs = defaultdict(list)
    for record in changes.loads:
        if record.get("through", "") > watermark:
            backlog_runs[record["through"]].append(record["snapshot_id"])
    pending_df = tables.received_bars.read().filter(col("part") > watermark)
    for backlog_watermark, run_ids in backlog_runs.items():
        pending_df = pending_df.filter(
            (col("part") > backlog_watermark) | ~col("snapshot_id").isin(run_ids)
        )
    return pending_df


def _merge_pending_bars(
    pending_df: DataFrame,
    changes: ChangeLog,
    day: date,
    latest_part: str,
    ledger_sections: dict,
) -> dict | None:
    last_refresh = _get_last_refresh(changes)
    run_id = col("snapshot_id")
    is_invalid = col("invalid")
    previous_max_run_id = last_refresh.get("newest_run", NO_RUN)
    n_landed, n_late, n_rejected, min_run_id, max_run_id, *key_bounds = pending_df.agg(
        F.count("*"),
        count_if(run_id < previous_max_run_id),
        count_if(is_invalid),
        *(
            agg_func(column)
            for column in (run_id, bar_key())
            for agg_func in (F.min, F.max)
        ),
    ).first()
    if not n_landed:
        return None

    def build_record_fields(merge_counts: dict) -> dict:
        counts = {
            "n_landed": n_landed,
            "n_late": n_late,
            "n_rejected": n_rejected,
            "n_applied": merge_counts["n_inserted"],
        }
        same_day_record = (
            last_refresh if last_refresh.get("landing_date") == day.isoformat() else {}
        )
        progress = {
            "landing_date": day.isoformat(),
            "newest_run": max(max_run_id, previous_max_run_id),
            "through": latest_part,
        }
        return {
            name: count + same_day_record.get(name, 0)
            for name, count in (merge_counts | counts).items()
        } | progress

    valid_df = conform_to_history_schema(
        with_derived_columns(pending_df.filter(~is_invalid)).withColumn("step", run_id),
        keep=["step"],
    )
    batch = MergeBatch(
        f"refresh-{day}-{int(latest_part)}",
        valid_df,
        n_landed - n_rejected,
        *key_bounds,
    )
    return merge_runs(
        changes,
        batch,
        range(min_run_id, max_run_id + 1),
        build_record_fields,
        **ledger_sections,
    )


def _get_last_refresh(changes: ChangeLog) -> dict:
    return next(
        (record for record in reversed(changes.loads) if "landing_date" in record), {}
    )


def _get_last_refresh_date(changes: ChangeLog) -> date:
    return date.fromisoformat(
        _get_last_refresh(changes).get("landing_date", date.min.isoformat())
    )
