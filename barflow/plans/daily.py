"""End-to-end daily pipeline, from API responses or symbol lists to a run report."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from barflow.errors import AllRequestsFailed
from barflow.operators.audit import (
    ERROR,
    NOTIFICATION_MESSAGES,
    OK,
    NOTIFICATION_SUBJECT,
    with_notification,
)
from barflow.plans.changes import ChangeLog, Totals
from barflow.plans.fetching import Fetch
from barflow.plans.loading import load_stage
from barflow.plans.staging import land_responses, stage_responses
from barflow.plans.tables import LoadTables
from barflow.plans.template import parse_process_date
from barflow.schemas import MONTHLY_SERIES
from barflow.sources.quotes import QuoteService
from barflow.sources.tables import VersionedTable

log = logging.getLogger(__name__)


def run_daily_load(
    responses: DataFrame,
    tables: LoadTables,
    member: str = MONTHLY_SERIES,
    process_date: str | None = None,
) -> DataFrame:
    """Stage one run's responses, load them atomically, audit the keys, and return the run report.

    The report is a single row, also stored in `tables.run_reports`. Its `status` is `ok`,
    `duplicates`, or `error` if nothing was loaded; `subject` and `message` hold the notification text.
    If every request failed, the report is written before `AllRequestsFailed` is raised.

    Counting needs no extra scans. The counts are observed during the writes, and the audit carries
    the history's exact totals forward from the previous load.
    """
    run_date = parse_process_date(process_date).isoformat()
    changes = ChangeLog(tables)
    load_id = f"{run_date}-{uuid4().hex[:8]}"
    try:
        staged = stage_responses(responses, tables, member, run_date)
    except AllRequestsFailed as exc:
        counts = {
            "n_requests": exc.n_requests,
            "n_failed": exc.n_requests,
            "n_staged": 0,
            "n_deleted": 0,
        }
        _write_run_report(
            tables, load_id, run_date, counts, changes.totals(), loaded=False
        )
        raise
    result = load_stage(tables, load_id=load_id, changes=changes)
    counts = {
        "n_requests": staged.n_requests,
        "n_failed": staged.n_failed,
        "n_staged": staged.n_staged,
    }
    return _write_run_report(
        tables,
        load_id,
        run_date,
        counts | {"n_deleted": result.n_deleted},
        changes.totals(),
        result.n_inserted > 0,
    )


def run_live_load(
    watchlist: DataFrame,
    service: QuoteService,
    landing_table: VersionedTable,
    tables: LoadTables,
    member: str = MONTHLY_SERIES,
    fetch: Fetch | None = None,
) -> DataFrame:
    """Fetch every watchlist symbol into `landing_table` and run the daily load on the responses.

    Symbols are deduplicated across lists, because repeated responses would produce duplicate bars. With
    `fetch`, failed requests are retried and an interrupted run requests only the missing responses.
    """
    symbols = watchlist.groupBy("symbol").agg(F.min("entry_id").alias("entry_id"))
    return run_daily_load(
        land_responses(symbols, service, landing_table, fetch), tables, member
    )


def _write_run_report(
    tables: LoadTables,
    load_id: str,
    run_date: str,
    counts: dict,
    totals: Totals,
    loaded: bool,
) -> DataFrame:
    status = totals.verdict if loaded else ERROR
    counts = counts | {"n_keys": totals.n_keys, "n_distinct": totals.n_distinct}
    report = tables.warehouse.spark.range(1, numPartitions=1).select(
        lit(run_date).alias("process_date"),
        *(lit(count).cast("bigint").alias(name) for name, count in counts.items()),
        lit(status).alias("status"),
    )
    tables.run_reports.add(load_id, with_notification(report))
    log.log(
        logging.INFO if status == OK else logging.WARNING,
        "%s: %s",
        NOTIFICATION_SUBJECT,
        NOTIFICATION_MESSAGES[status],
    )
    return tables.run_reports.read_part(load_id)
