"""Load, maintain and analyse monthly market price bars.

An input is treated as a Parquet path if it contains a slash, and otherwise as a table name in the
database. Secrets are read from environment variables to keep them out of process lists and logs:
BARFLOW_API_KEY, BARFLOW_JDBC_URL, BARFLOW_JDBC_USER and BARFLOW_JDBC_PASSWORD.

The exit status is 0 on success, 1 if a job failed or rejected its input, and 3 if duplicate keys
were found in the history table.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from barflow.cluster import materialize
from barflow.errors import BarflowError
from barflow.operators.audit import DUPLICATES, ERROR, OK, audit_key
from barflow.plans import backlog, daily, loading, maintenance, repairs, staging
from barflow.plans.accounting import classify_landed_bars, count_dispositions
from barflow.plans.allowance import DailyAllowance
from barflow.plans.changes import ChangeLog
from barflow.plans.database import DatabaseHistory
from barflow.plans.feeds import FLAT, Feed, ResponseFeed, get_file_ledger
from barflow.plans.fetching import WAVE_SIZE, Fetch
from barflow.plans.lineage import (
    EVERY_RUN,
    NO_RUN,
    get_history_with_lineage,
    summarise_claims,
)
from barflow.plans.refresh import refresh as refresh_day
from barflow.plans.tables import LoadTables
from barflow.plans.template import parse_process_date
from barflow.schemas import DATASET_SCHEMAS, MONTHLY_SERIES
from barflow.sources.database import Database
from barflow.sources.datasets import stream_files
from barflow.sources.landing import DAMAGED, TAKEN, list_file_states, read_landed
from barflow.sources.quotes import MONTHLY_FUNCTION, QuoteService
from barflow.sources.tables import VersionedTable, Warehouse
from barflow.streaming.batches import Progress
from barflow.streaming.responses import Inbox, refresh_history

log = logging.getLogger(__name__)

EXIT_STATUS = {OK: 0, loading.LOADED: 0, ERROR: 1, loading.REFUSED: 1, DUPLICATES: 3}
QUERY_PACKAGES = ("plans", "operators", "reports", "analytics", "models", "streaming")

Arguments = argparse.Namespace


def _process_date(text: str) -> str:
    return parse_process_date(text).isoformat()


def _run_or_all(text: str) -> int:
    return EVERY_RUN if text == "all" else int(text)


# Options shared across commands, as keyword arguments for argparse.
_OPTIONS = {
    "--database": {
        "default": "barflow",
        "help": "catalog database of the tables (default: %(default)s)",
    },
    "--location": {"help": "folder of the database, if it has to be created"},
    "--history": {
        "default": "price_history",
        "help": "history table (default: %(default)s)",
    },
    "--stage": {"default": "stage", "help": "stage table (default: %(default)s)"},
    "--responses": {"required": True, "help": "input with one run's responses"},
    "--bars": {"required": True, "help": "input with the landed bars"},
    "--watchlist": {"help": "input with the symbol lists"},
    "--symbols": {
        "nargs": "+",
        "help": "the symbols themselves, instead of --watchlist",
    },
    "--series": {
        "default": MONTHLY_SERIES,
        "help": "member of a body that holds the bars (default: %(default)s)",
    },
    "--process-date": {
        "type": _process_date,
        "help": "yyyy-MM-dd; labels the run (default: today)",
    },
    "--service": {
        "required": True,
        "help": "address of the quote service; its key is read from BARFLOW_API_KEY",
    },
    "--function": {
        "default": MONTHLY_FUNCTION,
        "help": "kind of series to request (default: %(default)s)",
    },
    "--concurrency": {
        "type": int,
        "default": 32,
        "help": "requests under way at once (default: %(default)s)",
    },
    "--per-minute": {
        "type": float,
        "help": "most requests per minute (default: no limit)",
    },
    "--timeout": {
        "type": float,
        "default": 30.0,
        "help": "seconds to wait for an answer (default: %(default)s)",
    },
    "--landed": {
        "default": "responses",
        "help": "table for the answers (default: %(default)s)",
    },
    "--fetch-id": {
        "help": "names the fetch; starting it again asks only for what is missing (default: today's date)"
    },
    "--wave-size": {
        "type": int,
        "default": WAVE_SIZE,
        "help": "most requests a stop can cost (default: %(default)s)",
    },
    "--attempts": {
        "type": int,
        "default": 2,
        "help": "most requests for one entry (default: %(default)s)",
    },
    "--allowance": {
        "type": int,
        "help": "stop after so many requests (default: no limit)",
    },
    "--per-day": {
        "type": int,
        "help": "most requests of all fetches in one day, by UTC (default: no limit)",
    },
    "--patience": {
        "type": int,
        "help": "pause once so many requests in a row go unserved (default: never)",
    },
    "--back-off-after": {
        "type": int,
        "help": "stop a task that meets the service's limit so often in a row",
    },
    "--raw": {
        "action": "store_true",
        "help": "the input holds archived responses instead of flat bars",
    },
    "--files-per-change": {
        "type": int,
        "help": "publish a backlog in steps of so many files (default: in one)",
    },
    "--load-id": {
        "help": "names the load; a load whose id the history has had already does nothing"
    },
    "--outranks": {
        "type": _run_or_all,
        "default": NO_RUN,
        "help": "keep runs up to this, or 'all', off these keys",
    },
    "--strict": {
        "action": "store_true",
        "help": "also count a row as invalid if no midpoint can be derived for it",
    },
    "--skip-invalid": {
        "action": "store_true",
        "help": "quarantine invalid rows instead of refusing the stage",
    },
    "--by-month": {
        "action": "store_true",
        "help": "match rows by symbol and calendar month instead of by key",
    },
    "--history-files": {"help": "Parquet files to start the history from"},
    "--stage-files": {"help": "Parquet files to start the stage from"},
    "--landing": {"required": True, "help": "folder in which archived responses land"},
    "--checkpoint": {
        "required": True,
        "help": "shared folder in which the stream records its progress",
    },
    "--every": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "--table": {
        "required": True,
        "help": "table in the SQL database that BARFLOW_JDBC_URL names",
    },
    "--split-at": {
        "type": float,
        "nargs": "*",
        "default": [],
        "help": "midpoints that divide the read among tasks",
    },
    "version": {"help": "a name that the command `retired-versions` lists"},
    "load_id": {"help": "an id that the command `loads` lists"},
    "name": {"help": "a name that the command `queries` lists"},
    "--data": {
        "required": True,
        "help": "folder with the datasets, each as <name>.parquet",
    },
    "--output": {
        "help": "new folder for the result as Parquet (default: show its first rows)"
    },
}
_TABLE_OPTIONS = ("--database", "--location", "--history", "--stage")
_WATCHLIST_OPTIONS = ("--watchlist", "--symbols")
_SERVICE_OPTIONS = (
    "--service",
    "--function",
    "--concurrency",
    "--per-minute",
    "--timeout",
    "--landed",
)
_FETCH_OPTIONS = (
    "--fetch-id",
    "--wave-size",
    "--attempts",
    "--allowance",
    "--per-day",
    "--patience",
    "--back-off-after",
)

_COMMANDS: list[tuple[Callable[[Arguments], str | None], Sequence[str]]] = []


def command(*options: str) -> Callable:
    """Register a function as the subcommand of the same name. The function may return an `EXIT_STATUS` key."""

    def register(handler: Callable) -> Callable:
        _COMMANDS.append((handler, options))
        return handler

    return register


@command(*_TABLE_OPTIONS, "--responses", "--series", "--process-date")
def daily_load(args: Arguments) -> str:
    """Stage one run's responses, upsert them into the history table and check for duplicate keys."""
    tables = _get_load_tables(args)
    responses_df = _read_input(tables, args.responses, "responses")
    return _report_status(
        daily.run_daily_load(responses_df, tables, args.series, args.process_date)
    )


@command(
    *_TABLE_OPTIONS, *_WATCHLIST_OPTIONS, *_SERVICE_OPTIONS, *_FETCH_OPTIONS, "--series"
)
def live_load(args: Arguments) -> str:
    """Fetch every watchlist symbol from the quote service, then run the daily load."""
    service = _service(args)
    tables = _get_load_tables(args)
    watchlist_df = _read_watchlist(tables, args)
    landing_table = tables.warehouse.table(args.landed)
    return _report_status(
        daily.run_live_load(
            watchlist_df,
            service,
            landing_table,
            tables,
            args.series,
            _build_fetch(tables, args),
        )
    )


@command(
    *_TABLE_OPTIONS, *_WATCHLIST_OPTIONS, *_SERVICE_OPTIONS, *_FETCH_OPTIONS, "--series"
)
def fetch(args: Arguments) -> None:
    """Fetch all watchlist entries in batches, retry failures, and store each entry's last response or error."""
    service = _service(args)
    tables = _get_load_tables(args)
    staging.land_responses(
        _read_watchlist(tables, args),
        service,
        tables.warehouse.table(args.landed),
        _build_fetch(tables, args),
    )


@command(*_TABLE_OPTIONS, "--responses", "--series", "--process-date")
def stage(args: Arguments) -> None:
    """Overwrite the staging table with the bars parsed from one run's responses."""
    tables = _get_load_tables(args)
    staging.stage_responses(
        _read_input(tables, args.responses, "responses"),
        tables,
        args.series,
        args.process_date,
    )
    staging.log_preview(tables.stage.read())


@command(*_TABLE_OPTIONS, "--bars", "--process-date")
def stage_flat(args: Arguments) -> None:
    """Overwrite the staging table with bars that are already flattened."""
    tables = _get_load_tables(args)
    bars_df = _read_input(tables, args.bars, "fetched_bars")
    staging.log_preview(
        staging.stage_flat_bars(bars_df, tables.stage, args.process_date)
    )


@command(
    *_TABLE_OPTIONS,
    "--skip-invalid",
    "--by-month",
    "--strict",
    "--load-id",
    "--outranks",
)
def load(args: Arguments) -> str:
    """Upsert the staged rows into the history table, then drop the staging table."""
    load_options = {
        "strict": args.strict,
        "load_id": args.load_id,
        "outranks": args.outranks,
    }
    return loading.load_stage(
        _get_load_tables(args), args.skip_invalid, args.by_month, **load_options
    ).status


@command(*_TABLE_OPTIONS, "--load-id")
def append(args: Arguments) -> None:
    """Append the valid staged rows to the history table without replacing existing rows."""
    loading.append_stage(_get_load_tables(args), args.load_id)


@command(*_TABLE_OPTIONS, "--load-id")
def delete_staged(args: Arguments) -> None:
    """Delete every history row whose key is in the staging table."""
    loading.delete_staged_keys(_get_load_tables(args), args.load_id)


@command(*_TABLE_OPTIONS)
def set_up(args: Arguments) -> None:
    """Create the history table and, if it is empty, run the initial load from the staging table."""
    loading.initialise_history(_get_load_tables(args))


@command(*_TABLE_OPTIONS, "--history-files", "--stage-files")
def adopt(args: Arguments) -> None:
    """Register existing Parquet files as the history or staging table, without copying or modifying them."""
    tables = _get_load_tables(args)
    if args.history_files:
        tables.history.adopt(args.history_files, DATASET_SCHEMAS["price_history"])
    if args.stage_files:
        tables.stage.adopt(args.stage_files, DATASET_SCHEMAS["staged_bars"])


@command(*_TABLE_OPTIONS, "--bars")
def load_backlog(args: Arguments) -> None:
    """Load stored runs sequentially. Rerun the command to resume after an interruption."""
    tables = _get_load_tables(args)
    backlog.load_backlog(
        _read_input(tables, args.bars, "fetched_bars"), tables
    ).orderBy("snapshot_id").show(truncate=False)


@command(
    *_TABLE_OPTIONS,
    "--bars",
    "--raw",
    "--series",
    "--process-date",
    "--files-per-change",
)
def catch_up(args: Arguments) -> None:
    """Ingest all pending flat bars or raw responses that landed by the end of the process date."""
    tables = _get_load_tables(args)
    process_date = parse_process_date(args.process_date)
    source = args.bars if "/" in args.bars else tables.warehouse.table(args.bars).read()
    refresh_day(
        source,
        tables,
        process_date,
        feed=_build_feed(args),
        files_per_change=args.files_per_change,
    )


@command(*_TABLE_OPTIONS, "--bars", "--raw", "--series", "--output")
def account(args: Arguments) -> str:
    """Reconcile each run's landed bars against the history table. Fail if an expected bar is missing."""
    tables = _get_load_tables(args)
    feed = _build_feed(args)
    if "/" in args.bars:
        landed_df = read_landed(
            args.bars, feed.schema, get_file_ledger(feed, ChangeLog(tables))
        )
    else:
        landed_df = tables.warehouse.table(args.bars).read()
    run_counts_df = materialize(
        count_dispositions(
            classify_landed_bars(feed.bars(landed_df), tables), "snapshot_id"
        )
    )
    _write_or_show(run_counts_df.orderBy("snapshot_id"), args)
    return OK if run_counts_df.filter("n_missing > 0").isEmpty() else ERROR


@command(*_TABLE_OPTIONS, "--bars", "--raw", "--series", "--output")
def waiting_files(args: Arguments) -> str:
    """List the files in a landing directory that are not fully ingested. Fail if any file is corrupt."""
    files_df = list_file_states(
        args.bars, get_file_ledger(_build_feed(args), ChangeLog(_get_load_tables(args)))
    ).select("path", "length", "state")
    _write_or_show(
        files_df.filter(files_df["state"] != TAKEN).orderBy("state", "path"), args
    )
    return OK if files_df.filter(files_df["state"] == DAMAGED).isEmpty() else ERROR


@command(*_TABLE_OPTIONS)
def fold(args: Arguments) -> None:
    """Compact the change log into the history table and summarise its key claims, so both are cheap to read."""
    change_log = ChangeLog(_get_load_tables(args))
    summarise_claims(change_log)
    change_log.fold()


@command(*_TABLE_OPTIONS, "--bars")
def backfill(args: Arguments) -> str:
    """Load stored runs in a single batch through the staging table."""
    tables = _get_load_tables(args)
    return backlog.backfill(
        _read_input(tables, args.bars, "fetched_bars"), tables
    ).status


@command(*_TABLE_OPTIONS, "--landing", "--checkpoint", "--every")
def refresh(args: Arguments) -> None:
    """Keep the history table up to date from a stream of landed runs."""
    tables = _get_load_tables(args)
    stream_df = stream_files(
        tables.warehouse.spark, args.landing, DATASET_SCHEMAS["response_archive"]
    )
    staging_store = Inbox(tables.warehouse, f"{args.history}_inbox")
    refresh_history(
        stream_df, staging_store, tables, Progress(args.checkpoint, args.every)
    ).awaitTermination()


@command(*_TABLE_OPTIONS)
def audit(args: Arguments) -> str:
    """Check the history table for duplicate keys."""
    return _report_status(audit_key(_get_load_tables(args).history.read()))


@command(*_TABLE_OPTIONS)
def deduplicate(args: Arguments) -> None:
    """Deduplicate the history table to one row per symbol and period label."""
    maintenance.deduplicate_history(_get_load_tables(args).history)


@command(*_TABLE_OPTIONS)
def repair(args: Arguments) -> None:
    """Repair invalid bars that have an unambiguous fix, delete the other invalid bars, and log both."""
    tables = _get_load_tables(args)
    repairs.repair_history(
        tables, tables.warehouse.append_only(f"{args.history}_repairs")
    )


@command(*_TABLE_OPTIONS)
def drop_stale_labels(args: Arguments) -> None:
    """Delete mid-month history rows that are superseded by a later period label."""
    maintenance.drop_stale_month_labels(_get_load_tables(args).history).show(
        truncate=False
    )


@command(*_TABLE_OPTIONS, *_WATCHLIST_OPTIONS)
def purge(args: Arguments) -> None:
    """Move the rows of symbols that are not on any watchlist to the table `<history>_purged`."""
    tables = _get_load_tables(args)
    watchlist_df = _read_watchlist(tables, args)
    archive_table = tables.warehouse.append_only(f"{args.history}_purged")
    maintenance.purge_unlisted_symbols(
        tables.history, watchlist_df, archive_table
    ).show(truncate=False)


@command(*_TABLE_OPTIONS, "--table")
def send_stage(args: Arguments) -> None:
    """Export the staging table to the SQL database, overwriting the target table."""
    _export_table(_get_load_tables(args).stage, args.table)


@command(*_TABLE_OPTIONS, "--table")
def load_in_database(args: Arguments) -> str:
    """Upsert the valid staged rows into a history table in the SQL database, and check it for duplicate keys."""
    tables = _get_load_tables(args)
    db_history = DatabaseHistory(
        tables.warehouse.spark, _get_database(), args.table, f"{args.table}_stage"
    )
    db_history.load(
        tables.stage.read(), tables.warehouse.table(f"{args.stage}_rejected")
    )
    return db_history.verdict()


@command(*_TABLE_OPTIONS, "--table")
def send_history(args: Arguments) -> None:
    """Export the history table to the SQL database for downstream consumers, overwriting the target table."""
    _export_table(_get_load_tables(args).history, args.table)


@command(*_TABLE_OPTIONS, "--table", "--split-at")
def import_history(args: Arguments) -> None:
    """Initialise the history table from a table in the SQL database."""
    tables = _get_load_tables(args)
    source_df = _get_database().read_table(
        tables.warehouse.spark, args.table, "avg", args.split_at
    )
    loading.import_history(tables.history, source_df)


@command(*_TABLE_OPTIONS)
def retired_versions(args: Arguments) -> None:
    """List the superseded versions of the history and staging tables, which can be dropped."""
    tables = _get_load_tables(args)
    for version in tables.history.retired_versions() + tables.stage.retired_versions():
        print(version)


@command(*_TABLE_OPTIONS, "version")
def restore(args: Arguments) -> None:
    """Restore a retired version of the history table to roll back a repair or other rewrite."""
    _get_load_tables(args).history.restore(args.version)


@command(*_TABLE_OPTIONS)
def loads(args: Arguments) -> None:
    """List the history table's loads, oldest first: id, rows deleted, rows inserted and resulting row count."""
    for record in ChangeLog(_get_load_tables(args)).loads:
        print(
            record["load_id"],
            record.get("n_deleted", 0),
            record.get("n_inserted", 0),
            record["n_rows"],
        )


@command(*_TABLE_OPTIONS, "load_id")
def undo(args: Arguments) -> None:
    """Roll the history table back to before a load. That load and later ones stay logged and keep their key claims."""
    ChangeLog(_get_load_tables(args)).undo(args.load_id)


@command(*_TABLE_OPTIONS, "--symbols", "--output")
def lineage(args: Arguments) -> None:
    """Show which load last wrote each history row's key, optionally filtered by symbol."""
    lineage_df = get_history_with_lineage(ChangeLog(_get_load_tables(args)))
    _write_or_show(
        (
            lineage_df.filter(lineage_df["symbol"].isin(args.symbols))
            if args.symbols
            else lineage_df
        ),
        args,
    )


@command("name", "--data", "--output")
def query(args: Arguments) -> None:
    """Run a report, analysis, model or dry-run load against a data directory without modifying it."""
    query_fn = discover_queries().get(args.name)
    if query_fn is None:
        raise BarflowError(f"there is no query named {args.name}")
    _write_or_show(query_fn(_get_spark_session(lasting_catalog=False), args.data), args)


@command()
def queries(args: Arguments) -> None:
    """List the queries available to the `query` command."""
    for name, query_fn in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn)}")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Collect the public functions of every package's `queries` module."""
    modules = (
        import_module(f"barflow.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _get_spark_session(lasting_catalog: bool = True) -> SparkSession:
    """Return the active session or create one. Tables persist across processes only with a Hive metastore."""
    if session := SparkSession.getActiveSession():
        return session
    builder = SparkSession.builder.appName("barflow").config(
        "spark.ui.enabled", "false"
    )
    return (builder.enableHiveSupport() if lasting_catalog else builder).getOrCreate()


def _get_load_tables(args: Arguments) -> LoadTables:
    return LoadTables.named(
        Warehouse(_get_spark_session(), args.database, args.location),
        args.history,
        args.stage,
    )


def _read_input(tables: LoadTables, source: str, dataset: str) -> DataFrame:
    if "/" in source:
        return tables.warehouse.spark.read.schema(DATASET_SCHEMAS[dataset]).parquet(
            source
        )
    return tables.warehouse.table(source).read()


def _read_watchlist(tables: LoadTables, args: Arguments) -> DataFrame:
    if bool(args.watchlist) == bool(args.symbols):
        raise BarflowError("give either --watchlist or --symbols")
    if args.watchlist:
        return _read_input(tables, args.watchlist, "watchlist")
    entries = [(index, 1, symbol) for index, symbol in enumerate(args.symbols, start=1)]
    return tables.warehouse.spark.createDataFrame(entries, DATASET_SCHEMAS["watchlist"])


def _get_secret(env_var: str) -> str:
    if not os.getenv(env_var):
        raise BarflowError(f"set the environment variable {env_var}")
    return os.environ[env_var]


def _get_database() -> Database:
    return Database(
        _get_secret("BARFLOW_JDBC_URL"),
        os.getenv("BARFLOW_JDBC_USER"),
        os.getenv("BARFLOW_JDBC_PASSWORD"),
    )


def _export_table(source: VersionedTable, target_table: str) -> None:
    n_rows = _get_database().replace_table(target_table, source.read())
    log.info("%s now holds the %d rows of %s", target_table, n_rows, source.name)


def _service(args: Arguments) -> QuoteService:
    return QuoteService(
        address=args.service,
        api_key=_get_secret("BARFLOW_API_KEY"),
        function=args.function,
        max_concurrent_requests=args.concurrency,
        max_requests_per_minute=args.per_minute,
        timeout_seconds=args.timeout,
    )


def _build_fetch(tables: LoadTables, args: Arguments) -> Fetch:
    attempts_table = tables.warehouse.append_only(f"{args.landed}_attempts")
    fetch_id = args.fetch_id or parse_process_date(None).isoformat()
    reservations_table = tables.warehouse.append_only("request_bookings")
    limits = (
        args.allowance,
        (
            None
            if args.per_day is None
            else DailyAllowance(reservations_table, args.per_day)
        ),
        args.patience,
    )
    response_options = {"member": args.series, "back_off_after": args.back_off_after}
    return Fetch(
        attempts_table,
        f"{args.run.__name__}-{fetch_id}",
        args.wave_size,
        args.attempts,
        *limits,
        **response_options,
    )


def _build_feed(args: Arguments) -> Feed:
    return ResponseFeed(args.series) if args.raw else FLAT


def _write_or_show(result_df: DataFrame, args: Arguments) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _report_status(audit_df: DataFrame) -> str:
    row = audit_df.first()
    for name, value in row.asDict().items():
        print(f"{name}: {value}")
    return row.status


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "barflow",
        description=__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barflow").setLevel(logging.INFO)
    try:
        return EXIT_STATUS[args.run(args) or OK]
    except (BarflowError, AnalysisException) as exc:
        log.error("%s", str(exc).splitlines()[0])
        return EXIT_STATUS[ERROR]
