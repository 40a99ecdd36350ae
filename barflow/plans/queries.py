"""Trial runs of the write jobs against a data directory.

Each job writes to its own scratch tables in the cluster's shared directory, leaves the data directory
unchanged, and reads back and returns its output.
"""

from contextlib import suppress
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from barflow.errors import AllRequestsFailed
from barflow.plans import (
    archives,
    backlog,
    daily,
    lineage,
    loading,
    maintenance,
    refresh,
    repairs,
)
from barflow.plans.accounting import classify_landed_bars, count_dispositions
from barflow.plans.changes import ChangeLog
from barflow.plans.feeds import ResponseFeed
from barflow.plans.tables import LoadTables
from barflow.schemas import KEY_COLUMN, LOADS_SCHEMA
from barflow.sources.datasets import dataset_path, read_dataset
from barflow.sources.tables import Warehouse


def daily_price_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily load on one run's responses, and return the history."""
    tables = LoadTables.trial(spark, data_dir, history=True)
    daily.run_daily_load(read_dataset(spark, data_dir, "responses"), tables)
    return tables.history.read()


def daily_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load, and return its counts and status, even if every request failed."""
    tables = LoadTables.trial(spark, data_dir, history=True)
    with suppress(AllRequestsFailed):
        daily.run_daily_load(read_dataset(spark, data_dir, "responses"), tables)
    return tables.run_reports.read().drop("process_date", "subject", "message", "part")


def publish_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staging table in full or reject it, and return the load status and row counts."""
    tables = LoadTables.trial(spark, data_dir, history=True, stage=True)
    load_result = asdict(loading.load_stage(tables))
    status = lit(load_result.pop("status")).alias("status")
    counts = (
        lit(count).cast("bigint").alias(name) for name, count in load_result.items()
    )
    return tables.history.read().agg(status, *counts, F.count("*").alias("n_rows"))


def upsert_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid staged rows, quarantine the rest, and return the history."""
    tables = LoadTables.trial(spark, data_dir, history=True, stage=True)
    loading.load_stage(tables, skip_invalid=True)
    return tables.history.read()


def record_load_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid staged rows, and return the merge action and row count for each key."""
    tables = LoadTables.trial(spark, data_dir, history=True, stage=True)
    loading.load_stage(tables, skip_invalid=True)
    return (
        ChangeLog(tables)
        .section("keys")
        .select(KEY_COLUMN, "action", col("delta").alias("n_rows"))
    )


def journal_repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the staged keys and append the staged rows, repeat both with the same IDs, and return the change log."""
    tables = LoadTables.trial(spark, data_dir, history=True, stage=True)
    for _ in range(2):
        loading.delete_staged_keys(tables, "delete")
        loading.append_stage(tables, "append")
    return ChangeLog(tables).records(LOADS_SCHEMA)


def undo_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history by key, load the staging table, run and roll back the daily load, and return the history."""
    tables = LoadTables.trial(spark, data_dir, history=True, stage=True)
    ChangeLog(tables).fold()
    loading.load_stage(tables, skip_invalid=True, load_id="stage")
    with suppress(AllRequestsFailed):
        daily.run_daily_load(read_dataset(spark, data_dir, "responses"), tables)
    changes = ChangeLog(tables)
    for record in changes.loads:
        if record["load_id"] != "stage":
            changes.undo(record["load_id"])
    return tables.history.read()


def summarise_key_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all stored runs, then the staging table, summarise the claims, and return each key's owning run and load."""
    tables = LoadTables.trial(spark, data_dir, history=True, stage=True)
    backlog.load_backlog(read_dataset(spark, data_dir, "fetched_bars"), tables)
    changes = ChangeLog(tables)
    loading.load_stage(tables, skip_invalid=True, load_id="stage", changes=changes)
    lineage.summarise_claims(changes)
    return lineage.holders(lineage.read_effective_claims(changes))


def upsert_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid staged rows by symbol and calendar month, and return the history."""
    tables = LoadTables.trial(spark, data_dir, history=True, stage=True)
    loading.load_stage(tables, skip_invalid=True, by_month=True)
    return tables.history.read()


def append_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid staged rows to a copy of the history, and return it."""
    tables = LoadTables.trial(spark, data_dir, stage=True)
    tables.history.replace(read_dataset(spark, data_dir, "price_history"))
    return loading.append_stage(tables)


def create_keyed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise the history from the staging table twice, and return it. The second call must be a no-op."""
    tables = LoadTables.trial(spark, data_dir, stage=True)
    loading.initialise_history(tables)
    return loading.initialise_history(tables)


def delete_staged_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete every staged key from the history, and return the remaining rows."""
    return loading.delete_staged_keys(
        LoadTables.trial(spark, data_dir, history=True, stage=True)
    )


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history from all stored runs in a single batch, and return it."""
    tables = LoadTables.trial(spark, data_dir, history=True)
    backlog.backfill(read_dataset(spark, data_dir, "fetched_bars"), tables)
    return tables.history.read()


def store_run_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all stored runs in order, storing only the rows each run changes, and return those deltas."""
    tables = LoadTables.trial(spark, data_dir, history=True)
    return backlog.store_run_deltas(
        read_dataset(spark, data_dir, "fetched_bars"), tables
    )


def catch_up_late_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the history once per landing date, and return each day's counts."""
    return refresh.catch_up(
        dataset_path(data_dir, "fetched_bars"),
        LoadTables.trial(spark, data_dir, history=True),
    )


def refresh_from_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh one history from both the response feed and the flat bar feed, and return it."""
    tables = LoadTables.trial(spark, data_dir, history=True)
    refresh.refresh(
        dataset_path(data_dir, "response_archive"), tables, feed=ResponseFeed()
    )
    refresh.refresh(dataset_path(data_dir, "fetched_bars"), tables)
    return tables.history.read()


def account_for_landed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh through the last run date, load the staging table, and count landed bar dispositions by run and symbol."""
    tables = LoadTables.trial(spark, data_dir, history=True, stage=True)
    last_run_date = (
        read_dataset(spark, data_dir, "load_runs")
        .agg(F.max(to_date("started_at")))
        .first()[0]
    )
    refresh.refresh(dataset_path(data_dir, "fetched_bars"), tables, last_run_date)
    loading.load_stage(tables, skip_invalid=True)
    return count_dispositions(
        classify_landed_bars(read_dataset(spark, data_dir, "fetched_bars"), tables),
        "snapshot_id",
        "symbol",
    )


def repair_faulty_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair invalid stored bars that have an unambiguous fix, quarantine the others, and return the repair log."""
    tables = LoadTables.trial(spark, data_dir, history=True)
    repair_log_df = repairs.repair_history(
        tables, tables.warehouse.append_only("repairs")
    )
    return repair_log_df.select(
        "symbol", "week_from", "outcome", "repaired.*"
    ).withColumnRenamed("label", "new_label")


def deduplicate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history to one row per symbol and label, and return those rows."""
    return maintenance.deduplicate_history(
        LoadTables.trial(spark, data_dir, history=True).history
    )


def drop_stale_month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete superseded mid-month rows from the history, and return what was removed."""
    return maintenance.drop_stale_month_labels(
        LoadTables.trial(spark, data_dir, history=True).history
    )


def purge_unlisted_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the rows of symbols that are on no watchlist, and return a per-symbol summary of the archive."""
    tables = LoadTables.trial(spark, data_dir, history=True)
    watchlist_df = read_dataset(spark, data_dir, "watchlist")
    return maintenance.purge_unlisted_symbols(
        tables.history, watchlist_df, tables.warehouse.append_only("purged_history")
    )


def migrate_typed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history with date and numeric column types, partitioned by year, and return the new table."""
    warehouse = Warehouse.scratch(spark)
    typed_table = warehouse.table("typed_history", partition_key="bar_year")
    quarantine = warehouse.table("quarantine")
    return maintenance.migrate_to_typed(
        read_dataset(spark, data_dir, "price_history"), typed_table, quarantine
    )


def infer_bar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a bar table with a schema inferred from the API responses, and report its columns."""
    archive_df = read_dataset(spark, data_dir, "response_archive")
    return archives.write_bars_with_inferred_columns(
        archive_df, Warehouse.scratch(spark).folder("wide_bars")
    )


def export_series_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write flat bars as one JSON document per symbol, and return the documents."""
    bars_df = read_dataset(spark, data_dir, "fetched_bars")
    documents_df = archives.export_series_documents(
        bars_df, Warehouse.scratch(spark).folder("documents")
    )
    return documents_df.select("symbol", "n_bars", "body")


def compact_response_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive to the responses that introduced a change, and return them."""
    archive_df = read_dataset(spark, data_dir, "response_archive")
    compacted_df = archives.compact_archive(
        archive_df, Warehouse.scratch(spark).table("compacted_archive")
    )
    return compacted_df.select("request_id", "symbol", "snapshot_id", "n_responses")


def redact_request_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the archive with API keys masked, and return its errors."""
    archive_df = read_dataset(spark, data_dir, "response_archive")
    return archives.redact_archive(
        archive_df, Warehouse.scratch(spark).table("shareable_archive")
    )
