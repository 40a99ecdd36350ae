"""Entry points that run each streaming job over all available data in a data directory.

Each job keeps its tables and checkpoint in its own scratch database, and returns its output table.
"""

from pyspark.sql import DataFrame, SparkSession

from barflow.plans.tables import LoadTables
from barflow.sources.datasets import stream_dataset
from barflow.sources.tables import Warehouse
from barflow.streaming import bars, responses
from barflow.streaming.batches import Progress


def _build_stream_config(warehouse: Warehouse) -> Progress:
    return Progress(warehouse.folder("progress"))


def refresh_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply landed runs to the history table, atomically and in order, and return the table."""
    tables = LoadTables.trial(spark, data_dir, history=True)
    staging_store = responses.Inbox(tables.warehouse, "landed_bars")
    response_stream = stream_dataset(spark, data_dir, "response_archive")
    responses.refresh_history(
        response_stream, staging_store, tables, _build_stream_config(tables.warehouse)
    ).awaitTermination()
    return tables.history.read()


def stream_stage_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate landed responses by request, parse them into keyed bars, and return the bars."""
    warehouse = Warehouse.scratch(spark)
    staging_store = responses.Inbox(warehouse, "landed_bars")
    response_stream = stream_dataset(spark, data_dir, "response_archive")
    responses.stage_landed_responses(
        response_stream, staging_store, _build_stream_config(warehouse)
    ).awaitTermination()
    return staging_store.bars()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request failures in sliding one-hour windows."""
    warehouse = Warehouse.scratch(spark)
    response_stream = stream_dataset(spark, data_dir, "response_archive")
    responses.monitor_fetch_health(
        response_stream, warehouse, "fetch_health", _build_stream_config(warehouse)
    ).awaitTermination()
    return warehouse.table("fetch_health").read()


def stream_upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each bar."""
    warehouse = Warehouse.scratch(spark)
    latest_bars = warehouse.table("newest_bars")
    bar_stream = stream_dataset(spark, data_dir, "fetched_bars")
    bars.upsert_latest_bars(
        bar_stream, latest_bars, _build_stream_config(warehouse)
    ).awaitTermination()
    return latest_bars.read()


def stream_restatement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every bar received with more than one distinct closing price."""
    warehouse = Warehouse.scratch(spark)
    close_log = bars.create_close_log(warehouse, "delivered_closes")
    alerts = warehouse.table("restatement_alerts")
    bar_stream = stream_dataset(spark, data_dir, "fetched_bars")
    bars.alert_on_restatements(
        bar_stream, close_log, alerts, _build_stream_config(warehouse)
    ).awaitTermination()
    return alerts.read()


def stream_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally audit each run for duplicate keys."""
    warehouse = Warehouse.scratch(spark)
    bar_stream = stream_dataset(spark, data_dir, "fetched_bars")
    bars.audit_streaming_keys(
        bar_stream, warehouse, "key_audits", _build_stream_config(warehouse)
    ).awaitTermination()
    return warehouse.table("key_audits").read()
