"""Tests for the data written by maintenance and export jobs. Their reports are compared with SQL elsewhere."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from barflow.operators.audit import audit_key
from barflow.operators.responses import extract_bars
from barflow.plans import archives, maintenance
from barflow.plans.tables import LoadTables
from barflow.reports.watchlists import find_symbols_to_refetch
from barflow.schemas import (
    BARS_SCHEMA,
    FIELD_COLUMNS,
    HISTORY_SCHEMA,
    RESPONSES_SCHEMA,
    RESPONSE_ARCHIVE_SCHEMA,
)
from barflow.sources.datasets import read_dataset
from barflow.sources.quotes import QuoteService, fetch_responses
from barflow.sources.tables import VersionedTable
from tests.support import (
    SimulatedKill,
    assert_same_rows,
    body,
    fail_on_call,
    make_df,
    run_sql,
    make_stored_bar,
    values,
)


@pytest.fixture
def dataset(spark, awkward_dir):
    return lambda name: read_dataset(spark, awkward_dir, name)


@pytest.fixture
def trial(spark, awkward_dir):
    return LoadTables.trial(spark, awkward_dir, history=True)


def test_deduplicated_history_keeps_schema_and_passes_key_audit(spark, tables):
    rows = [
        make_stored_bar("A", "1", 1.0, pk=None),
        make_stored_bar("A", "1", 2.0, pk="WRONG"),
        make_stored_bar("B", "1", pk="WRONG"),
    ]
    tables.history.replace(make_df(spark, rows, HISTORY_SCHEMA))
    deduplicated_df = maintenance.deduplicate_history(tables.history)
    assert values(deduplicated_df, "pk", "close", "n_rows") == [
        ("A1", 2.0, 2),
        ("B1", 11.0, 1),
    ]
    assert tables.history.read().columns == HISTORY_SCHEMA.names
    tables.history.append(make_df(spark, [make_stored_bar("C", "1")], HISTORY_SCHEMA))
    assert audit_key(tables.history.read()).first()[:2] == (3, 3)


def test_drops_all_stale_month_labels_in_one_run(trial, dataset):
    removed_df = maintenance.drop_stale_month_labels(trial.history)
    assert_same_rows(
        trial.history.read(),
        dataset("price_history")
        .join(removed_df, ["symbol", "week_from"], "anti")
        .select(*HISTORY_SCHEMA.names),
    )
    assert maintenance.drop_stale_month_labels(trial.history).isEmpty()


def test_interrupted_purge_does_not_lose_or_duplicate_rows(trial, dataset, monkeypatch):
    archive_table = trial.warehouse.append_only("purged")
    watchlist_df = dataset("watchlist")
    fail_on_call(monkeypatch, VersionedTable, "publish", 1)
    with pytest.raises(SimulatedKill):
        maintenance.purge_unlisted_symbols(trial.history, watchlist_df, archive_table)
    for _ in range(2):
        maintenance.purge_unlisted_symbols(
            trial.history, watchlist_df.filter("symbol <> 'FLAT'"), archive_table
        )
        assert_same_rows(
            trial.history.read().union(archive_table.read().drop("part")),
            dataset("price_history"),
        )
    assert trial.history.read().filter("symbol = 'FLAT'").isEmpty()


def test_migration_partitions_by_year_and_reports_invalid_columns(spark, warehouse):
    rows = [
        make_stored_bar("A", "2023-12-29"),
        make_stored_bar("A", "1492-10-12", high=" -1e1"),
        make_stored_bar("A", "2024-02-30", low="NaN", volume="+1"),
    ]
    quarantine_table = warehouse.table("quarantine")
    typed_df = maintenance.migrate_to_typed(
        make_df(spark, rows, HISTORY_SCHEMA),
        warehouse.table("typed", partition_key="bar_year"),
        quarantine_table,
    )
    assert values(typed_df, "bar_year", "high", "volume") == [
        (1492, -10.0, 1000),
        (2023, 12.0, 1000),
    ]
    assert {path.split("/")[-2] for path in typed_df.inputFiles()} == {
        "bar_year=1492",
        "bar_year=2023",
    }
    assert values(quarantine_table.read(), "low", "faulty_columns") == [
        ("NaN", ["week_from", "low", "volume"])
    ]


def test_exported_documents_round_trip_to_same_bars(
    spark, dataset, awkward_dir, tmp_path
):
    output_dir = str(tmp_path / "documents")
    archives.export_series_documents(dataset("fetched_bars"), output_dir)
    latest_bars_sql = f"""
        SELECT {", ".join(BARS_SCHEMA.names)} FROM fetched_bars
        QUALIFY row_number() OVER (PARTITION BY symbol, week_from ORDER BY snapshot_id DESC, request_id DESC) = 1"""
    assert_same_rows(
        extract_bars(spark.read.schema(RESPONSES_SCHEMA).parquet(output_dir)),
        run_sql(latest_bars_sql, awkward_dir),
    )


def test_inferred_schema_keeps_all_fields_despite_name_collisions(
    spark, dataset, tmp_path
):
    archive_df = dataset("response_archive")
    output_dir = str(tmp_path / "wide")
    report = archives.write_bars_with_inferred_columns(archive_df, output_dir).collect()
    output_table = pq.read_table(output_dir)
    assert_same_rows(
        output_table.select(BARS_SCHEMA.names), extract_bars(archive_df.distinct())
    )
    assert {row.column_name: row.n_null for row in report} == {
        name: output_table[name].null_count for name in output_table.column_names[2:]
    }
    assert {row.field for row in report if row.field != row.column_name} == {
        *FIELD_COLUMNS,
        "symbol",
    }


def test_inferred_schema_preserves_values_of_very_wide_responses(spark, tmp_path):
    field_names = [
        "1. open",
        "Open",
        "open",
        "open (2)",
        "a.b `c`",
        *(f"field {i}" for i in range(10_001)),
    ]
    response = {
        "request_id": 1,
        "symbol": "A",
        "status": 200,
        "body": body({"1": {name: name for name in field_names}}),
    }
    archives.write_bars_with_inferred_columns(
        make_df(spark, [response], RESPONSE_ARCHIVE_SCHEMA), str(tmp_path / "wide")
    )
    renamed = {"1. open": "open", "open": "open (2) (2)"}
    expected = {"week_from": "1", "symbol": "A"} | {
        renamed.get(name, name): name for name in field_names
    }
    assert pq.read_table(tmp_path / "wide").to_pylist() == [expected]


def test_compacted_archive_keeps_responses_unchanged(warehouse, dataset):
    archive_df = dataset("response_archive")
    compacted_df = archives.compact_archive(
        archive_df, warehouse.table("compacted")
    ).select(*archive_df.columns)
    assert_same_rows(
        compacted_df, archive_df.distinct().join(compacted_df, "request_id", "semi")
    )


def test_redaction_changes_only_api_keys(warehouse, dataset):
    archive_df = dataset("response_archive")
    redacted_table = warehouse.table("shareable")
    archives.redact_archive(archive_df, redacted_table)
    assert_same_rows(redacted_table.read().drop("error"), archive_df.drop("error"))
    assert redacted_table.read().filter(col("error").contains("made-up")).isEmpty()


def test_retry_list_can_be_fetched(dataset):
    retry_df = find_symbols_to_refetch(dataset("watchlist"), dataset("responses"))
    # The URL and API key are dummy values.
    service = QuoteService(
        "https://quotes.invalid", "made-up", transport=lambda url, timeout: (200, "{}")
    )
    assert values(fetch_responses(retry_df, service), "symbol") == values(
        retry_df, "symbol"
    )
