"""Tests for streaming jobs with out-of-order and duplicate rows across files, injected failures and restarts."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barflow.plans.backlog import RunLoader
from barflow.plans.changes import ChangeLog
from barflow.plans.tables import LoadTables
from barflow.schemas import (
    DATASET_SCHEMAS,
    FETCHED_BARS_SCHEMA,
    RESPONSE_ARCHIVE_SCHEMA,
)
from barflow.sources.datasets import dataset_path, stream_files
from barflow.sources.tables import AppendOnlyTable, VersionedTable
from barflow.streaming import bars, responses, sql
from barflow.streaming.batches import Progress, UpsertTable
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    body,
    fail_on_call,
    fields,
    get_executed_plan,
    make_flat_bar,
    run_sql,
    values,
)


def stage_bars(stream, warehouse, progress):
    staging_store = responses.Inbox(warehouse, "result")
    return responses.stage_landed_responses(stream, staging_store, progress)


def fetch_health(stream, warehouse, progress):
    return responses.monitor_fetch_health(stream, warehouse, "result", progress)


def newest_bars(stream, warehouse, progress):
    return bars.upsert_latest_bars(stream, warehouse.table("result"), progress)


def restatements(stream, warehouse, progress):
    return bars.alert_on_restatements(
        stream,
        bars.create_close_log(warehouse, "closes"),
        warehouse.table("result"),
        progress,
    )


def key_audits(stream, warehouse, progress):
    return bars.audit_streaming_keys(stream, warehouse, "result", progress)


@pytest.mark.parametrize(
    ("job", "dataset", "statement", "dies_after"),
    [
        (
            stage_bars,
            "response_archive",
            sql.STREAM_STAGE_BARS,
            (AppendOnlyTable, "add"),
        ),
        (
            fetch_health,
            "response_archive",
            sql.STREAM_FETCH_HEALTH,
            (VersionedTable, "publish"),
        ),
        (
            newest_bars,
            "fetched_bars",
            sql.STREAM_UPSERT_BARS,
            (VersionedTable, "append"),
        ),
        (
            restatements,
            "fetched_bars",
            sql.STREAM_RESTATEMENT_ALERTS,
            (AppendOnlyTable, "add"),
        ),
        (
            key_audits,
            "fetched_bars",
            sql.STREAM_DUPLICATE_AUDIT,
            (VersionedTable, "publish"),
        ),
    ],
    ids=["stage_bars", "fetch_health", "newest_bars", "restatements", "key_audits"],
)
def test_micro_batching_and_restarts_do_not_change_result(
    spark,
    warehouse,
    awkward_dir,
    tmp_path,
    monkeypatch,
    job,
    dataset,
    statement,
    dies_after,
):
    source_table = pq.read_table(dataset_path(awkward_dir, dataset))
    splits = [
        source_table.take(list(range(offset, source_table.num_rows, 3)))
        for offset in range(3)
    ]

    def run_job():
        stream = stream_files(
            spark, str(tmp_path), DATASET_SCHEMAS[dataset], files_per_batch=1
        )
        job(
            stream, warehouse, Progress(warehouse.folder("progress"))
        ).awaitTermination()

    pq.write_table(splits[0], tmp_path / "0.parquet")
    run_job()
    for index in (1, 2):
        pq.write_table(splits[index], tmp_path / f"{index}.parquet")
    fail_on_call(monkeypatch, *dies_after, 1, RuntimeError, after=True)
    with pytest.raises(StreamingQueryException, match="made to fail"):
        run_job()
    run_job()
    assert_same_rows(warehouse.table("result").read(), run_sql(statement, awkward_dir))

    if job is stage_bars:
        staging_store = responses.Inbox(warehouse, "result")
        request_ids_df = (
            staging_store.quarantine.read()
            .select("request_id")
            .union(staging_store.bars().select("request_id").distinct())
        )
        assert values(request_ids_df) == sorted(
            {(request_id,) for request_id in source_table["request_id"].to_pylist()},
            key=repr,
        )


def test_refresh_loads_whole_runs_in_order_despite_late_data(
    spark, warehouse, tmp_path, monkeypatch
):
    def write_responses(name: str, *records: tuple) -> None:
        rows = [
            {
                "request_id": request_id,
                "snapshot_id": snapshot_id,
                "symbol": symbol,
                "status": 200,
                "body": close and body({"1": fields(close=close)}),
            }
            for request_id, snapshot_id, symbol, close in records
        ]
        pq.write_table(
            make_arrow_table(rows, RESPONSE_ARCHIVE_SCHEMA),
            Path(tmp_path, f"{name}.parquet"),
        )

    def run_refresh() -> LoadTables:
        tables = LoadTables.named(warehouse)
        stream = stream_files(spark, str(tmp_path), RESPONSE_ARCHIVE_SCHEMA)
        staging_store = responses.Inbox(warehouse, "inbox")
        responses.refresh_history(
            stream, staging_store, tables, Progress(warehouse.folder("progress"))
        ).awaitTermination()
        return tables

    write_responses(
        "first",
        (1, 1, "A", "1"),
        (2, 2, "A", "2"),
        (2, 2, "A", "2"),
        (3, 3, "A", "3"),
        (4, 3, "B", "n/a"),
        (5, 4, "A", None),
    )
    tables = run_refresh()
    assert values(tables.history.read(), "pk", "close") == [("A1", 2.0)]
    assert values(
        RunLoader(tables).finished_runs(), "snapshot_id", "status", "verdict"
    ) == [
        (1, "loaded", "ok"),
        (2, "loaded", "ok"),
        (3, "refused", "error"),
        (4, "empty", "error"),
    ]

    write_responses("late", (6, 1, "A", "6"), (7, 1, "C", "7"), (2, 2, "A", "2"))
    # Fail both the commit that publishes the correction and its retry.
    for call_number in (1, 2):
        fail_on_call(monkeypatch, ChangeLog, "commit", call_number, RuntimeError)
    with pytest.raises(StreamingQueryException, match="made to fail"):
        run_refresh()
    assert values(tables.history.read(), "pk", "close") == [("A1", 2.0)]
    assert values(run_refresh().history.read(), "pk", "close") == [
        ("A1", 2.0),
        ("C1", 7.0),
    ]

    write_responses("invalid half of run 2", (8, 2, "D", "n/a"))
    assert values(run_refresh().history.read(), "pk", "close") == [
        ("A1", 1.0),
        ("A1", 6.0),
        ("C1", 7.0),
    ]
    assert values(
        RunLoader(tables).finished_runs(), "snapshot_id", "status", "verdict", "n_rows"
    ) == [
        (1, "loaded", "duplicates", 3),
        (2, "refused", "error", 3),
        (3, "refused", "error", 3),
        (4, "empty", "error", 3),
    ]


def test_running_stream_processes_files_as_they_arrive(spark, warehouse, tmp_path):
    table = warehouse.table("result")
    stream = stream_files(spark, str(tmp_path), FETCHED_BARS_SCHEMA)
    query = bars.upsert_latest_bars(
        stream, table, Progress(warehouse.folder("progress"), every="1 second")
    )
    try:
        for snapshot_id, expected_snapshot_id in [(2, 2), (1, 2), (3, 3)]:
            row = make_flat_bar(
                "A", "1", snapshot_id=snapshot_id, request_id=snapshot_id
            )
            # Spark ignores dot-prefixed files, so writing one and renaming it prevents reads of a partial file.
            pq.write_table(
                make_arrow_table([row], FETCHED_BARS_SCHEMA), tmp_path / ".landing"
            )
            (tmp_path / ".landing").rename(tmp_path / f"{snapshot_id}.parquet")
            query.processAllAvailable()
            assert values(table.read(), "snapshot_id") == [(expected_snapshot_id,)]
    finally:
        query.stop()


def test_upsert_table_compacts_superseded_rows(spark, warehouse):
    table = warehouse.table("t")
    batches = [
        spark.sql(f"SELECT id AS k, {version} AS version FROM range(0, 4, 1, 1)")
        for version in (1, 3, 2)
    ]
    upsert_table = UpsertTable(table, batches[0].schema, ["k"], ["version"])
    stored_row_counts = []
    for batch_df in batches:
        upsert_table.upsert(batch_df)
        stored_row_counts.append(spark.table(table.version()).count())
    assert stored_row_counts == [4, 8, 4]
    assert values(table.read()) == [(k, 3) for k in range(4)]


def test_close_log_lookup_prunes_year_partitions_and_does_not_shuffle_the_log(
    spark, warehouse, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    close_log = bars.create_close_log(warehouse, "closes")
    df = spark.sql("SELECT string(id) pk, id % 2 year FROM range(8)")
    close_log.add("first", df)
    matched_df = bars.lookup_logged_closes(close_log, df.filter("pk = '3'"), [1])
    assert values(matched_df, "pk") == [("3",)]
    plan = get_executed_plan(matched_df)
    assert (
        re.search(r"Bucketed: true.*PartitionFilters: \[.*year#\d+L = 1", plan)
        and plan.count("Exchange") == 1
    )
