"""Tests for lineage when runs, direct loads and late-arriving files write to the same history table."""

import os
import random
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barflow.operators.audit import count_keys
from barflow.operators.bars import with_derived_columns
from barflow.plans.backlog import RunLoader, load_backlog
from barflow.plans.changes import ChangeLog
from barflow.plans.lineage import (
    EVERY_RUN,
    read_claims,
    get_history_with_lineage,
    holders,
    read_effective_claims,
    summarise_claims,
)
from barflow.plans.loading import append_stage, delete_staged_keys, load_stage
from barflow.plans.refresh import catch_up, refresh
from barflow.schemas import (
    FETCHED_BARS_SCHEMA,
    HISTORY_SCHEMA,
    REFRESHES_SCHEMA,
    STAGE_SCHEMA,
)
from barflow.sources.landing import list_file_states, find_pending_batch
from tests.support import (
    SimulatedKill,
    make_arrow_table,
    fail_on_call,
    make_flat_bar,
    make_df,
    make_staged_bar,
    make_stored_bar,
    values,
)

parametrize_run_loaders = pytest.mark.parametrize("take_in", [load_backlog, refresh])


def bar(symbol: str, snapshot_id: int, close: int, day: int = 1, **overrides) -> dict:
    """Build a flat bar with its close as the request ID, so bars with different closes are not duplicates."""
    metadata = {
        "snapshot_id": snapshot_id,
        "request_id": close,
        "landed_at": datetime(2024, 1, day, 23, 59),
    }
    return make_flat_bar(symbol, "1", close=str(close), **metadata) | overrides


def bars(spark, *rows: dict):
    return make_df(spark, rows, FETCHED_BARS_SCHEMA)


def stage(tables, **closes: int) -> None:
    rows = [
        make_staged_bar(symbol, "1", close=str(close))
        for symbol, close in closes.items()
    ]
    tables.stage.replace(make_df(tables.warehouse.spark, rows, STAGE_SCHEMA))


def collect_lineage(tables) -> list[tuple]:
    change_log = ChangeLog(tables)
    totals = change_log.totals()
    assert (totals.n_rows, totals.n_keys, totals.n_distinct) == count_keys(
        tables.history.read()
    ).first()
    return sorted(
        values(
            get_history_with_lineage(change_log),
            "symbol",
            "close",
            "source",
            "snapshot_id",
        )
    )


@pytest.fixture
def land(tmp_path):
    def write_file(name: str, *rows: dict) -> None:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        pq.write_table(make_arrow_table(rows, FETCHED_BARS_SCHEMA), tmp_path / name)

    return write_file


def test_late_arriving_file_is_applied_once_regardless_of_timestamps(
    tables, land, tmp_path
):
    land("second.parquet", bar("A", 2, 20, day=2))
    refresh(str(tmp_path), tables, date(2024, 1, 2))
    land(
        "from [last] week/50% {late}.parquet",
        bar("A", 1, 10),
        bar("B", 1, 11),
        bar("C", 1, 12, low=None),
    )
    catch_up(str(tmp_path), tables)
    last_part = tables.changes.last_part()
    records = catch_up(str(tmp_path), tables)
    refresh(str(tmp_path), tables)
    assert tables.changes.last_part() == last_part
    assert values(records) == [(date(2024, 1, 2), 4, 3, 1, 2, 0, 2, 2)]
    assert collect_lineage(tables) == [("A", 20, "run", 2), ("B", 11, "run", 1)]
    assert values(tables.quarantine.read(), "pk") == [("C1",)]


def test_reads_landing_files_partitioned_by_run(spark, tables, tmp_path):
    bars(spark, bar("A", 1, 10), bar("A", 2, 20)).write.partitionBy(
        "snapshot_id"
    ).parquet(f"{tmp_path}/runs")
    batch = find_pending_batch(
        f"{tmp_path}/runs", FETCHED_BARS_SCHEMA, ChangeLog(tables).section("files")
    )
    assert values(batch.rows, "snapshot_id", "close") == [(1, "10"), (2, "20")]


def test_late_arriving_row_from_table_source_is_loaded(spark, tables):
    refresh(bars(spark, bar("A", 2, 20, day=2)), tables, date(2024, 1, 2))
    refresh(
        bars(spark, bar("A", 2, 20, day=2), bar("B", 1, 11)), tables, date(2024, 1, 3)
    )
    assert values(tables.history.read(), "pk") == [("A1",), ("B1",)]


def test_file_ledger_skips_processed_files_and_commits_atomically_with_rows(
    tables, land, tmp_path, monkeypatch
):
    def get_pending() -> tuple[list[str], list[tuple]] | None:
        batch = find_pending_batch(
            str(tmp_path), FETCHED_BARS_SCHEMA, ChangeLog(tables).section("files")
        )
        file_names = batch and sorted(
            path.split("/")[-1] for path in batch.rows.inputFiles()
        )
        return batch and (file_names, values(batch.rows, "symbol"))

    land("whole", bar("A", 1, 10))
    land("two_days", bar("B", 1, 11), bar("C", 2, 12, day=2))
    land("empty")
    fail_on_call(monkeypatch, ChangeLog, "commit", 1)
    with pytest.raises(SimulatedKill):
        refresh(str(tmp_path), tables, date(2024, 1, 1))
    assert (
        get_pending()[0] == ["empty", "two_days", "whole"]
        and tables.history.read().isEmpty()
    )
    refresh(str(tmp_path), tables, date(2024, 1, 1))
    assert get_pending() == (["two_days"], [("C",)])

    land("whole", bar("A", 1, 10), bar("D", 1, 13))
    refresh(str(tmp_path), tables, date(2024, 1, 2))
    land("only_copies", bar("A", 1, 10))
    refresh(str(tmp_path), tables, date(2024, 1, 3))
    assert get_pending() is None
    assert values(tables.history.read(), "symbol") == [("A",), ("B",), ("C",), ("D",)]
    assert values(
        ChangeLog(tables).records(REFRESHES_SCHEMA), "n_landed", "n_rows"
    ) == [(2, 2), (2, 4)]


@parametrize_run_loaders
def test_direct_load_is_overwritten_by_newer_run_but_not_by_late_rows(
    spark, tables, take_in
):
    take_in(
        bars(spark, bar("A", 1, 1), bar("B", 1, 2), bar("C", 1, 3), bar("D", 1, 4)),
        tables,
    )
    stage(tables, A=99, B=98, C=97)
    load_stage(tables)
    stage(tables, D=0)
    delete_staged_keys(tables)
    take_in(
        bars(spark, bar("E", 1, 5), bar("B", 1, 6), bar("D", 1, 7), bar("C", 2, 8)),
        tables,
    )
    preserved_rows = [("A", 99, "stage", None), ("B", 98, "stage", None)]
    assert collect_lineage(tables) == [
        *preserved_rows,
        ("C", 8, "run", 2),
        ("E", 5, "run", 1),
    ]


def test_correction_rewrites_only_keys_with_late_rows(spark, tables):
    load_backlog(
        bars(spark, bar("PURGED", 1, 1), bar("PURGED", 2, 2), bar("B", 2, 3)), tables
    )
    tables.history.replace(tables.history.read().filter("symbol <> 'PURGED'"))
    load_backlog(bars(spark, bar("C", 1, 4), bar("B", 1, 5)), tables)
    assert collect_lineage(tables) == [("B", 3, "run", 2), ("C", 4, "run", 1)]


def test_lineage_of_unchanged_and_null_key_rows_survives_compaction(spark, tables):
    null_key_fields = {"high": "12", "low": "9", "pk": None}
    stored = [
        make_stored_bar("OLD", "1"),
        make_stored_bar("SAME", "1"),
        make_stored_bar("NO KEY", "1", pk=None),
    ]
    tables.history.replace(make_df(spark, stored, HISTORY_SCHEMA))
    staged = [
        make_staged_bar("SAME", "1", high="12", low="9"),
        *[make_staged_bar("NO KEY", "1", **null_key_fields)] * 2,
    ]
    tables.stage.replace(make_df(spark, staged, STAGE_SCHEMA))
    load_stage(tables, load_id="by hand", outranks=EVERY_RUN)
    ChangeLog(tables).fold()
    refresh(bars(spark, bar("SAME", 10**15, 1)), tables)
    assert values(
        get_history_with_lineage(ChangeLog(tables)),
        "symbol",
        "close",
        "source",
        "load_id",
    ) == [
        ("NO KEY", 11, "history", None),
        *[("NO KEY", 11, "stage", "by hand")] * 2,
        ("OLD", 11, "history", None),
        ("SAME", 11, "stage", "by hand"),
    ]


def test_mixed_loads_match_in_memory_reference_model(spark, tables):
    rng = random.Random(5)
    closes = iter(range(1, 1000))
    expected_state = {}
    latest_run = 0

    def update_expected(
        symbol: str, rank: tuple, close: int, overwrite: bool = True
    ) -> None:
        old_rank, rows = expected_state.get(symbol, ((), []))
        if rank >= old_rank:
            expected_state[symbol] = rank, (
                [close] if overwrite and rank > old_rank else [*rows, close]
            )

    jobs = [
        refresh,
        load_backlog,
        load_stage,
        refresh,
        append_stage,
        load_backlog,
        refresh,
        load_backlog,
    ]
    for step, job in enumerate(jobs, start=1):
        if job in (load_stage, append_stage):
            staged = {symbol: next(closes) for symbol in rng.sample("ABCDEFGHIJKL", 4)}
            stage(tables, **staged)
            job(tables)
            for symbol, close in staged.items():
                update_expected(
                    symbol, (latest_run, step), close, overwrite=job is load_stage
                )
        else:
            symbols = rng.choices("ABCDEFGHIJKL", k=9)
            rows = [
                bar(symbol, rng.randint(1, 2 + step // 3), next(closes))
                for symbol in symbols
            ]
            job(bars(spark, *rows), tables)
            for row in rows:
                update_expected(
                    row["symbol"], (row["snapshot_id"], 0), row["request_id"]
                )
                latest_run = max(latest_run, row["snapshot_id"])
        expected = sorted(
            (symbol, close)
            for symbol, (_, rows) in expected_state.items()
            for close in rows
        )
        assert (
            sorted(values(tables.history.read(), "symbol", "close")) == expected
        ), f"after load {step}"

    sources = {
        symbol: ("stage", None) if step else ("run", run)
        for symbol, ((run, step), _) in expected_state.items()
    }
    assert collect_lineage(tables) == [
        (symbol, close, *sources[symbol]) for symbol, close in expected
    ]


def get_file_states(tables, directory) -> dict[str, str]:
    files_df = list_file_states(str(directory), ChangeLog(tables).section("files"))
    return {
        path.split("/")[-1]: state for path, state in values(files_df, "path", "state")
    }


def corrupt_parquet_page(path) -> None:
    """Corrupt the first data page of a Parquet file's close column, leaving the footer intact."""
    offset = (
        pq.read_metadata(path)
        .row_group(0)
        .column(FETCHED_BARS_SCHEMA.names.index("close"))
        .data_page_offset
    )
    content = path.read_bytes()
    path.write_bytes(content[:offset] + b"\xff" * 12 + content[offset + 12 :])


@pytest.mark.parametrize("take_in", [refresh, catch_up])
def test_corrupt_files_do_not_block_others_and_load_once_replaced(
    tables, land, tmp_path, settings, take_in
):
    settings({"spark.sql.files.ignoreCorruptFiles": "true"})
    land("sound", bar("A", 1, 10))
    land("empty")
    # Simulate four kinds of unreadable file: truncated, corrupt page, wrong schema and not Parquet.
    land("cut", bar("B", 1, 11))
    (tmp_path / "cut").write_bytes((tmp_path / "cut").read_bytes()[:-20])
    land("garbled", bar("C", 1, 12))
    corrupt_parquet_page(tmp_path / "garbled")
    pq.write_table(pa.table({"snapshot_id": ["first"]}), tmp_path / "mistyped")
    (tmp_path / "text").write_text("symbol,close")

    take_in(str(tmp_path), tables)
    damaged_states = dict.fromkeys(["cut", "garbled", "mistyped", "text"], "damaged")
    assert get_file_states(tables, tmp_path) == damaged_states | {
        "sound": "taken",
        "empty": "taken",
    }
    last_part = tables.changes.last_part()
    take_in(str(tmp_path), tables)
    assert tables.changes.last_part() == last_part and values(
        tables.history.read(), "symbol"
    ) == [("A",)]

    land("cut", bar("B", 1, 11))
    take_in(str(tmp_path), tables)
    assert values(tables.history.read(), "symbol") == [("A",), ("B",)]


def test_file_is_retried_after_transient_storage_failure(tables, land, tmp_path):
    land("bars", bar("A", 1, 10), bar("B", 1, 11, day=2))
    path = tmp_path / "bars"
    content = path.read_bytes()
    mtime_ns = path.stat().st_mtime_ns
    refresh(str(tmp_path), tables, date(2024, 1, 1))
    assert get_file_states(tables, tmp_path) == {"bars": "partly_taken"}

    # Simulate a transient read failure: the content is corrupt, but the size and mtime are unchanged.
    corrupt_parquet_page(path)
    os.utime(path, ns=(mtime_ns, mtime_ns))
    refresh(str(tmp_path), tables, date(2024, 1, 2), inspect=True)
    assert get_file_states(tables, tmp_path) == {"bars": "damaged"}
    path.write_bytes(content)
    os.utime(path, ns=(mtime_ns, mtime_ns))
    assert values(catch_up(str(tmp_path), tables), "n_landed", "n_rows") == [
        (1, 1),
        (1, 2),
    ]
    assert get_file_states(tables, tmp_path) == {"bars": "taken"}


def test_claim_summary_supersedes_all_earlier_claims(spark, tables):
    run_rows = (
        bar(symbol, run, 10 * run + index)
        for run in (1, 2, 3)
        for index, symbol in enumerate("ABC")
    )
    load_backlog(bars(spark, *run_rows), tables)
    stage(tables, A=99)
    load_stage(tables, load_id="by hand")
    change_log = ChangeLog(tables)
    before = values(holders(read_effective_claims(change_log)))
    for _ in range(2):
        summarise_claims(change_log)
    assert (
        len(change_log.loads) == 5
        and values(holders(read_effective_claims(change_log))) == before
    )
    assert (
        read_claims(change_log, change_log.loads).count(),
        read_effective_claims(change_log).count(),
    ) == (10, 4)
    assert read_effective_claims(change_log, from_rank=4).isEmpty()

    change_log.fold()
    refresh(
        bars(spark, bar("A", 3, 1), bar("B", 1, 2), bar("C", 3, 3), bar("D", 1, 4)),
        tables,
    )
    summarise_claims(ChangeLog(tables))
    assert read_effective_claims(ChangeLog(tables)).count() == 5
    run_lineage = [
        ("B", 31, "run", 3),
        ("C", 3, "run", 3),
        ("C", 32, "run", 3),
        ("D", 4, "run", 1),
    ]
    assert collect_lineage(tables) == [("A", 99, "stage", None), *run_lineage]


def test_run_rejected_after_summary_reverts_keys_to_previous_run(spark, tables):
    def load(*rows: dict) -> None:
        RunLoader(tables, whole_runs=True).load(
            with_derived_columns(bars(spark, *rows))
        )

    load(bar("A", 1, 10), bar("A", 2, 20))
    summarise_claims(ChangeLog(tables))
    load(bar("A", 2, 20), bar("B", 2, 21, low=None))
    assert collect_lineage(tables) == [("A", 10, "run", 1)]
    summarise_claims(ChangeLog(tables))
    assert values(read_effective_claims(ChangeLog(tables)), "pk", "step") == [("A1", 1)]
