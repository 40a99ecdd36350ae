"""Tests for raw-response and batched refreshes, and reconciliation of landed bars. API keys and corruption are fake."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from barflow.cli import main
from barflow.plans.accounting import classify_landed_bars, count_dispositions
from barflow.plans.backlog import load_backlog
from barflow.plans.changes import ChangeLog
from barflow.plans.feeds import FLAT, ResponseFeed
from barflow.plans.loading import load_stage
from barflow.plans.refresh import catch_up, refresh
from barflow.schemas import (
    FETCHED_BARS_SCHEMA,
    REFRESHES_SCHEMA,
    RESPONSE_ARCHIVE_SCHEMA,
)
from barflow.sources.landing import list_file_states
from tests.support import (
    SimulatedKill,
    make_arrow_table,
    body,
    fail_on_call,
    fields,
    values,
)
from tests.test_lineage import bar, bars, stage


def make_response(
    symbol: str, snapshot_id: int, close: int, day: int = 1, **overrides
) -> dict:
    """Build a single-bar response, reusing the close price as the request ID."""
    metadata = {
        "snapshot_id": snapshot_id,
        "request_id": close,
        "landed_at": datetime(2024, 1, day),
    }
    return (
        {"symbol": symbol, "status": 200, "body": body({"1": fields(close=str(close))})}
        | metadata
        | overrides
    )


def test_responses_load_exactly_once_across_restarts_and_share_history_with_flat_bars(
    spark, tables, tmp_path, monkeypatch
):
    failed_response = make_response(
        "C", 2, 22, status=None, body=None, error="no answer for ?apikey=made-up"
    )
    first_batch = [
        make_response("A", 2, 20),
        make_response("B", 2, 21, body='{"Note": "later"}'),
        failed_response,
        failed_response,
    ]
    pq.write_table(
        make_arrow_table(first_batch, RESPONSE_ARCHIVE_SCHEMA), tmp_path / "first"
    )
    fail_on_call(monkeypatch, ChangeLog, "commit", 1)
    with pytest.raises(SimulatedKill):
        refresh(str(tmp_path), tables, date(2024, 1, 1), feed=ResponseFeed())

    late_batch = [
        *first_batch,
        make_response("A", 1, 10, day=2),
        make_response("B", 1, 11, day=2),
    ]
    pq.write_table(
        make_arrow_table(late_batch, RESPONSE_ARCHIVE_SCHEMA), tmp_path / "late"
    )
    refreshes_df = catch_up(str(tmp_path), tables, ResponseFeed())
    assert values(refreshes_df, "n_landed", "n_late", "n_applied") == [
        (1, 0, 1),
        (2, 2, 1),
    ]
    refresh(bars(spark, bar("A", 1, 12), bar("C", 1, 13)), tables)
    assert values(tables.history.read(), "symbol", "close") == [
        ("A", 20),
        ("B", 11),
        ("C", 13),
    ]
    assert values(
        tables.received_failures.read(), "snapshot_id", "symbol", "reason", "error"
    ) == [
        (2, "B", "missing_series", None),
        (2, "C", "transport_error", "no answer for ?apikey=***"),
    ]


def test_files_read_with_wrong_feed_remain_pending_for_correct_feed(tables, tmp_path):
    pq.write_table(
        make_arrow_table([make_response("A", 1, 10)], RESPONSE_ARCHIVE_SCHEMA),
        tmp_path / "answers",
    )
    for feed in (FLAT, ResponseFeed("Weekly Time Series"), ResponseFeed()):
        refresh(str(tmp_path), tables, feed=feed, files_per_change=1)
    assert values(tables.history.read(), "symbol", "close") == [("A", 10)]


def test_batched_refresh_resumes_from_failed_batch_and_skips_corrupt_files(
    tables, tmp_path, monkeypatch
):
    def get_file_states() -> list[str]:
        return [
            state
            for _, state in values(
                list_file_states(landing_dir, ChangeLog(tables).section("files")),
                "path",
                "state",
            )
        ]

    landing_dir = str(tmp_path)
    for name in "ab":
        (tmp_path / name).write_text("no Parquet")
    for name, row in zip("cde", [bar("A", 2, 20), bar("B", 1, 11), bar("A", 1, 10)]):
        pq.write_table(make_arrow_table([row], FETCHED_BARS_SCHEMA), tmp_path / name)
    fail_on_call(monkeypatch, ChangeLog, "commit", 3)
    with pytest.raises(SimulatedKill):
        refresh(landing_dir, tables, files_per_change=2)
    assert get_file_states() == ["damaged", "damaged", "taken", "taken", "waiting"]
    refresh(landing_dir, tables, files_per_change=2)
    assert get_file_states() == ["damaged", "damaged", "taken", "taken", "taken"]
    assert values(tables.history.read(), "symbol", "close") == [("A", 20), ("B", 11)]
    assert values(ChangeLog(tables).records(REFRESHES_SCHEMA), "n_landed") == [(3,)]
    with pytest.raises(ValueError):
        refresh(landing_dir, tables, files_per_change=0)


@pytest.mark.parametrize("take_in", [load_backlog, refresh])
def test_every_landed_bar_has_exactly_one_disposition(
    spark, tables, monkeypatch, take_in
):
    duplicate_bars = [bar("TWIN", 1, 7), bar("TWIN", 1, 7, request_id=70)]
    ingested_bars = [
        bar("A", 1, 1),
        *[bar("A", 2, 2)] * 2,
        bar("BAD", 1, 3, low=None),
        bar("C", 2, 4),
        bar("GONE", 1, 5),
    ]
    take_in(
        bars(spark, *ingested_bars, *duplicate_bars, bar("OTHER FEED", 1, 6)), tables
    )
    stage(tables, C=99)
    load_stage(tables)
    tables.history.replace(tables.history.read().filter("symbol <> 'GONE'").distinct())
    fail_on_call(monkeypatch, ChangeLog, "draft", 1)
    with pytest.raises(SimulatedKill):
        refresh(bars(spark, bar("RECEIVED", 1, 8)), tables)

    dispositions_df = classify_landed_bars(
        bars(
            spark,
            *ingested_bars,
            *duplicate_bars,
            bar("RECEIVED", 1, 8),
            bar("A", 3, 9)
        ),
        tables,
    )
    assert values(dispositions_df, "symbol", "snapshot_id", "fate", "n_bars") == [
        *[("A", 1, "superseded", 1), ("A", 2, "held", 1), ("A", 3, "waiting", 1)],
        ("BAD", 1, "quarantined", 1),
        ("C", 2, "overridden", 1),
        ("GONE", 1, "missing", 1),
        ("RECEIVED", 1, "waiting", 1),
        *[("TWIN", 1, "held", 1), ("TWIN", 1, "missing", 1)],
    ]
    assert values(count_dispositions(dispositions_df)) == [(9, 2, 1, 1, 1, 2, 2)]


def test_account_command_fails_only_when_history_is_missing_an_expected_bar(
    tables, tmp_path, capsys
):
    def run_cli(command: str) -> int:
        return main(
            [
                command,
                "--bars",
                str(tmp_path),
                "--raw",
                "--database",
                tables.warehouse.database,
            ]
        )

    assert run_cli("account") == 0
    (tmp_path / "monday").mkdir()
    pq.write_table(
        make_arrow_table([make_response("A", 1, 10)], RESPONSE_ARCHIVE_SCHEMA),
        tmp_path / "monday" / "answers",
    )
    (tmp_path / "damaged").write_text("no Parquet")
    assert [run_cli("catch-up"), run_cli("account")] == [0, 0]
    assert "|1|1|0|0|0|0|1|0|" in capsys.readouterr().out.replace(" ", "")
    tables.history.replace(tables.history.read().filter("symbol <> 'A'"))
    assert run_cli("account") == 1
