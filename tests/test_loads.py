import logging
from dataclasses import replace

import pytest
from pyspark.sql.functions import lower

from barflow.errors import AllRequestsFailed
from barflow.plans.daily import run_daily_load, run_live_load
from barflow.plans.loading import (
    LoadResult,
    append_stage,
    load_stage,
    initialise_history,
)
from barflow.plans.template import EtlJob
from barflow.schemas import (
    BARS_SCHEMA,
    HISTORY_SCHEMA,
    RESPONSES_SCHEMA,
    STAGE_SCHEMA,
    WATCHLIST_SCHEMA,
)
from barflow.sources.quotes import QuoteService
from barflow.sources.tables import AppendOnlyTable
from tests.support import (
    SimulatedKill,
    body,
    fail_on_call,
    fields,
    make_flat_bar,
    make_df,
    make_staged_bar,
    make_stored_bar,
    values,
)

STORED_BARS = [
    make_stored_bar("AAA", "2024-01-31", 1.0),
    make_stored_bar("AAA", "2024-01-31", 2.0),
    make_stored_bar("OLD", "2023-12-29", 3.0),
]
STORED_CLOSES = [("AAA2024-01-31", 1.0), ("AAA2024-01-31", 2.0), ("OLD2023-12-29", 3.0)]
VALID_RESPONSE = {
    "request_id": 1,
    "symbol": "AAA",
    "status": 200,
    "body": body({"2024-01-31": fields(), "2024-02-29": fields(close="13")}),
}
# The API key in this error message is a dummy value.
FAILED = {
    "request_id": 2,
    "symbol": "BBB",
    "error": "no answer from /query?apikey=made-up",
}
SUMMARY_COLUMNS = [
    "n_requests",
    "n_failed",
    "n_staged",
    "n_deleted",
    "n_keys",
    "n_distinct",
    "status",
]


@pytest.fixture
def stocked(spark, tables):
    tables.history.replace(make_df(spark, STORED_BARS, HISTORY_SCHEMA))
    return tables


def closes(tables):
    return values(tables.history.read(), "pk", "close")


def test_daily_load_upserts_idempotently_and_reports_each_run(spark, stocked):
    responses_df = make_df(spark, [VALID_RESPONSE, FAILED], RESPONSES_SCHEMA)
    expected = [
        ("AAA2024-01-31", 11.0),
        ("AAA2024-02-29", 13.0),
        ("OLD2023-12-29", 3.0),
    ]
    for _ in range(2):
        report_df = run_daily_load(responses_df, stocked, process_date="2024-04-05")
        assert values(report_df, "process_date", *SUMMARY_COLUMNS) == [
            ("2024-04-05", 2, 1, 2, 2, 3, 3, "ok")
        ]
        assert closes(stocked) == expected
    assert report_df.first().message == "Proceso exitoso. No hay duplicados."
    assert not stocked.stage.exists()
    assert stocked.stage.retired_versions() == []
    assert stocked.run_reports.read().count() == 2
    failure = ("BBB", "transport_error", "no answer from /query?apikey=***")
    assert values(stocked.failed_requests.read(), "symbol", "reason", "error") == [
        failure,
        failure,
    ]


def test_daily_load_creates_history_and_detects_duplicate_responses(spark, tables):
    report_df = run_daily_load(
        make_df(
            spark,
            [VALID_RESPONSE, VALID_RESPONSE | {"request_id": 2}],
            RESPONSES_SCHEMA,
        ),
        tables,
    )
    assert values(report_df, *SUMMARY_COLUMNS) == [(2, 0, 4, 0, 4, 2, "duplicates")]
    assert tables.history.read().columns == HISTORY_SCHEMA.names


def test_single_invalid_bar_aborts_daily_load(spark, stocked):
    invalid_response = {
        "request_id": 3,
        "symbol": "CCC",
        "status": 200,
        "body": body({"2024-01-31": fields(open="1e14", close="1e14")}),
    }
    report_df = run_daily_load(
        make_df(spark, [VALID_RESPONSE, invalid_response], RESPONSES_SCHEMA), stocked
    )
    assert values(report_df, *SUMMARY_COLUMNS) == [(2, 0, 3, 0, 3, 2, "error")]
    assert closes(stocked) == STORED_CLOSES
    assert values(stocked.quarantine.read(), "pk", "violations.column_name") == [
        ("CCC2024-01-31", ["avg"])
    ]
    assert stocked.stage.read().count() == 3, "the stage stays for repair"


def test_daily_load_reports_and_raises_when_all_requests_fail(spark, stocked):
    stocked.stage.replace(
        make_df(spark, [make_staged_bar("WAITING", "2024-01-31")], STAGE_SCHEMA)
    )
    with pytest.raises(AllRequestsFailed, match="transport_error"):
        run_daily_load(make_df(spark, [FAILED], RESPONSES_SCHEMA), stocked)
    assert values(stocked.run_reports.read(), *SUMMARY_COLUMNS) == [
        (1, 1, 0, 0, 3, 2, "error")
    ]
    assert closes(stocked) == STORED_CLOSES
    assert values(stocked.stage.read(), "symbol") == [("WAITING",)]


def test_daily_load_without_requests_changes_nothing(spark, stocked):
    assert values(
        run_daily_load(make_df(spark, [], RESPONSES_SCHEMA), stocked), *SUMMARY_COLUMNS
    ) == [(0, 0, 0, 0, 3, 2, "error")]


@pytest.mark.parametrize(
    "call", [1, 2], ids=["before the rows are added", "before the journal has them"]
)
def test_crash_before_publish_leaves_history_and_stage_intact(
    spark, stocked, monkeypatch, call
):
    stocked.stage.replace(
        make_df(
            spark,
            [make_staged_bar("AAA", "2024-01-31"), make_staged_bar("NEW", "", pk=None)],
            STAGE_SCHEMA,
        )
    )
    fail_on_call(monkeypatch, AppendOnlyTable, "publish", call)
    with pytest.raises(SimulatedKill):
        load_stage(stocked)
    assert closes(stocked) == STORED_CLOSES
    assert load_stage(stocked) == LoadResult(
        "loaded", n_staged=2, n_invalid=0, n_deleted=2, n_inserted=2
    )
    assert closes(stocked) == [
        ("AAA2024-01-31", 11.0),
        ("OLD2023-12-29", 3.0),
        (None, 11.0),
    ]
    assert load_stage(stocked) == LoadResult(
        "loaded", 0, 0, 0, 0
    ), "a missing stage is no error"


def test_quarantined_rows_do_not_overwrite_history(spark, stocked):
    stocked.stage.replace(
        make_df(
            spark,
            [
                make_staged_bar("AAA", "2024-01-31", close="n/a"),
                make_staged_bar("OLD", "2023-12-29"),
            ],
            STAGE_SCHEMA,
        )
    )
    assert load_stage(stocked) == LoadResult(
        "refused", n_staged=2, n_invalid=1, n_deleted=0, n_inserted=0
    )
    assert load_stage(stocked, skip_invalid=True) == LoadResult(
        "loaded", n_staged=2, n_invalid=1, n_deleted=1, n_inserted=1
    )
    assert closes(stocked) == [*STORED_CLOSES[:2], ("OLD2023-12-29", 11.0)]
    assert values(stocked.quarantine.read(), "close", "violations.rule") == [
        ("n/a", ["not_null"])
    ]


def test_initialise_history_is_idempotent_but_append_always_inserts(spark, tables):
    tables.stage.replace(
        make_df(
            spark,
            [make_staged_bar("AAA", "1"), make_staged_bar("AAA", "2", low=None)],
            STAGE_SCHEMA,
        )
    )
    assert [
        initialise_history(tables).count(),
        initialise_history(tables).count(),
        append_stage(tables).count(),
    ] == [1, 1, 2]


def test_etl_job_steps_can_be_overridden(spark):
    job = EtlJob(
        "test",
        extract=lambda: make_df(spark, [make_flat_bar("A", "2024-01-31")], BARS_SCHEMA),
        load=lambda df: df.first(),
    )
    assert job.run("1999-01-01").pk == "A2024-01-31"
    assert replace(job, transform=lambda df: df.select(lower("symbol"))).run()[0] == "a"
    assert (
        replace(
            job,
            extract=lambda: make_df(spark, [], BARS_SCHEMA),
            load=lambda df: df.count(),
        ).run()
        == 0
    )
    for malformed_date in ("20240105", "2024-02-30", "05/01/2024"):
        with pytest.raises(ValueError):
            job.run(malformed_date)


def test_live_load_deduplicates_symbols_across_watchlists(spark, stocked):
    entries = [(1, 1, "AAA"), (2, 2, "AAA"), (3, 2, "BBB"), (4, 2, None)]
    watchlist_df = make_df(
        spark,
        (dict(zip(WATCHLIST_SCHEMA.names, entry)) for entry in entries),
        WATCHLIST_SCHEMA,
    )
    response_body = VALID_RESPONSE["body"]
    # The URL and API key are dummy values.
    service = QuoteService(
        "https://quotes.invalid",
        "made-up",
        transport=lambda url, _: (200, response_body) if "AAA" in url else (503, ""),
    )
    report_df = run_live_load(
        watchlist_df, service, stocked.warehouse.table("responses"), stocked
    )
    assert values(report_df, *SUMMARY_COLUMNS) == [(2, 1, 2, 2, 3, 3, "ok")]
