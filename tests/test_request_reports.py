"""Tests for the run and watchlist reports, using small inputs with hand-computed expected results."""

from datetime import date, datetime, timedelta

from barflow.reports import runs, watchlists
from barflow.schemas import (
    DATASET_SCHEMAS,
    HISTORY_SCHEMA,
    LOAD_RUNS_SCHEMA,
    WATCHLIST_SCHEMA,
)
from tests.support import body, fields, make_df, make_stored_bar, values

NOON = datetime(2024, 3, 1, 12)
TWO_BAR_BODY = body({"2024-01-31": fields(), "2024-02-29": fields()})


def answer(
    request_id: int,
    snapshot_id: int,
    symbol: str,
    status: int | None = 200,
    text: str = TWO_BAR_BODY,
    delay: int = 0,
):
    timestamps = {"fetched_at": NOON, "landed_at": NOON + timedelta(seconds=delay)}
    return {
        "request_id": request_id,
        "snapshot_id": snapshot_id,
        "symbol": symbol,
        "status": status,
        "body": text,
    } | timestamps


def make_archive_df(spark, *responses: dict):
    return make_df(spark, responses, DATASET_SCHEMAS["response_archive"])


def lists(spark, *symbol_lists: list):
    entries = [
        {"list_id": list_id, "symbol": symbol}
        for list_id, symbols in enumerate(symbol_lists)
        for symbol in symbols
    ]
    return make_df(
        spark,
        [{"entry_id": n} | entry for n, entry in enumerate(entries)],
        WATCHLIST_SCHEMA,
    )


def history(spark, *bars: tuple[str, str]):
    return make_df(
        spark,
        [make_stored_bar(symbol, label) for symbol, label in bars],
        HISTORY_SCHEMA,
    )


def test_run_is_complete_when_every_symbol_has_an_accepted_response(spark):
    load_runs_df = make_df(
        spark,
        [
            {"snapshot_id": run_id, "process_date": "2024-03-01"}
            for run_id in (1, 2, 3, 4)
        ],
        LOAD_RUNS_SCHEMA,
    )
    retried_responses = [answer(1, 1, "A", 500), answer(2, 1, "A"), answer(2, 1, "A")]
    archive_df = make_archive_df(
        spark,
        *retried_responses,
        answer(3, 2, "A"),
        answer(4, 2, "B", 429),
        answer(5, 3, "A", None),
    )
    count_columns = (
        "n_requests",
        "n_accepted",
        "n_symbols",
        "n_failed_symbols",
        "n_bars",
    )
    assert values(
        runs.summarise_run_health(load_runs_df, archive_df),
        "snapshot_id",
        "outcome",
        *count_columns,
    ) == [
        (1, "complete", 2, 1, 1, 0, 2),
        (2, "partial", 2, 1, 2, 1, 2),
        (3, "all_failed", 1, 0, 1, 1, 0),
        (4, "no_data", 0, 0, 0, 0, 0),
    ]


def test_landing_delay_hour_and_day_thresholds_are_exclusive(spark):
    responses = [
        answer(n, 1, "A", delay=delay)
        for n, delay in enumerate([3600, 3601, 86_400, 86_401])
    ]
    assert values(
        runs.summarise_landing_delays(make_archive_df(spark, *responses, responses[-1]))
    ) == [(1, 4, 1, 3, 1, 86_401, datetime(2024, 3, 2, 12, 0, 1))]


def test_outage_spans_runs_that_skip_the_symbol_and_ends_on_any_success(spark):
    run_statuses = [(1, 500), (3, 429), (4, 500), (4, 200), (5, 503)]
    responses = [
        answer(n, run_id, "A", status)
        for n, (run_id, status) in enumerate(run_statuses)
    ]
    assert values(
        runs.find_symbol_outages(make_archive_df(spark, *responses, answer(9, 2, "B")))
    ) == [
        ("A", 1, 3, 2, 4),
        ("A", 5, 5, 1, None),
    ]


def test_field_drift_reports_new_once_then_partial_or_full(spark):
    base_bar = fields()
    dividend_bar = fields() | {"dividend": "1"}
    bars_per_run = [
        (base_bar, base_bar),
        (base_bar, dividend_bar),
        (dividend_bar, base_bar),
        (dividend_bar, dividend_bar),
    ]
    responses = [
        answer(run_id, run_id, "A", text=body(dict(zip("ab", bars))))
        for run_id, bars in enumerate(bars_per_run, 1)
    ]
    drift_df = runs.detect_field_drift(
        make_archive_df(spark, *responses, responses[1], answer(5, 5, "A", 500))
    )
    assert values(
        drift_df.filter("field = 'dividend'"),
        "snapshot_id",
        "n_present",
        "n_absent",
        "state",
    ) == [
        (1, 0, 2, "absent"),
        (2, 1, 1, "new"),
        (3, 1, 1, "partial"),
        (4, 2, 0, "full"),
    ]
    assert set(values(drift_df.filter("field <> 'dividend'"), "state")) == {("full",)}


def test_symbols_without_an_accepted_response_are_refetched(spark):
    archive_df = make_archive_df(
        spark,
        answer(1, 1, "A"),
        answer(2, 1, "A", 500),
        answer(3, 1, "B", 500),
        answer(4, 1, "B", 429),
    )
    watchlist_df = lists(spark, ["A", "B", "B", None], ["B", "C"])
    assert values(watchlists.find_symbols_to_refetch(watchlist_df, archive_df)) == [
        (1, "B", 2, 2, 429),
        (5, "C", 1, 0, None),
    ]


def test_fetch_schedule_orders_by_staleness_then_watchlist_count_then_symbol(spark):
    history_df = history(
        spark,
        ("A", "2024-02-29"),
        ("B", "2024-02-29"),
        ("C", "2024-02-29"),
        ("OLD", "2023-01-31"),
    )
    schedule_df = watchlists.build_fetch_schedule(
        lists(spark, ["A", "B", "C", "OLD", "UNSEEN"], ["C"]), history_df, 2
    )
    assert values(schedule_df, "priority", "day", "symbol") == [
        (1, 1, "UNSEEN"),
        (2, 1, "OLD"),
        (3, 2, "C"),
        (4, 2, "A"),
        (5, 3, "B"),
    ]


def test_symbol_with_only_invalid_dates_is_loaded_but_not_current(spark):
    history_df = history(
        spark,
        ("A", "2024-01-31"),
        ("A", "2024-02-29"),
        ("B", "2024-01-31"),
        ("C", "2024-02-30"),
    )
    assert values(
        watchlists.compute_watchlist_coverage(
            lists(spark, ["A", "A", "B", "C", "D", None], [None]), history_df
        )
    ) == [
        (0, 6, 4, 3, 1, date(2024, 1, 31)),
        (1, 1, 0, 0, 0, None),
    ]


def test_symbol_variants_differ_only_by_padding_and_ascii_case(spark):
    history_df = history(
        spark, ("AB", "2024-01-31"), ("AB", "2024-02-29"), ("C", "2024-01-31")
    )
    assert values(
        watchlists.find_symbol_variants(
            lists(spark, [" ab", " ab", "C", "é", "É", "d"]), history_df
        )
    ) == [
        (" ab", "AB", 2, 2, 0),
        ("AB", "AB", 2, 0, 2),
        ("d", "D", 1, 1, 0),
    ]
