"""Tests for fetching quotes in batches. All URLs and API keys are fake, and no port is opened."""

import json
from collections import Counter
from dataclasses import replace
from datetime import date
from urllib.parse import parse_qs, quote_plus, urlsplit

import pytest

from barflow.errors import RequestBudgetExhausted, ServiceUnavailable
from barflow.operators.outcomes import with_outcome
from barflow.plans.allowance import DailyAllowance
from barflow.plans.daily import run_live_load
from barflow.plans.fetching import Fetch
from barflow.schemas import MONTHLY_SERIES, RESPONSES_SCHEMA, WATCHLIST_SCHEMA
from barflow.sources.quotes import QuoteService
from barflow.sources.tables import AppendOnlyTable
from tests.support import SimulatedKill, body, fail_on_call, fields, make_df, values

API_KEY = "made up/key+1"
SYMBOLS = ["A", "FLAKY", "B", None, "DOWN", "C", "BUSY", "D"]
SERIES_BODY = body({"2024-01-31": fields()})
RATE_LIMIT_BODY = json.dumps({"Note": 'The "free" allowance is used up.'})


def make_watchlist_df(spark, symbols):
    return make_df(
        spark,
        (
            {"entry_id": n, "list_id": 1, "symbol": symbol}
            for n, symbol in enumerate(symbols)
        ),
        WATCHLIST_SCHEMA,
    )


@pytest.fixture
def requests(tmp_path):
    """Return the file in which the fake service logs each requested symbol."""
    (tmp_path / "requests").touch()
    return tmp_path / "requests"


@pytest.fixture
def service(requests) -> QuoteService:
    def fake_transport(url: str, timeout: float) -> tuple[int, str | None]:
        symbol = parse_qs(urlsplit(url).query)["symbol"][0]
        is_first_attempt = symbol not in requests.read_text().split()
        with requests.open("a") as log_file:
            log_file.write(f"{symbol}\n")
        if symbol == "DOWN":
            raise TimeoutError(url)
        return (
            (503, None)
            if symbol == "BUSY" or (symbol == "FLAKY" and is_first_attempt)
            else (200, SERIES_BODY)
        )

    return QuoteService(
        "https://quotes.invalid",
        API_KEY,
        max_concurrent_requests=2,
        transport=fake_transport,
    )


@pytest.fixture
def fetch(warehouse) -> Fetch:
    return Fetch(warehouse.append_only("attempts"), "monday", wave_size=3)


@pytest.mark.parametrize(
    ("call", "after", "asked_again"),
    [(2, False, ["DOWN", "C", "BUSY"]), (3, True, [])],
    ids=["during a wave", "between first and second attempts"],
)
def test_restart_repeats_at_most_one_batch(
    spark, fetch, service, requests, monkeypatch, call, after, asked_again
):
    fail_on_call(monkeypatch, AppendOnlyTable, "publish", call, after=after)
    with pytest.raises(SimulatedKill):
        fetch.run(make_watchlist_df(spark, SYMBOLS), service)
    for _ in range(2):
        fetch.run(make_watchlist_df(spark, SYMBOLS), service)
    assert Counter(requests.read_text().split()) == Counter(
        [*"ABCD", *["FLAKY", "DOWN", "BUSY"] * 2, *asked_again]
    )
    assert values(fetch.attempts(), "wave", "symbol", "attempt", "status") == [
        *[(1, "A", 1, 200), (1, "B", 1, 200), (1, "FLAKY", 1, 503)],
        *[(2, "BUSY", 1, 503), (2, "C", 1, 200), (2, "DOWN", 1, None)],
        (3, "D", 1, 200),
        *[(4, "BUSY", 2, 503), (4, "DOWN", 2, None), (4, "FLAKY", 2, 200)],
    ]
    error = "TimeoutError: https://quotes.invalid?function=TIME_SERIES_MONTHLY&symbol=DOWN&apikey=***"
    assert values(fetch.attempts().dropna(subset="error"), "error") == [(error,)] * 2


def test_request_budget_splits_fetch_across_runs(spark, fetch, service, requests):
    limited_fetch = replace(fetch, allowance=4)
    watchlist_df = make_watchlist_df(spark, ["BUSY", *["POPULAR"] * 5])
    with pytest.raises(RequestBudgetExhausted, match="4 requests"):
        limited_fetch.run(watchlist_df, service)
    assert len(requests.read_text().split()) == limited_fetch.attempts().count() == 4
    assert (
        limited_fetch.run(watchlist_df, service).attempts().count()
        == len(requests.read_text().split())
        == 7
    )


def test_daily_quota_counts_uncommitted_batches_and_is_shared_across_fetches(
    spark, warehouse, fetch, service, requests, monkeypatch
):
    days = [date(2024, 1, 1)]
    quota = DailyAllowance(warehouse.append_only("bookings"), 5, lambda: days[-1])
    limited_fetch = replace(fetch, daily=quota)
    watchlist_df = make_watchlist_df(spark, "ABCD")
    fail_on_call(monkeypatch, AppendOnlyTable, "publish", 2)
    with pytest.raises(SimulatedKill):
        limited_fetch.run(watchlist_df, service)
    for current_fetch in (limited_fetch, replace(limited_fetch, fetch_id="another")):
        with pytest.raises(RequestBudgetExhausted):
            current_fetch.run(watchlist_df, service)
    assert len(requests.read_text().split()) == quota.spent(days[0]) == 5

    days.append(date(2024, 1, 2))
    assert values(limited_fetch.run(watchlist_df, service).attempts(), "symbol") == [
        ("A",),
        ("B",),
        ("C",),
        ("D",),
    ]
    expected_reservations = [(days[0], 1, 2), (days[0], 1, 3), (days[1], 2, 2)]
    assert (
        values(quota.bookings.read(), "day", "wave", "n_requests")
        == expected_reservations
    )
    assert replace(quota, per_day=1).book("lowered", 1, 1) == 0


def test_outage_trips_circuit_breaker_before_using_remaining_attempts(
    spark, fetch, service, requests
):
    fail_fast_fetch = replace(fetch, wave_size=2, patience=4)
    watchlist_df = make_watchlist_df(
        spark, ["DOWN", "BUSY", "A", "DOWN", "DOWN", "BUSY", "BUSY", "DOWN", "B"]
    )
    with pytest.raises(ServiceUnavailable, match="4 requests"):
        fail_fast_fetch.run(watchlist_df, service)
    assert len(requests.read_text().split()) == fail_fast_fetch.attempts().count() == 8
    assert (
        fail_fast_fetch.run(watchlist_df, service).attempts().count()
        == len(requests.read_text().split())
        == 9 + 7
    )


def test_response_is_classified_by_body_when_series_key_is_given(spark):
    cases = [
        (200, SERIES_BODY, "answered", "answered"),
        (
            200,
            json.dumps({"Note": "just a remark"} | json.loads(SERIES_BODY)),
            "answered",
            "answered",
        ),
        (200, RATE_LIMIT_BODY, "answered", "limited"),
        (
            200,
            json.dumps({"Note": "very\nlong " * 50_000}, indent=1),
            "answered",
            "limited",
        ),
        (429, None, "limited", "limited"),
        (200, '{"Problem": "No such symbol"}', "answered", "refused"),
        (200, body({}), "answered", "refused"),
        (404, RATE_LIMIT_BODY, "failed", "refused"),
        *[
            (200, text, "answered", "failed")
            for text in (SERIES_BODY[:-9], "<html></html>", "", None)
        ],
        *[
            (status, SERIES_BODY, "failed", "failed")
            for status in (None, 206, 403, 503)
        ],
    ]
    responses_df = make_df(
        spark,
        (
            dict(request_id=n, status=case[0], body=case[1])
            for n, case in enumerate(cases)
        ),
        RESPONSES_SCHEMA,
    )
    for series_key, expected_index in ((None, 2), (MONTHLY_SERIES, 3)):
        outcomes = sorted(
            values(with_outcome(responses_df, series_key), "request_id", "outcome")
        )
        assert outcomes == [
            (request_id, case[expected_index]) for request_id, case in enumerate(cases)
        ]


def test_retries_rate_limited_and_truncated_responses_but_not_unknown_symbols(
    spark, fetch, service, requests
):
    def flaky_transport(url: str, timeout: float) -> tuple[int, str]:
        symbol = parse_qs(urlsplit(url).query)["symbol"][0]
        first_attempt_bodies = (
            {}
            if symbol in requests.read_text().split()
            else {"NOTED": RATE_LIMIT_BODY, "CUT": SERIES_BODY[:-9], "UNKNOWN": "{}"}
        )
        return 200, first_attempt_bodies.get(symbol, service.transport(url, timeout)[1])

    validating_fetch = replace(fetch, wave_size=10, member=MONTHLY_SERIES)
    validating_fetch.run(
        make_watchlist_df(spark, ["A", "NOTED", "CUT", "UNKNOWN"]),
        replace(service, transport=flaky_transport),
    )
    assert Counter(requests.read_text().split()) == {
        "A": 1,
        "NOTED": 2,
        "CUT": 2,
        "UNKNOWN": 1,
    }
    latest_bodies = dict(values(validating_fetch.last_answers(), "symbol", "body"))
    assert latest_bodies == {
        "A": SERIES_BODY,
        "NOTED": SERIES_BODY,
        "CUT": SERIES_BODY,
        "UNKNOWN": "{}",
    }


def test_rate_limited_fetch_backs_off_mid_batch_without_dropping_symbols(
    spark, fetch, service, requests
):
    def rate_limited_transport(url: str, timeout: float) -> tuple[int, str]:
        response = service.transport(url, timeout)
        return (
            response
            if len(requests.read_text().split()) <= 5
            else (200, RATE_LIMIT_BODY)
        )

    backoff_fetch = replace(
        fetch, wave_size=1000, member=MONTHLY_SERIES, back_off_after=2
    )
    watchlist_df = make_watchlist_df(spark, [f"S{i}" for i in range(600)])
    with pytest.raises(RequestBudgetExhausted, match="593 requests"):
        backoff_fetch.run(
            watchlist_df,
            replace(
                service, max_concurrent_requests=1, transport=rate_limited_transport
            ),
        )
    assert Counter(values(backoff_fetch.attempts(), "outcome")) == {
        ("answered",): 5,
        ("limited",): 2,
    }
    assert (
        values(backoff_fetch.run(watchlist_df, service).last_answers(), "body")
        == [(SERIES_BODY,)] * 600
    )
    assert len(requests.read_text().split()) == 602


def test_persistent_rate_limiting_trips_circuit_breaker(spark, fetch, service):
    fail_fast_fetch = replace(fetch, member=MONTHLY_SERIES, patience=3)
    with pytest.raises(ServiceUnavailable):
        fail_fast_fetch.run(
            make_watchlist_df(spark, "ABCDEFG"),
            replace(service, transport=lambda *_: (200, RATE_LIMIT_BODY)),
        )
    assert fail_fast_fetch.attempts().count() == 3


def test_fetches_sharing_a_table_are_isolated_by_fetch_id(
    spark, fetch, service, requests
):
    other_fetch = replace(fetch, fetch_id="monday-2", max_attempts=3)
    assert (
        other_fetch.run(make_watchlist_df(spark, [None]), service).attempts().isEmpty()
    )
    other_fetch.run(make_watchlist_df(spark, ["BUSY"]), service)
    assert values(
        fetch.run(make_watchlist_df(spark, ["A"]), service).attempts(), "symbol", "wave"
    ) == [("A", 1)]
    assert values(other_fetch.last_answers()) == [(0, "BUSY", 503, None, None)]
    assert requests.read_text().split() == ["BUSY", "BUSY", "BUSY", "A"]
    for invalid_settings in (
        {"fetch_id": "monday@1"},
        {"wave_size": 0},
        {"allowance": -1},
        {"back_off_after": 0},
    ):
        with pytest.raises(ValueError):
            replace(fetch, **invalid_settings)


def test_live_load_stages_latest_responses(spark, tables, fetch, service):
    responses_table = tables.warehouse.table("responses")
    single_batch_fetch = replace(fetch, wave_size=100)
    report = run_live_load(
        make_watchlist_df(spark, [*SYMBOLS, "A"]),
        service,
        responses_table,
        tables,
        fetch=single_batch_fetch,
    )
    assert values(report, "n_requests", "n_failed", "n_staged", "status") == [
        (7, 2, 5, "ok")
    ]


@pytest.mark.parametrize(
    ("key", "status", "text", "expected"),
    [
        (API_KEY, 200, f"limit reached for {API_KEY}.", "limit reached for ***."),
        (API_KEY, 200, f"user_{API_KEY}0 {quote_plus(API_KEY)}", "user_***0 ***"),
        (API_KEY, 200, json.dumps(API_KEY).replace("/", "\\/"), '"***"'),
        ('made "up" é key', 200, json.dumps('made "up" é key'), '"***"'),
        (
            "12",
            200,
            "12.5 0.12 112 12,000 2023-12-29 12/31/2023",
            "12.5 0.12 112 12,000 2023-12-29 12/31/2023",
        ),
        ("12", 200, "Your key 12. Key: 12, or 12", "Your key ***. Key: ***, or ***"),
        ("12", 403, "key12", "key***"),
    ],
)
def test_api_key_is_redacted_in_raw_and_encoded_forms(key, status, text, expected):
    assert (
        QuoteService(
            "https://quotes.invalid", key, transport=lambda *_: (status, text)
        ).ask("A")["body"]
        == expected
    )
