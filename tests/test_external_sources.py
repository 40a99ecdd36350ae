"""Tests for the quote service and SQL databases. All URLs and credentials are fake, and no port is opened."""

import io
import json
import socket
import time
import traceback
from unittest.mock import Mock

import pytest
from barflow.schemas import WATCHLIST_SCHEMA
from barflow.sources.quotes import QuoteService
from tests.support import make_df, values

ADDRESS = "https://quotes.invalid/query"
KEY = "made up/key+1"


def make_watchlist_df(spark, symbols):
    return make_df(
        spark,
        (
            {"entry_id": n, "list_id": 1, "symbol": symbol}
            for n, symbol in enumerate(symbols)
        ),
        WATCHLIST_SCHEMA,
    )


def test_requests_respect_rate_limit():
    service = QuoteService(
        ADDRESS,
        KEY,
        max_concurrent_requests=2,
        max_requests_per_minute=1200,
        transport=lambda *_: (200, ""),
    )
    start_time = time.monotonic()
    service.ask("A")
    assert time.monotonic() - start_time >= 0.1


@pytest.mark.parametrize(
    ("reply", "expected"),
    [
        (
            b"HTTP/1.1 200 OK\r\n\r\n\xc3\xa9\xff",
            {"status": 200, "body": "é\N{REPLACEMENT CHARACTER}"},
        ),
        (
            b"HTTP/1.1 429 No\r\nContent-Type: text/plain; charset=latin-1\r\n\r\n\xe9",
            {"status": 429, "body": "é"},
        ),
        (
            b"",
            {
                "error": "RemoteDisconnected: Remote end closed connection without response"
            },
        ),
    ],
)
def test_http_transport_with_mock_connection(monkeypatch, reply, expected):
    mock_connection = Mock(makefile=lambda mode: io.BytesIO(reply))
    mock_connect = Mock(return_value=mock_connection)
    monkeypatch.setattr(socket, "create_connection", mock_connect)
    monkeypatch.setenv("no_proxy", "*")
    assert (
        QuoteService("http://quotes.invalid/query", KEY, timeout_seconds=7).ask("A&B")
        == expected
    )
    assert mock_connect.call_args.args[:2] == (("quotes.invalid", 80), 7)
    request = mock_connection.sendall.call_args.args[0].decode()
    assert request.startswith(
        "GET /query?function=TIME_SERIES_MONTHLY&symbol=A%26B&apikey=made%20up%2Fkey%2B1 "
    )


def test_short_api_key_is_redacted_in_successful_response_without_altering_prices():
    # The API key is fake.
    service = QuoteService(
        "https://quotes.example.invalid",
        "12",
        transport=lambda *_: (200, '{"close": "12.5", "to": "?apiKey=12"}'),
    )
    assert service.ask("A")["body"] == '{"close": "12.5", "to": "?apiKey=***"}'
