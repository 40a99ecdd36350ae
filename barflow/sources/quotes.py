"""HTTP client for the quote service. Requests are sent from the executors."""

import json
import re
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from http import HTTPStatus
from threading import Lock
from urllib.error import HTTPError
from urllib.parse import quote, quote_plus, urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barflow.cluster import register_pickle_by_value
from barflow.functions.redaction import MASK

register_pickle_by_value(__name__)

# Value of the `function` query parameter that requests monthly bars.
MONTHLY_FUNCTION = "TIME_SERIES_MONTHLY"
# Matches a body containing only a "Note" field, which is how the service signals that the quota is exhausted.
RATE_LIMIT_NOTE_PATTERN = r'^\s*\{\s*"Note"\s*:\s*"(?:[^"\\]++|\\.)*+"\s*\}\s*$'

_RESPONSE_ARROW_SCHEMA = pa.schema(
    [("status", pa.int32()), ("body", pa.string()), ("error", pa.string())]
)
_MAX_BUFFERED_RESPONSES = 256
# API keys at least this long are assumed not to appear in series data by coincidence.
_LONG_API_KEY_LENGTH = 10

Transport = Callable[[str, float], tuple[int, str]]


def http_get(url: str, timeout_seconds: float) -> tuple[int, str]:
    """Return the response status and body, even for HTTP errors. Raise only if no response is received."""
    try:
        response = urlopen(url, timeout=timeout_seconds)
    except HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode(
            response.headers.get_content_charset("utf-8"), errors="replace"
        )


@dataclass(frozen=True)
class QuoteService:
    """Quote service client with its connection settings. Concurrency and rate limits apply cluster-wide."""

    address: str
    api_key: str = field(repr=False)
    function: str = MONTHLY_FUNCTION
    max_concurrent_requests: int = 32
    max_requests_per_minute: float | None = None
    timeout_seconds: float = 30.0
    transport: Transport = http_get

    def __post_init__(self):
        if not self.api_key:
            raise ValueError("the quote service needs an API key")
        if self.max_concurrent_requests < 1 or self.timeout_seconds <= 0:
            raise ValueError("concurrency and timeout must be positive")

    def ask(self, symbol: str) -> dict:
        """Fetch one symbol's series. Errors are returned rather than raised, and the API key is always redacted."""
        start_time = time.monotonic()
        query = urlencode(
            {"function": self.function, "symbol": symbol, "apikey": self.api_key},
            quote_via=quote,
        )
        try:
            status, body = self.transport(
                f"{self.address}?{query}", self.timeout_seconds
            )
            response = {
                "status": status,
                "body": body and self._masked(body, is_data=status == HTTPStatus.OK),
            }
        except Exception as error:
            response = {"error": self._masked(f"{type(error).__name__}: {error}")}
        if self.max_requests_per_minute:
            min_interval_seconds = (
                60 * self.max_concurrent_requests / self.max_requests_per_minute
            )
            time.sleep(max(0.0, start_time + min_interval_seconds - time.monotonic()))
        return response

    def answer(self, request: dict) -> dict:
        """Fetch the response for one request row. Override this if a service needs columns other than `symbol`."""
        return self.ask(request["symbol"])

    def _masked(self, text: str, is_data: bool = False) -> str:
        """Redact the API key in its raw, URL-encoded and JSON-escaped forms.

        A short key could match part of a price or date, so with `is_data` it is only redacted as a standalone token.
        """
        json_escaped_key = json.dumps(self.api_key)[1:-1]
        key_variants = {
            self.api_key,
            quote(self.api_key, safe=""),
            quote_plus(self.api_key),
            json_escaped_key,
        }
        matches = [
            variant
            for variant in {*key_variants, json_escaped_key.replace("/", r"\/")}
            if variant in text
        ]
        if not matches:
            return text
        pattern = "|".join(map(re.escape, sorted(matches, key=len, reverse=True)))
        if is_data and len(self.api_key) < _LONG_API_KEY_LENGTH:
            pattern = rf"(?<!\w)(?<!\w[.,/-])(?:{pattern})(?![.,/-]?\w)"
        return re.sub(pattern, MASK, text)


class _RateLimitCircuitBreaker:
    """Forwards a task's requests to the service, and stops once `after` consecutive responses are rate-limited."""

    def __init__(self, service: QuoteService, after: int | None):
        self._service = service
        self._after = after
        self._lock = Lock()
        self._n_limited, self.has_stopped = 0, False

    def answer(self, request: dict) -> dict | None:
        if self.has_stopped:
            return None
        response = self._service.answer(request)
        status = response.get("status")
        body = response.get("body") or ""
        is_rate_limited = status == HTTPStatus.TOO_MANY_REQUESTS or (
            status == HTTPStatus.OK and re.match(RATE_LIMIT_NOTE_PATTERN, body)
        )
        with self._lock:
            self._n_limited = self._n_limited + 1 if is_rate_limited else 0
            self.has_stopped |= self._n_limited == self._after
        return response


def fetch_responses(watchlist: DataFrame, service: QuoteService) -> DataFrame:
    """Send one request per watchlist entry with a symbol, returning `entry_id`, `symbol`, `status`, `body`, `error`.

    Every action on the result resends the requests, so write it once and read it back.
    """
    entries = watchlist.filter(col("symbol").isNotNull()).select("entry_id", "symbol")
    return send_requests(entries, service, keep=entries.columns)


def send_requests(
    requests: DataFrame,
    service: QuoteService,
    keep: Sequence[str],
    back_off_after: int | None = None,
) -> DataFrame:
    """Send one request per row from the executors, and return the `keep` columns with `status`, `body` and `error`.

    After `back_off_after` consecutive rate-limited responses, a task stops sending and omits its remaining rows.
    """
    n_tasks = min(
        service.max_concurrent_requests,
        requests.sparkSession.sparkContext.defaultParallelism,
    )
    n_threads = service.max_concurrent_requests // n_tasks

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        circuit_breaker = _RateLimitCircuitBreaker(service, back_off_after)
        with ThreadPoolExecutor(n_threads) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, _MAX_BUFFERED_RESPONSES):
                    chunk = batch.slice(start, _MAX_BUFFERED_RESPONSES)
                    responses = list(
                        pool.map(circuit_breaker.answer, chunk.to_pylist())
                    )
                    sent_requests = chunk.select(keep).filter(
                        pa.array(response is not None for response in responses)
                    )
                    response_batch = pa.RecordBatch.from_pylist(
                        [response for response in responses if response is not None],
                        _RESPONSE_ARROW_SCHEMA,
                    )
                    yield pa.record_batch(
                        sent_requests.columns + response_batch.columns,
                        names=[*keep, *_RESPONSE_ARROW_SCHEMA.names],
                    )

    schema = (
        requests.select(*keep)
        .schema.add("status", "integer")
        .add("body", "string")
        .add("error", "string")
    )
    # Partition by entry rather than symbol to avoid skew: popular symbols appear in many watchlists.
    return requests.repartition(n_tasks, "entry_id").mapInArrow(fetch_partition, schema)
