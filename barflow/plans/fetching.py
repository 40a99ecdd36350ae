"""Resumable fetching that avoids spending API quota on requests that have already been stored.

Requests are sent in batches ("waves"), and each batch's responses are persisted before the next begins. These
responses are the only state: the pending requests are always the watchlist minus the stored attempts.
"""

import logging
import re
from dataclasses import dataclass
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from barflow.cluster import materialize, observe_metrics, new_scratch_path
from barflow.errors import RequestBudgetExhausted, ServiceUnavailable
from barflow.operators.ordering import with_row_index
from barflow.operators.outcomes import is_terminal_outcome, with_outcome
from barflow.plans.allowance import DailyAllowance
from barflow.schemas import ATTEMPTS_SCHEMA
from barflow.sources.quotes import QuoteService, send_requests
from barflow.sources.tables import AppendOnlyTable

log = logging.getLogger(__name__)

WAVE_SIZE = 10_000


@dataclass(frozen=True)
class Fetch:
    """A resumable fetch of a symbol list, identified by `fetch_id`. Each batch is stored as a partition of `landed`.

    An entry is requested until it returns status 200, up to `max_attempts` times. All first attempts precede any
    retry, which gives a degraded service time to recover. `allowance` caps the number of requests per call to
    `run`, which raises `RequestBudgetExhausted` if more are needed. The `daily` quota does the same across
    all calls and fetches in a day.

    `patience` is a circuit breaker threshold: `ServiceUnavailable` is raised once consecutive, entirely failed batches
    add up to that many first attempts. This preserves the remaining attempts and budget until the service recovers.

    Set `member` to the field that holds the series to classify responses by body, as `with_outcome` does. A service
    notice or truncated body is then retried despite its status 200, while an unknown symbol is not retried.
    With `back_off_after`, a task stops mid-batch after that many consecutive rate-limit responses. The responses
    so far are stored, unsent entries keep their attempts, and `RequestBudgetExhausted` is raised.
    """

    landed: AppendOnlyTable
    fetch_id: str
    wave_size: int = WAVE_SIZE
    max_attempts: int = 2
    allowance: int | None = None
    daily: DailyAllowance | None = None
    patience: int | None = None
    member: str | None = None
    back_off_after: int | None = None

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", self.fetch_id):
            raise ValueError(
                f"{self.fetch_id!r} is no valid fetch id: use letters, digits and _ . -"
            )
        if min(self.wave_size, self.max_attempts) < 1 or (self.allowance or 0) < 0:
            raise ValueError(
                "the wave size and the number of attempts must be positive, and no allowance negative"
            )
        if any(
            limit is not None and limit < 1
            for limit in (self.patience, self.back_off_after)
        ):
            raise ValueError("a fetch must have patience for one request at least")

    def run(self, watchlist: DataFrame, service: QuoteService) -> "Fetch":
        """Send the pending requests for all entries with a non-null symbol. Each `entry_id` must be unique.

        After an interruption, only the in-flight batch is resent. A completed fetch sends nothing unless the
        watchlist has new entries. The service receives all columns of each entry, plus its `attempt`.
        """
        self.landed.create_if_absent(ATTEMPTS_SCHEMA)
        batch_id = int(
            self.landed.last_part(self._prefix).removeprefix(self._prefix) or 0
        )
        entries = watchlist.filter(col("symbol").isNotNull())
        n_sent = 0
        n_consecutive_failures = 0
        for attempt in range(1, self.max_attempts + 1):
            planned, n_pending = self._plan(self._due(entries, attempt))
            for start in range(0, n_pending, self.wave_size):
                if self.patience and n_consecutive_failures >= self.patience:
                    raise ServiceUnavailable(
                        f"{n_consecutive_failures} requests in a row failed; start the fetch again later"
                    )
                batch_id = batch_id + 1
                n_requested = min(self.wave_size, n_pending - start)
                if n_granted := self._grant(batch_id, n_requested, n_sent):
                    requests = planned.filter(
                        (col("_start") == start)
                        & (col("_position") < start + n_granted)
                    )
                    n_served = self._land(batch_id, requests, n_granted, service)
                    # Retries cover entries that have already failed, so they say little about service health.
                    n_consecutive_failures = (
                        0
                        if n_served or attempt > 1
                        else n_consecutive_failures + n_granted
                    )
                    n_sent += n_granted
                if n_granted < n_requested:
                    raise RequestBudgetExhausted(
                        f"the allowance is spent after {n_sent} requests; start again to go on"
                    )
        return self

    def attempts(self) -> DataFrame:
        """Return every stored attempt, with its `wave` and `outcome`."""
        return (
            self.landed.read().filter(col("part").startswith(self._prefix)).drop("part")
        )

    def last_answers(self) -> DataFrame:
        """Return each entry's latest attempt: `entry_id`, `symbol`, `status`, `body` and `error`."""
        attempts = self.attempts()
        retried = attempts.select(
            "entry_id", (col("attempt") - 1).alias("attempt")
        ).filter(col("attempt") > 0)
        # A terminal response is always the latest attempt, so its large body can bypass the join.
        failed = attempts.filter(~is_terminal_outcome()).join(
            retried, ["entry_id", "attempt"], "left_anti"
        )
        return (
            attempts.filter(is_terminal_outcome())
            .unionByName(failed)
            .drop("attempt", "wave", "outcome")
        )

    @property
    def _prefix(self) -> str:
        return f"{self.fetch_id}@"

    def _grant(self, batch_id: int, n_requested: int, n_sent: int) -> int:
        n_allowed = (
            n_requested
            if self.allowance is None
            else min(n_requested, self.allowance - n_sent)
        )
        return (
            self.daily.book(self.fetch_id, batch_id, n_allowed)
            if self.daily
            else n_allowed
        )

    def _land(
        self, batch_id: int, requests: DataFrame, n_requests: int, service: QuoteService
    ) -> int:
        """Send a batch, store its responses, and return the number of requests that the service handled."""
        responses = send_requests(
            requests, service, ["entry_id", "attempt", "symbol"], self.back_off_after
        )
        responses, metrics = observe_metrics(
            with_outcome(responses, self.member)
            .withColumn("wave", lit(batch_id))
            .to(ATTEMPTS_SCHEMA),
            n_asked=count("*"),
            n_served=count_if(
                is_terminal_outcome() if self.member else _is_request_completed()
            ),
        )
        self.landed.add(f"{self._prefix}{batch_id:09d}", responses)
        log.info("fetch %s: wave %d has landed", self.fetch_id, batch_id)
        if n_unsent := n_requests - metrics.get["n_asked"]:
            raise RequestBudgetExhausted(
                f"the service's limit left {n_unsent} requests of a wave unsent; start again later"
            )
        return metrics.get["n_served"]

    def _due(self, entries: DataFrame, attempt: int) -> DataFrame:
        stored_attempts = self.attempts()
        attempt_col = col("attempt")
        if attempt > 1:
            entries = entries.join(
                stored_attempts.filter(
                    (attempt_col == attempt - 1) & ~is_terminal_outcome()
                ),
                "entry_id",
                "left_semi",
            )
        pending = entries.join(
            stored_attempts.filter(attempt_col == attempt), "entry_id", "left_anti"
        )
        return pending.withColumn("attempt", lit(attempt))

    def _plan(self, pending: DataFrame) -> tuple[DataFrame, int]:
        """Index the requests and write them partitioned by batch for partition pruning. Return them and their count."""
        pending, metrics = observe_metrics(pending, n_due=count("*"))
        pending = materialize(pending)
        n_pending = metrics.get["n_due"]
        if not n_pending:
            return pending, 0
        position = col("_position")
        scratch_path = new_scratch_path(pending.sparkSession)
        planned = with_row_index(pending, ["entry_id"], "_position")
        planned = planned.withColumn("_start", position - position % self.wave_size)
        planned.write.partitionBy("_start").parquet(scratch_path)
        return (
            pending.sparkSession.read.schema(planned.schema).parquet(scratch_path),
            n_pending,
        )


def _is_request_completed() -> Column:
    """Check whether a request completed. A rejected symbol counts; no response, a 5xx or a 429 does not."""
    status = col("status")
    return (status < HTTPStatus.INTERNAL_SERVER_ERROR.value) & (
        status != HTTPStatus.TOO_MANY_REQUESTS.value
    )
