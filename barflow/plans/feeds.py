"""Input formats for landed runs and their conversion to bars. Multiple feeds can refresh the same history."""

import logging
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, when
from pyspark.sql.types import StructType

from barflow.cluster import materialize, observe_metrics
from barflow.operators.arrivals import filter_unseen_rows
from barflow.operators.responses import (
    explode_bars,
    is_accepted,
    parse_responses,
    extract_bars,
    with_failure_details,
)
from barflow.plans.backlog import ingest_bars
from barflow.plans.changes import ChangeLog
from barflow.plans.tables import LoadTables
from barflow.schemas import FETCHED_BARS_SCHEMA, MONTHLY_SERIES, RESPONSE_ARCHIVE_SCHEMA

log = logging.getLogger(__name__)

_REQUEST = ("snapshot_id", "request_id")
_CAUSE = ("status", "reason", "error")


@dataclass(frozen=True)
class FlatFeed:
    """A feed of already flattened bars."""

    member: ClassVar[None] = None
    schema: ClassVar[StructType] = FETCHED_BARS_SCHEMA

    def bars(self, landed: DataFrame) -> DataFrame:
        return landed

    def receive(self, landed: DataFrame, tables: LoadTables) -> None:
        ingest_bars(landed, tables)


@dataclass(frozen=True)
class ResponseFeed:
    """A feed of raw API responses with the time series under `member`. Failed responses do not block the others."""

    member: str = MONTHLY_SERIES
    schema: ClassVar[StructType] = RESPONSE_ARCHIVE_SCHEMA

    def bars(self, landed: DataFrame) -> DataFrame:
        return extract_bars(landed, self.member, keep=_REQUEST)

    def receive(self, landed: DataFrame, tables: LoadTables) -> None:
        """Ingest the bars from accepted responses and record each failure once in `tables.received_failures`.

        Response bodies are parsed once, in the tasks that read them, and are never shuffled. This is idempotent.
        """
        parsed = with_failure_details(parse_responses(landed, self.member))
        rows = explode_bars(parsed, keep=(*_REQUEST, *_CAUSE), with_failures=True)
        rows, metrics = observe_metrics(
            rows, failing_runs=collect_set(when(~is_accepted(), col("snapshot_id")))
        )
        rows = materialize(rows)
        failures_table = tables.received_failures
        if failing_runs := metrics.get["failing_runs"]:
            failures = (
                rows.filter(~is_accepted())
                .select(*_REQUEST, "symbol", *_CAUSE)
                .distinct()
            )
            failures_table.add(
                f"{int(failures_table.last_part() or 0) + 1:09d}",
                filter_unseen_rows(
                    failures, failures_table, ["request_id"], failing_runs
                ),
            )
            log.warning(
                "requests of the runs %s failed, see %s",
                sorted(failing_runs),
                failures_table.name,
            )
        ingest_bars(rows.filter(is_accepted()), tables)


Feed = FlatFeed | ResponseFeed
FLAT = FlatFeed()


def get_file_ledger(feed: Feed, changes: ChangeLog) -> DataFrame:
    """Return the files recorded as ingested by this feed. A file read by the wrong feed therefore remains pending."""
    return changes.section("files").filter(col("source").eqNullSafe(feed.member))
